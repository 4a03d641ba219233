"""The monthly consumer price index as exported by the statistics office's API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.schema import PRICE_INDEX_SCHEMA


def read_price_index_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved JSON export (an array of records with text fields) with a declared schema.

    Same columns as the ``price_index_months`` table: codes and names of
    level, unit, territory and variable, ``V`` (value), ``D2C``/``D2N``
    (month code and label). The first record repeats the headings; the
    deflator drops it because its label is not a December.
    """
    return spark.read.schema(PRICE_INDEX_SCHEMA).option("multiLine", "true").json(path)
