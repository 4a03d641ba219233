"""Exact quantiles of many groups at once.

The values of all groups are sorted over the whole cluster by (group, value)
and staged with consecutive row numbers. The size of each group and the
partitions it lies in then tell at which row a rank stands, so the wanted
values are looked up by row number. A group may be spread over any number of
partitions, and none is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.session import drop_staged, stage


def grouped_quantiles(values: DataFrame, by: list[str], value: str, probs: dict[str, float], tie: str) -> DataFrame:
    """``by`` columns plus one double per entry of ``probs``, interpolated at position ``(n - 1) * p``.

    ``values`` has no NULL in ``value``. ``tie`` names a column that tells
    equal values apart, so that a value shared by most rows of a group is
    still spread over several tasks. ``by`` columns are compared NULL-safely.
    """
    spark = values.sparkSession
    ordered, path = stage(
        values.select(*by, value, tie).orderBy(*by, value, tie).select(*by, value, F.monotonically_increasing_id().alias("_row")),
        "sorted",
    )
    # The upper bits of a row number are its partition: one row per group and partition.
    parts = (
        ordered.groupBy(*by, F.shiftright("_row", 33).alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    )
    in_order = Window.partitionBy(*by).orderBy("_part")
    placed = parts.withColumns(
        {"_size": F.sum("_n").over(Window.partitionBy(*by)), "_before": F.sum("_n").over(in_order) - F.col("_n")}
    )
    ranks = []
    for name, p in probs.items():
        position = (F.col("_size") - 1) * F.lit(float(p))
        for side, rank in (("low", F.floor(position)), ("high", F.ceil(position))):
            ranks.append(
                F.struct(F.lit(name).alias("name"), F.lit(side).alias("side"), rank.alias("rank"), (position - F.floor(position)).alias("weight"))
            )
    wanted = (
        placed.select("*", F.explode(F.array(*ranks)).alias("_w"))
        .where((F.col("_w.rank") >= F.col("_before")) & (F.col("_w.rank") < F.col("_before") + F.col("_n")))
        .select(*by, "_w.*", (F.col("_first") + F.col("_w.rank") - F.col("_before")).alias("_row"))
    )
    at = wanted.join(ordered.select("_row", F.col(value).cast("double").alias("_x")), "_row")
    picks = []
    for name in probs:
        low, high, weight = (
            F.max(F.when((F.col("name") == name) & (F.col("side") == side), F.col(c)))
            for side, c in (("low", "_x"), ("high", "_x"), ("low", "weight"))
        )
        picks.append((low + weight * (high - low)).alias(name))
    found, _ = stage(at.groupBy(*by).agg(*picks), "quantiles")
    drop_staged(spark, path)
    return found
