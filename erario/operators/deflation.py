"""Constant-money restatement with the December consumer price index.

Each fiscal year is restated in money of a base year (by default the latest
year of the ledger): ``valor_real = round(valor * index[base] / index[year], 2)``.

The deflator has at most one row per fiscal year (a repeated year is an
error), so it is a proven-small dimension: it is validated with one small
action and then applied as a literal year -> factor map, which keeps the
ledger scan a narrow, code-generated projection with no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.errors import IngestError
from erario.functions.numbers import round_half_away, to_double
from erario.schema import MONEY


def year_bounds(ledger: DataFrame) -> DataFrame:
    """One row: ``ano_inicio, ano_fim`` = first and last fiscal year."""
    return ledger.agg(
        F.min("ano_exercicio").cast("int").alias("ano_inicio"),
        F.max("ano_exercicio").cast("int").alias("ano_fim"),
    )


def year_end_index(price_index: DataFrame) -> DataFrame:
    """December rows of the monthly export: ``ano`` and ``numero_indice``.

    A label containing ``dezembro`` in any case is a December; the year is its
    last four characters; a value that is not a number becomes NULL.
    """
    label = F.col("D2N")
    return price_index.where(F.lower(label).contains("dezembro")).select(
        F.substring(label, -4, 4).try_cast(T.IntegerType()).alias("ano"),
        to_double(F.col("V").try_cast(T.DoubleType())).alias("numero_indice"),
    )


@dataclass(frozen=True)
class Deflator:
    """Validated deflation factors of a ledger: one per fiscal year."""

    base_year: int
    first_year: int
    last_year: int
    rows: tuple  # (ano, numero_indice, deflacao) sorted by year

    @property
    def factors(self) -> dict:
        return {ano: deflacao for ano, _, deflacao in self.rows}

    def frame(self, spark: SparkSession) -> DataFrame:
        """The deflator as a DataFrame ``ano int, numero_indice double, deflacao double``."""
        schema = "ano int, numero_indice double, deflacao double"
        return spark.createDataFrame(list(self.rows), schema)

    def factor(self, year="ano_exercicio") -> Column:
        """Deflation factor of each row's year; NULL for a year without one."""
        y = F.col(year) if isinstance(year, str) else year
        pairs = [(k, v) for k, v in self.factors.items() if v is not None]
        if not pairs:
            return F.lit(None).cast(T.DoubleType())
        mapping = F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(float(v)))])
        return F.try_element_at(mapping, y)

    def real_value(self, amount="valor", year="ano_exercicio") -> Column:
        """``round(amount * factor, 2)`` half away from zero, as ``decimal(18,2)``."""
        a = F.col(amount) if isinstance(amount, str) else amount
        return round_half_away(a.cast(T.DoubleType()) * self.factor(year)).cast(MONEY)


def load_deflator(
    price_index: DataFrame, ledger: DataFrame, base_year: int | None = None, bounds: tuple | None = None
) -> Deflator:
    """Build and validate the deflator for ``ledger``.

    The base year defaults to the latest fiscal year of the ledger and may be
    any year of the index, also one after the ledger's last. Pass
    ``bounds`` (first, last year) when they are already known to skip a scan.
    Raises ``IngestError`` when the base year has no usable index or a year
    appears twice, as restating with such an index would be wrong or
    duplicate rows. Any other year whose index is missing or not positive has
    no factor.
    """
    if bounds is None:
        row = year_bounds(ledger).first()
        bounds = (row["ano_inicio"], row["ano_fim"])
    first, last = bounds
    if first is None:
        return Deflator(base_year or 0, 0, 0, ())
    base = last if base_year is None else base_year
    idx = year_end_index(price_index).where(F.col("ano").between(first, last) | (F.col("ano") == base))
    # One row a year, however many the index holds.
    found = idx.groupBy("ano").agg(F.max("numero_indice").alias("numero_indice"), F.count(F.lit(1)).alias("n")).collect()
    for r in found:
        if r["n"] > 1:
            raise IngestError(f"price index has two or more December rows for {r['ano']}")
    years = {r["ano"]: r["numero_indice"] for r in found}
    base_index = years.get(base)
    if base_index is None or base_index <= 0:
        raise IngestError(f"price index has no usable December value for the base year {base}")
    out = tuple(
        (ano, v, (base_index / v) if v and v > 0 else None) for ano, v in sorted(years.items()) if first <= ano <= last
    )
    return Deflator(base, first, last, out)


def with_real_values(ledger: DataFrame, deflator: Deflator) -> DataFrame:
    """Add ``valor_nominal`` (a copy of ``valor``) and ``valor_real``."""
    return ledger.withColumns(
        {"valor_nominal": F.col("valor"), "valor_real": deflator.real_value("valor", "ano_exercicio")}
    )
