"""Inputs shared by the ledger reports: the ledger, its deflator and its complete years."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from erario.operators.coverage import MAX_LITERAL_YEARS, complete_year_list, completeness, in_complete_years
from erario.operators.deflation import Deflator, load_deflator, with_real_values
from erario.schema import EXPECTED_STATES
from erario.sources import tables


class LedgerInputs:
    """Tables of one folder, with the derived year facts computed once.

    ``expected`` is the number of states that makes a year complete and
    ``base_year`` the year whose money real values are stated in (default:
    the latest fiscal year).
    """

    def __init__(self, spark: SparkSession, root: str | None, expected: int = EXPECTED_STATES, base_year: int | None = None):
        self.spark = spark
        self.root = root
        self.expected = expected
        self.base_year = base_year

    @classmethod
    def from_frames(
        cls,
        ledger: DataFrame,
        price_index: DataFrame,
        catalog: DataFrame | None = None,
        expected: int = EXPECTED_STATES,
        base_year: int | None = None,
    ) -> "LedgerInputs":
        """Inputs from DataFrames already at hand (e.g. a freshly written silver ledger)."""
        inputs = cls(ledger.sparkSession, None, expected, base_year)
        inputs.__dict__.update(ledger=ledger, price_index=price_index)
        if catalog is not None:
            inputs.__dict__["catalog"] = catalog
        return inputs

    @classmethod
    def of(cls, spark: SparkSession, source) -> "LedgerInputs":
        """``source`` as inputs: a table folder, or inputs already built."""
        return source if isinstance(source, LedgerInputs) else cls(spark, source)

    @cached_property
    def ledger(self) -> DataFrame:
        return tables.ledger_entries(self.spark, self.root)

    @cached_property
    def price_index(self) -> DataFrame:
        return tables.price_index_months(self.spark, self.root)

    @cached_property
    def catalog(self) -> DataFrame:
        return tables.function_catalog(self.spark, self.root)

    @cached_property
    def year_counts(self) -> dict | None:
        """Fiscal year -> distinct filing states, from one small aggregation (None if too many years)."""
        rows = completeness(self.ledger).limit(MAX_LITERAL_YEARS + 1).collect()
        if len(rows) > MAX_LITERAL_YEARS:
            return None
        return {r["ano_exercicio"]: r["qtd_capitais"] for r in rows}

    @cached_property
    def deflator(self) -> Deflator:
        counts = self.year_counts
        years = [y for y in (counts or {}) if y is not None]
        bounds = (min(years), max(years)) if counts is not None and years else None
        return load_deflator(self.price_index, self.ledger, self.base_year, bounds)

    @cached_property
    def complete_years(self) -> list[int] | None:
        counts = self.year_counts
        if counts is None:
            return complete_year_list(self.ledger, self.expected)
        return sorted(y for y, n in counts.items() if y is not None and n == self.expected)

    def gold(self) -> DataFrame:
        """Every ledger row with ``valor_nominal`` and ``valor_real``."""
        return with_real_values(self.ledger, self.deflator)

    def complete(self, df: DataFrame | None = None) -> DataFrame:
        """``df`` (default: the ledger) restricted to the complete years."""
        return in_complete_years(self.ledger if df is None else df, self.ledger, self.expected, self.complete_years)

    def complete_gold(self) -> DataFrame:
        """Gold rows of the complete years (year filter first, so it reaches the scan)."""
        return with_real_values(self.complete(), self.deflator)
