"""Gold job: restate every ledger amount in money of the base year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from erario.operators.deflation import load_deflator, with_real_values
from erario.plans.ingest import read_silver, write_partitioned
from erario.schema import GOLD_COLUMNS

GOLD_VIEW = "gold_ledger"


def build_gold(
    ledger: DataFrame, price_index: DataFrame, gold_path: str, base_year: int | None = None, view_name: str | None = GOLD_VIEW
) -> DataFrame:
    """Write the gold ledger (silver plus ``valor_nominal``, ``valor_real``) and expose it as a view (unless ``view_name`` is None).

    The deflator is validated first (base year present, one row per year),
    so a bad index fails the job before anything is written. The ledger is
    scanned once and written without a shuffle: the deflator is a literal
    year -> factor map applied in the projection. Gold replaces earlier
    output at ``gold_path``; the input (silver) is left untouched.
    """
    deflator = load_deflator(price_index, ledger, base_year)
    gold = with_real_values(ledger, deflator).select(*GOLD_COLUMNS)
    write_partitioned(gold, gold_path)
    out = read_silver(ledger.sparkSession, gold_path, extra=("valor_nominal", "valor_real"))
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out
