"""A refresh publishes all its tables as one unit, and a failed one leaves the earlier tables in place."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from erario.errors import ContractError
from erario.plans import ledger_reports
from erario.plans.ingest import read_silver
from erario.plans.inputs import LedgerInputs
from erario.plans.refresh import LEDGER_REPORTS, published_version, refresh_reports
from erario.sources import tables
from tests.test_archives import ROW, listing, report, zip_bytes


def contents(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_refresh_publishes_every_table(spark, sf0001, scratch):
    files, index, catalog = (read(spark, sf0001) for read in (tables.state_archives, tables.price_index_months, tables.function_catalog))
    summary = {r.tabela: (r.linhas, r.soma) for r in refresh_reports(spark, files, index, catalog, scratch).collect()}
    version = published_version(spark, scratch)
    assert set(summary) == {"silver", "gold", *LEDGER_REPORTS}
    inputs = LedgerInputs.from_frames(read_silver(spark, f"{version}/silver"), index, catalog)
    for name in ("execution_rate", "stage_totals", "payment_ranking_by_function", "subfunction_share_by_function", "completeness"):
        want = getattr(ledger_reports, name)(spark, inputs)
        got = spark.read.parquet(f"{version}/{name}")
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
    assert spark.table("gold_ledger").count() == summary["gold"][0] == summary["silver"][0] > 0
    assert spark.table("stage_pivot").count() == summary["stage_pivot"][0]
    # Made-up archive with a three-letter state: nothing of it may remain, and readers keep the version before.
    before = contents(scratch)
    bad = listing(spark, {"a.zip": zip_bytes({"r.csv": report(2024, [ROW.format(uf="QXX", conta="10 - Saúde")])})})
    with pytest.raises(ContractError):
        refresh_reports(spark, bad, index, catalog, scratch)
    assert contents(scratch) == before and published_version(spark, scratch) == version
    assert spark.table("gold_ledger").count() == summary["gold"][0]
    only = {"completeness": LEDGER_REPORTS["completeness"]}
    again = refresh_reports(spark, files, index, catalog, scratch, reports=only)
    assert {r.tabela: (r.linhas, r.soma) for r in again.collect()} == {t: summary[t] for t in ("silver", "gold", "completeness")}
    assert published_version(spark, scratch) > version


def test_without_archives_nothing_is_written(spark, sf0001, scratch):
    files = tables.state_archives(spark, sf0001).where(~F.col("path").endswith(".zip"))
    found = refresh_reports(spark, files, tables.price_index_months(spark, sf0001), tables.function_catalog(spark, sf0001), f"{scratch}/out")
    assert found.count() == 0 and not os.path.exists(f"{scratch}/out") and published_version(spark, f"{scratch}/out") is None
