"""Physical plans: the properties the reports rely on to scale."""

from __future__ import annotations

import pytest

from erario.operators.deflation import with_real_values
from erario.plans import ledger_reports
from erario.plans.inputs import LedgerInputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
LEDGER_REPORTS = [
    "execution_rate", "stage_pivot", "nominal_vs_real", "function_trend", "per_capita_by_function_year",
    "top_entities_per_function", "validation_report", "hierarchy_consistency", "wide_ledger", "subfunction_share",
]


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LEDGER_REPORTS)
def test_ledger_reports_run_no_python(spark, sf0001, name):
    plan = plan_text(getattr(ledger_reports, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_complete_years_and_stage_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(ledger_reports.nominal_vs_real(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan
    pushed = scan.split("PushedFilters: [", 1)[1]
    assert "In(ano_exercicio" in pushed and "EqualTo(etapa_despesa,Despesas Pagas)" in pushed


def test_restating_in_constant_money_needs_no_shuffle_or_join(spark, sf0001):
    inputs = LedgerInputs(spark, sf0001)
    plan = plan_text(with_real_values(inputs.ledger, inputs.deflator))
    assert "Exchange" not in plan and "Join" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(ledger_reports.completeness(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<uf:string,ano_exercicio:int>" in scan


def test_per_file_metadata_is_broadcast_to_the_lines(spark, sf0001):
    from erario.plans import file_reports

    plan = plan_text(file_reports.report_rows(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
