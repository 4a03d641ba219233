"""Repair of ledger faults. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from erario.plans import ingest
from erario.schema import LEDGER_SCHEMA

PAID = "Despesas Pagas"


def row(conta="10 - Saúde", stage=PAID, value="5.00", codes=("10", "Saúde", None, None), entity=1):
    from decimal import Decimal

    return ("Vila", entity, "QX", 10, stage, conta, "id", Decimal(value), 2024, *codes)


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame([("10", "Saúde")], "cod_funcao string, nome_funcao string")


def test_certain_faults_are_mended_and_the_rest_is_quarantined(spark, catalog, scratch):
    ledger = spark.createDataFrame([
        row(), row(" 10- Saúde ", "DESPESAS PAGAS "),  # equal once repaired
        row("10.301 -  Atenção\nBásica ", codes=("1", None, "10301", None), entity=2),
        row("10 -", entity=3), row("FU10 - Outros", codes=(None,) * 4, entity=4),
        row(entity=5), row(entity=5, value="6.00"),  # versions that still differ
        row(stage="Despesas pagas?", entity=6), row(stage=None, entity=7),
    ], LEDGER_SCHEMA)
    result = ingest.repair_ledger(ledger, catalog, f"{scratch}/silver", f"{scratch}/quarantine")
    passed = ingest.read_silver(spark, f"{scratch}/silver")
    assert {(r.cod_ibge, r.conta, r.etapa_despesa, r.cod_funcao, r.cod_subfuncao, r.nome_subfuncao) for r in passed.collect()} == {
        (1, "10 - Saúde", PAID, "10", None, None), (2, "10.301 - Atenção\nBásica", PAID, "10", "10.301", "Atenção\nBásica"),
        (3, "10 - ", PAID, "10", None, None), (4, "FU10 - Outros", PAID, None, None, None)}
    reasons = {(r.cod_ibge, r.motivos) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert reasons == {(5, "unique"), (6, "isin"), (7, "not_null")}
    assert (result.repaired, result.merged, result.quarantined, result.passed) == (3, 1, 4, 4)
    again = ingest.repair_ledger(passed, catalog, f"{scratch}/silver2", f"{scratch}/quarantine2")
    assert (again.repaired, again.merged, again.quarantined, again.passed) == (0, 0, 0, 4)
    assert sorted(map(str, ingest.read_silver(spark, f"{scratch}/silver2").collect())) == sorted(map(str, passed.collect()))


def test_a_line_break_after_a_code_fails_its_check(spark, catalog):
    from erario.operators.quality import validation_report

    ledger = spark.createDataFrame([row(codes=("10\n", "Saúde", None, None))], LEDGER_SCHEMA)
    assert [(r.coluna, r.verificacao) for r in validation_report(ledger).collect()] == [("cod_funcao", "str_matches")]


def test_only_given_columns_are_shuffled(spark, catalog, scratch, monkeypatch):
    plans, write = {}, ingest.stage

    def stage(df, name, *args):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, name, *args)

    monkeypatch.setattr(ingest, "stage", stage)
    found = ingest.repair_ledger(spark.createDataFrame([row(), row()], LEDGER_SCHEMA), catalog, f"{scratch}/s", f"{scratch}/q")
    grouped = next(line for line in plans["repaired"].splitlines() if "Aggregate [" in line and "_mended" in line)
    assert "conta" in grouped and "nome_funcao" not in grouped
    assert (found.merged, found.passed) == (1, 1)
