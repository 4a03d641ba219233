"""Contract checks of the ledger, quarantine and the deflator's failure cases.

The rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from erario.errors import ContractError, IngestError
from erario.operators.deflation import load_deflator
from erario.operators.quality import column_failures, failing_checks, validation_report
from erario.plans import ingest
from erario.schema import LEDGER_SCHEMA

# An invented city: one function, one of its subfunctions, and a residual account.
CITY = ("Prefeitura Municipal de Vila Serena - QX", 90417733, "QX", 48211)
BASE = [
    (*CITY, "Despesas Pagas", "12 - Educação", "conta-12", 81500.25, 2023, "12", "Educação", None, None),
    (*CITY, "Despesas Liquidadas", "12.365 - Educação Infantil", "conta-365", 30210.5, 2023, "12", "Educação", "12.365", "Educação Infantil"),
    (*CITY, "Despesas Pagas", "FU12 - Demais Subfunções", "conta-fu12", 77.0, 2022, None, None, None, None),
]
COLS = [f.name for f in LEDGER_SCHEMA.fields]


def frame(spark, rows):
    schema = ", ".join(f"{f.name} {'double' if f.name == 'valor' else f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields)
    return spark.createDataFrame(rows, schema).withColumn("valor", F.col("valor").cast("decimal(18,2)"))


def change(row, **kw):
    r = list(row)
    for k, v in kw.items():
        r[COLS.index(k)] = v
    return tuple(r)


def failures(spark, rows):
    return {(r.coluna, r.verificacao, r.valor_falho, r.n) for r in validation_report(frame(spark, rows)).collect()}


def test_valid_table_passes(spark):
    assert failures(spark, BASE) == set()
    assert ingest.check_contract(frame(spark, BASE)).count() == 3


@pytest.mark.parametrize(
    "field, value, expected",
    [
        ("cod_subfuncao", "12.3", ("cod_subfuncao", "str_matches", "12.3", 1)),
        ("conta", None, ("conta", "not_null", None, 1)),
        ("populacao", -70, ("populacao", "greater_than", "-70", 1)),
        ("cod_funcao", "XII", ("cod_funcao", "str_matches", "XII", 1)),
        ("ano_exercicio", 20230, ("ano_exercicio", "in_range", "20230", 1)),
        ("etapa_despesa", "Despesas Futuras", ("etapa_despesa", "isin", "Despesas Futuras", 1)),
        ("uf", "Q", ("uf", "str_length", "Q", 1)),
    ],
)
def test_single_fault_is_reported(spark, field, value, expected):
    rows = [BASE[0], change(BASE[1], **{field: value}), BASE[2]]
    assert expected in failures(spark, rows)
    with pytest.raises(ContractError):
        ingest.check_contract(frame(spark, rows))


def test_repeated_key_fails_every_copy(spark):
    got = failures(spark, [*BASE, BASE[0]])
    assert got == {(
        "ano_exercicio,cod_ibge,conta,etapa_despesa", "unique",
        "2023|90417733|12 - Educação|Despesas Pagas", 2,
    )}


def test_two_faults_reported_together(spark):
    rows = [change(BASE[0], etapa_despesa="Gasto", cod_funcao="9"), *BASE[1:]]
    got = failures(spark, rows)
    assert {("etapa_despesa", "isin", "Gasto", 1), ("cod_funcao", "str_matches", "9", 1)} <= got
    with pytest.raises(ContractError) as err:
        ingest.check_contract(frame(spark, rows))
    assert err.value.total == 2


def test_column_faults_are_reported(spark):
    df = frame(spark, BASE)
    assert column_failures(df.withColumn("extra", F.lit(1)), COLS) == [("extra", "column_in_schema", None, 1)]
    assert column_failures(df.drop("valor"), COLS) == [("valor", "column_in_dataframe", None, 1)]


def test_quarantine_reasons_and_counts(spark, scratch):
    rows = [*BASE, BASE[0], change(BASE[1], conta="13 - Cultura", uf="QXX", populacao=0)]
    checked = {r.conta: r.motivos for r in failing_checks(frame(spark, rows)).collect()}
    assert checked["13 - Cultura"] == "greater_than,str_length"
    assert checked["12 - Educação"] == "unique"
    assert checked["FU12 - Demais Subfunções"] == ""
    passed, quarantined = ingest.quarantine_split(
        frame(spark, rows), os.path.join(scratch, "silver"), os.path.join(scratch, "quarantine")
    )
    assert (passed, quarantined) == (2, 3)
    q = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert q.where(F.col("motivos") == "unique").count() == 2


INDEX = [("Mês", "Valor"), (None, "1"), ("novembro 2020", "99.00"), ("dezembro 2020", "100.00"), ("Dezembro 2021", "110.00")]


def _ledger(spark, years):
    return frame(spark, [change(BASE[0], ano_exercicio=y) for y in years])


def test_deflator_factors(spark):
    d = load_deflator(spark.createDataFrame(INDEX, "D2N string, V string"), _ledger(spark, [2020, 2021]))
    assert d.base_year == 2021
    assert [(a, round(f, 12)) for a, _, f in d.rows] == [(2020, 1.1), (2021, 1.0)]


def test_deflator_takes_a_base_year_after_the_ledger(spark):
    d = load_deflator(spark.createDataFrame(INDEX, "D2N string, V string"), _ledger(spark, [2020]), base_year=2021)
    assert d.base_year == 2021 and [(a, round(f, 12)) for a, _, f in d.rows] == [(2020, 1.1)]


def test_quarantine_without_passing_rows(spark, scratch):
    rows = [change(r, uf="QXX") for r in BASE]
    silver = os.path.join(scratch, "silver")
    assert ingest.quarantine_split(frame(spark, rows), silver, os.path.join(scratch, "quarantine")) == (0, 3)
    assert ingest.read_silver(spark, silver).count() == 0


def test_deflator_refuses_a_missing_base_or_a_repeated_year(spark):
    with pytest.raises(IngestError, match="2022"):
        load_deflator(spark.createDataFrame(INDEX, "D2N string, V string"), _ledger(spark, [2020, 2022]))
    twice = [*INDEX, ("dezembro 2020", "101.00")]
    with pytest.raises(IngestError, match="two"):
        load_deflator(spark.createDataFrame(twice, "D2N string, V string"), _ledger(spark, [2020, 2021]))


def test_text_amounts_fail_the_type_check(spark):
    from erario.operators.quality import type_failures

    df = frame(spark, BASE).withColumn("valor", F.when(F.col("conta").startswith("12 "), F.lit("abc")).otherwise(F.col("valor").cast("string")))
    assert {tuple(r) for r in type_failures(df).collect()} == {("valor", "dtype", "abc", 1)}
    assert type_failures(frame(spark, BASE)).count() == 0


def test_price_index_json_export_feeds_the_deflator(spark, scratch):
    import json

    from erario.sources.price_index import read_price_index_json

    # A made-up export in the API's shape: a heading record, then months.
    records = [{"NC": "Nível", "V": "Valor", "D2C": "Mês (Código)", "D2N": "Mês"}]
    records += [{"NC": "1", "V": v, "D2C": c, "D2N": n} for c, n, v in [
        ("202011", "novembro 2020", "99.00"), ("202012", "dezembro 2020", "100.00"), ("202112", "dezembro 2021", "110.00")]]
    path = os.path.join(scratch, "ipca.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(records, fh, ensure_ascii=False)
    index = read_price_index_json(spark, path)
    d = load_deflator(index, _ledger(spark, [2020, 2021]))
    assert [(a, round(f, 12)) for a, _, f in d.rows] == [(2020, 1.1), (2021, 1.0)]


def test_gold_in_money_of_a_year_after_the_ledger(spark, scratch):
    from erario.plans import file_reports

    _ledger(spark, [2020]).write.parquet(os.path.join(scratch, "ledger_entries.parquet"))
    spark.createDataFrame(INDEX, "D2N string, V string").write.parquet(os.path.join(scratch, "price_index_months.parquet"))
    [row] = file_reports.gold_in_newest_money(spark, scratch).collect()
    assert (float(row.valor_nominal), float(row.valor_real)) == (81500.25, 89650.28)
