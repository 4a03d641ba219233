"""Reports without reference SQL: profiles, approximate quantiles and the line ingest job."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from erario.plans import file_reports, ledger_reports
from erario.plans.inputs import LedgerInputs
from erario.sources import tables

NUMERIC = ("cod_ibge", "populacao", "valor", "ano_exercicio")


@pytest.fixture(scope="module")
def ledger_pdf(odd):
    return pd.read_parquet(os.path.join(odd, "ledger_entries.parquet"))


def close(a, b, rel=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)


def test_per_capita_quantiles_are_within_one_percent_of_rank(spark, odd):
    inputs = LedgerInputs(spark, odd)
    from erario.operators.totals import entity_function_per_capita

    x = entity_function_per_capita(inputs.complete_gold()).where(F.col("_soma").isNotNull()).toPandas()
    got = ledger_reports.per_capita_quantiles_approx(spark, odd).collect()
    assert got
    for r in got:
        values = np.sort(x[(x.ano_exercicio == r.ano_exercicio) & (x.cod_funcao == r.cod_funcao)].per_capita.to_numpy())
        assert r.entidades == len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(p * len(values))
            slack = max(1, int(0.01 * len(values)))
            window = values[max(0, rank - 1 - slack): rank + slack]
            assert v in window


def test_ingest_report_lines_reports_extra_columns_and_repeats(spark, odd):
    failures = {(r.coluna, r.verificacao): r for r in file_reports.ingest_report_lines(spark, odd).collect()}
    assert ("Observação", "column_in_schema") in failures
    assert failures[("Observação", "column_in_schema")].n == 1
    assert ("ano_exercicio,cod_ibge,conta,etapa_despesa", "unique") in failures


def test_ingest_metrics_counts(spark, sf0001):
    row = file_reports.ingest_metrics(spark, sf0001).first()
    files = tables.filing_archives(spark, sf0001)
    assert row.arquivos_compactados == files.where(F.col("path").endswith(".zip")).count()
    assert row.linhas_validadas == file_reports.ingest_archives(spark, sf0001).count()


def test_an_index_that_is_not_positive_gives_no_factor(spark):
    from erario.operators.deflation import load_deflator

    index = spark.createDataFrame([("dezembro 2020", "-5"), ("dezembro 2021", "0"), ("dezembro 2022", "110")], "D2N string, V string")
    ledger = spark.createDataFrame([(2020,), (2022,)], "ano_exercicio int")
    assert load_deflator(index, ledger).factors == {2020: None, 2021: None, 2022: 1.0}
