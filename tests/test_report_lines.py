"""Report-line parsing against plain-Python references, plus hand-made edge cases."""

from __future__ import annotations

import datetime
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from erario.plans import ingest
from erario.schema import FILING_LINES_SCHEMA, KEY
from erario.sources import reports, tables
from tests import bruteforce


@pytest.fixture(scope="module")
def lines_pdf(odd):
    return pd.read_parquet(os.path.join(odd, "filing_lines.parquet"))


@pytest.fixture(scope="module")
def lines(spark, odd):
    return tables.filing_lines(spark, odd)


@pytest.fixture(scope="module")
def expected(lines_pdf):
    return bruteforce.report_rows(lines_pdf)


def test_report_rows_match_reference(lines, expected):
    got = {(r.archive, r.member, r.line_no): r for r in reports.report_rows(lines).collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        for col in ("instituicao", "uf", "etapa_despesa", "conta", "identificador_conta", "cod_ibge", "populacao", "ano_exercicio"):
            assert row[col] == want[col], (key, col)
        assert (None if row.valor is None else float(row.valor)) == want["valor"], key


def test_malformed_lines_match_reference(lines, expected):
    want = set()
    for (a, m, n), r in expected.items():
        if r["n_fields"] != r["n_header"]:
            want.add((a, m, n, "field_count"))
        if r["valor"] is None:
            want.add((a, m, n, "bad_amount"))
        if r["cod_ibge"] is None or r["populacao"] is None:
            want.add((a, m, n, "bad_integer"))
    got = {tuple(r) for r in reports.malformed_report_lines(lines).collect()}
    assert got == want


def test_preamble_years(lines, lines_pdf):
    got = {(r.archive, r.member): r.ano_exercicio for r in reports.preamble_years(lines).collect()}
    want = {k: bruteforce.year_of(v[1]) for k, v in bruteforce.files(lines_pdf).items()}
    assert got == want


def _versions(expected):
    by_key = {}
    for (a, m, n), r in expected.items():
        key = tuple(r[k] for k in KEY)
        if any(v is None for v in key):
            continue
        by_key.setdefault(key, []).append(((r["received_at"], a, n), r))
    return {k: sorted(v, key=lambda x: x[0]) for k, v in by_key.items()}


def test_merge_keeps_latest_version_and_is_idempotent(spark, lines, expected, odd, scratch):
    catalog = tables.function_catalog(spark, odd)
    rows = ingest.versioned_rows(lines, catalog)
    path = os.path.join(scratch, "silver")
    first = ingest.merge_refilings(spark, rows, path).collect()
    want = {k: v[-1][1] for k, v in _versions(expected).items()}
    got = {tuple(r[k] for k in KEY): r for r in first}
    assert set(got) == set(want)
    for key, w in want.items():
        assert (None if got[key].valor is None else float(got[key].valor)) == w["valor"]
    again = ingest.merge_refilings(spark, rows, path)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))


def _lines_df(spark, members):
    """Build a line table from {(archive, member): [lines]} (content made up for the test)."""
    at = datetime.datetime(2024, 1, 1)
    data = [(a, m, i + 1, line, at) for (a, m), ls in members.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(data, FILING_LINES_SCHEMA)


PREAMBLE = ["Exercício: 2020\r", "Escopo: teste\r", "Tabela: teste\r"]


def test_quoting_locale_numbers_reordered_and_extra_columns(spark):
    lines = _lines_df(
        spark,
        {
            ("a.zip", "x.csv"): PREAMBLE
            + [
                "Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor\r",
                '"Prefeitura Municipal de A; B - AL";"1";"AL";"1.018.948";"Despesas Pagas";"10 - Saúde";"id";"1.234.567,89"\r',
                'Prefeitura "X";2;AL;5;Despesas Pagas;"10 - ""S""";id;-12,50\r',
                "\r",
                "P;3;AL;5;Despesas Pagas;10 - S;id;12,34,56\r",
            ],
            ("b.zip", "y.csv"): PREAMBLE
            + [
                "Conta;Coluna;Instituição;Cod.IBGE;UF;População;Valor;Identificador da Conta;Observação",
                "10 - Saúde;Despesas Pagas;Q;4;PE;7;NA;id;nota",
            ],
        },
    )
    got = {(r.archive, r.line_no): r for r in reports.report_rows(lines).collect()}
    assert len(got) == 4
    r = got[("a.zip", 5)]
    assert (r.instituicao, r.cod_ibge, r.populacao, float(r.valor)) == ("Prefeitura Municipal de A; B - AL", 1, 1018948, 1234567.89)
    r = got[("a.zip", 6)]
    assert (r.instituicao, r.conta, float(r.valor)) == ('Prefeitura "X"', '10 - "S"', -12.5)
    assert got[("a.zip", 8)].valor is None
    r = got[("b.zip", 5)]
    assert (r.instituicao, r.conta, r.etapa_despesa, r.valor, r.ano_exercicio) == ("Q", "10 - Saúde", "Despesas Pagas", None, 2020)
    extra = [r.coluna for r in reports.extra_headers(lines).collect()]
    assert extra == ["Observação"]


def test_missing_year_fails_naming_the_file(spark):
    lines = _lines_df(spark, {("bad.zip", "z.csv"): ["sem ano", "x", "y", "Instituição;Valor", "a;1"]})
    with pytest.raises(Exception, match="bad.zip"):
        reports.preamble_years(lines).collect()


def test_merge_touches_only_the_years_it_receives(spark, lines, odd, scratch):
    catalog = tables.function_catalog(spark, odd)
    rows = ingest.versioned_rows(lines, catalog)
    path = os.path.join(scratch, "silver")
    ingest.merge_refilings(spark, rows.where(F.col("ano_exercicio") <= 2020), path)
    before = {r.ano_exercicio: r.n for r in spark.read.parquet(path).groupBy("ano_exercicio").agg(F.count("*").alias("n")).collect()}
    merged = ingest.merge_refilings(spark, rows.where(F.col("ano_exercicio") >= 2020), path)
    after = {r.ano_exercicio: r.n for r in merged.groupBy("ano_exercicio").agg(F.count("*").alias("n")).collect()}
    assert {y: n for y, n in after.items() if y < 2020} == {y: n for y, n in before.items() if y < 2020}
    whole = ingest.merge_refilings(spark, rows, os.path.join(scratch, "whole"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_clean_lines_are_written_to_silver(spark, scratch):
    # Made-up report with two valid rows and one made-up catalog entry.
    header = "Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor"
    lines = _lines_df(
        spark,
        {
            ("r/2021.zip", "despesas.csv"): PREAMBLE + [header,
                "Prefeitura Municipal de A - AL;1;AL;10;Despesas Pagas;10 - Saúde;id;1,00",
                "Prefeitura Municipal de A - AL;1;AL;10;Despesas Pagas;10.301 - Atenção Básica;id;2,00"],
        },
    )
    catalog = spark.createDataFrame([("10", "Saúde")], "cod_funcao string, nome_funcao string")
    silver = os.path.join(scratch, "silver")
    failures = ingest.ingest_lines(lines, catalog, silver)
    assert failures.count() == 0
    rows = sorted((r.conta, r.cod_funcao, r.nome_funcao, r.cod_subfuncao, r.ano_exercicio) for r in ingest.read_silver(spark, silver).collect())
    assert rows == [("10 - Saúde", "10", "Saúde", None, 2020), ("10.301 - Atenção Básica", "10", "Saúde", "10.301", 2020)]


def test_failing_lines_raise_one_error_and_write_nothing(spark, scratch):
    from erario.errors import ContractError

    # Made-up report whose two rows repeat one key and carry a bad state code.
    header = "Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor;Observação"
    row = "P;1;ALX;10;Despesas Pagas;10 - Saúde;id;1,00;x"
    lines = _lines_df(spark, {("r/2021.zip", "despesas.csv"): PREAMBLE + [header, row, row]})
    catalog = spark.createDataFrame([("10", "Saúde")], "cod_funcao string, nome_funcao string")
    silver = os.path.join(scratch, "silver")
    with pytest.raises(ContractError) as err:
        ingest.ingest_lines(lines, catalog, silver)
    checks = {(r.coluna, r.verificacao) for r in err.value.failures.collect()}
    assert {("uf", "str_length"), ("Observação", "column_in_schema"), ("ano_exercicio,cod_ibge,conta,etapa_despesa", "unique")} <= checks
    assert not os.path.exists(silver)


def test_fields_split_outside_quotes_only(spark):
    from erario.sources.reports import split_fields

    long = "x;" * 25_000
    # Made-up lines: an empty first field, a quoted part in mid-field, a quote that is never closed, a long field.
    cases = {
        ';"a";b': ["", "a", "b"], 'x "p;q" y;z': ['x "p;q" y', "z"], 'a;"b;c': ["a", '"b;c'], '"a""b";': ['a"b', ""],
        f'"{long}";1': [long, "1"], ";;": ["", "", ""], '""': [""], 'a;"";b': ["a", "", "b"],
    }
    rows = spark.createDataFrame([(line,) for line in cases], "line string").select("line", split_fields("line").alias("f")).collect()
    assert {r.line: r.f for r in rows} == cases
