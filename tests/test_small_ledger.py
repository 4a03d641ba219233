"""Reports on a 14-row ledger whose answers were worked out by hand.

The entities, amounts and index values are made up for the test. Three
entities file in 2020 (so with three expected states 2020 is complete) and
one in 2021; the index makes 2020 money worth 1.1 of 2021 money.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from erario.functions.accounts import classify
from erario.operators import coverage, indicators, shares, totals
from erario.operators.deflation import load_deflator, with_real_values

AL = ("Prefeitura Municipal de Maceió - AL", 1, "AL", 100)
PE = ("Prefeitura Municipal do Recife - PE", 2, "PE", 200)
XX = ("Governo Local", 3, "XX", 400)
E, P, U = "Despesas Empenhadas", "Despesas Pagas", "Inscrição de Restos a Pagar Não Processados"
ROWS = [
    (2020, AL, "Despesas Exceto Intraorçamentárias", P, 800),
    (2020, AL, "10 - Saúde", E, 1000),
    (2020, AL, "10 - Saúde", P, 800),
    (2020, AL, "10 - Saúde", U, 200),
    (2020, AL, "10.301 - Atenção Básica", P, 450),
    (2020, AL, "10.122 - Administração Geral", P, 150),
    (2020, AL, "FU10 - Demais Subfunções", P, 200),
    (2020, PE, "10 - Saúde", E, 2000),
    (2020, PE, "10 - Saúde", P, 2000),
    (2020, PE, "12 - Educação", E, 500),
    (2020, PE, "13 - Cultura", E, 0),
    (2020, PE, "21 - Outra", P, 100),
    (2020, XX, "10 - Saúde", E, 1000),
    (2021, AL, "10 - Saúde", P, 900),
]
INDEX = [("Mês", "Valor"), (None, "1"), ("dezembro 2019", "..."), ("novembro 2020", "99.00"),
         ("dezembro 2020", "100.00"), ("Dezembro 2021", "110.00")]


@pytest.fixture(scope="module")
def ledger(spark):
    data = [
        (inst, cod, uf, pop, stage, conta, "fixture", float(v), year)
        for year, (inst, cod, uf, pop), conta, stage, v in ROWS
    ]
    raw = spark.createDataFrame(
        data,
        "instituicao string, cod_ibge bigint, uf string, populacao bigint, etapa_despesa string, conta string, "
        "identificador_conta string, valor double, ano_exercicio int",
    ).withColumn("valor", F.col("valor").cast("decimal(18,2)"))
    catalog = spark.createDataFrame([("10", "Saúde"), ("12", "Educação"), ("13", "Cultura")], "cod_funcao string, nome_funcao string")
    return classify(raw, catalog)


@pytest.fixture(scope="module")
def gold(spark, ledger):
    index = spark.createDataFrame(INDEX, "D2N string, V string")
    return with_real_values(ledger, load_deflator(index, ledger))


@pytest.fixture(scope="module")
def complete_gold(ledger, gold):
    return coverage.in_complete_years(gold, ledger, expected=3)


@pytest.fixture(scope="module")
def pivot(complete_gold):
    return indicators.stage_pivot(complete_gold)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx(values, ndigits=6):
    return [tuple(round(v, ndigits) if isinstance(v, float) else v for v in r) for r in values]


def test_coverage(ledger):
    assert rows(coverage.completeness(ledger), "ano_exercicio", "qtd_capitais") == [(2020, 3), (2021, 1)]
    assert rows(coverage.complete_years(ledger, 3), "ano_exercicio") == [(2020,)]
    assert rows(coverage.always_reporting(ledger), "municipio", "uf") == [("Maceió", "AL")]


def test_paid_totals_count_every_level_or_functions_once(complete_gold):
    t = totals.nominal_vs_real(complete_gold).first()
    assert (float(t.total_nominal), float(t.total_real)) == (4500.0, 4950.0)
    f = totals.nominal_vs_real(complete_gold, function_level=True).first()
    assert (float(f.total_nominal), float(f.total_real)) == (2900.0, 3190.0)


def test_category_frequency_counts_all_rows(ledger):
    got = rows(shares.category_frequency(ledger, "nome_funcao"), "categoria", "contagem", "percentual")
    assert got == [("Cultura", 1, 7.14), ("Educação", 1, 7.14), ("Saúde", 9, 64.29)]
    with pytest.raises(ValueError):
        shares.category_frequency(ledger, "uf")


def test_stage_totals(complete_gold):
    got = {r.etapa_despesa: (r.total_valor_real, r.despesa_per_capita) for r in totals.stage_totals(complete_gold).collect()}
    assert got[P] == (4950.0, 5.5)
    assert got[E] == (4950.0, 4.5)
    assert got[U] == (220.0, 2.2)


def test_function_per_capita(complete_gold):
    got = rows(totals.function_per_capita(complete_gold), "cod_funcao", "nome_funcao", "total_valor_per_capta", "media_valor_per_capta")
    assert got == [("10", "Saúde", 7.48, 6.6), ("21", None, 0.55, 0.55)]


def test_stage_pivot_and_execution_rate(pivot):
    assert pivot.count() == 7
    got = rows(indicators.execution_rate(pivot), "nome_funcao", "total_empenhado", "total_pago", "taxa_execucao")
    got = [(n, None if e is None else float(e), None if p is None else float(p), t) for n, e, p, t in got]
    assert approx(got) == [("Cultura", 0.0, None, 0.0), ("Educação", 550.0, None, None), ("Saúde", 4400.0, 3080.0, 70.0)]


def test_payment_vs_carryover(pivot):
    got = approx(rows(indicators.payment_vs_carryover(pivot), "municipio", "nome_funcao", "indice_pagamento", "taxa_residual"))
    assert got == [("", "Saúde", None, 0.0), ("Maceió", "Saúde", 0.8, 0.2), ("Recife", "Educação", None, 0.0), ("Recife", "Saúde", 1.0, 0.0)]


def test_payment_ranking_labels(pivot):
    ranked = indicators.payment_ranking(indicators.payment_vs_carryover(pivot)).collect()
    assert [(r.municipio, r.paga_tudo, r.rotulo) for r in ranked] == [
        ("Recife", True, " 100.0% (Restos: 0.0%)"),
        ("Maceió", False, " 80.0% (Restos: 20.0%)"),
        ("", False, None),
    ]


def test_entity_per_capita_and_peers(pivot):
    per_capita = indicators.entity_per_capita(pivot)
    assert approx(rows(per_capita, "municipio", "valor_per_capita")) == [("", 0.0), ("Maceió", 8.8), ("Recife", 11.0)]
    peers = indicators.focus_vs_peers(per_capita, "Maceió")
    assert approx(rows(peers, "grupo", "valor_per_capita")) == [("Maceió", 8.8), ("Média das Demais Capitais", 5.5)]


def test_subfunction_share(pivot):
    got = approx(rows(shares.subfunction_share(pivot), "nome_subfuncao", "valor_pago_subfuncao", "participacao_percentual"))
    got = [(n, float(v), s) for n, v, s in got]
    assert got == [("Administração Geral", 165.0, 25.0), ("Atenção Básica", 495.0, 75.0)]


def test_base_year_rows_keep_their_amount(gold):
    base = gold.where(F.col("ano_exercicio") == 2021).select("valor", "valor_real").collect()
    assert all(r.valor == r.valor_real for r in base)


def test_stacked_series_equal_the_one_pass_form(pivot):
    per_capita = indicators.entity_per_capita(pivot)
    one_pass = rows(indicators.focus_vs_peers(per_capita, "Maceió"), "ano_exercicio", "grupo", "valor_per_capita")
    stacked = rows(indicators.focus_vs_peers_stacked(per_capita, "Maceió"), "ano_exercicio", "grupo", "valor_per_capita")
    assert approx(one_pass) == approx(stacked)
    relabelled = indicators.recode_labels(indicators.focus_vs_peers(per_capita, "Maceió"), {"Maceió": "Maceio"})
    assert "Maceio" in {r.grupo for r in relabelled.collect()}
