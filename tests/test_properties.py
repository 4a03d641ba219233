"""Laws the reports must satisfy whatever the data."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erario.functions.numbers import locale_decimal, locale_long
from erario.operators import indicators, shares
from erario.plans import ledger_reports
from erario.plans.inputs import LedgerInputs


def locale_text(value: decimal.Decimal, thousands: bool) -> str:
    sign = "-" if value < 0 else ""
    whole, frac = f"{abs(value):.2f}".split(".")
    if thousands:
        whole = f"{int(whole):,}".replace(",", ".")
    return f"{sign}{whole},{frac}"


amounts = st.decimals(min_value=-(10**15), max_value=10**15, places=2, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(amounts, st.booleans()), min_size=1, max_size=200))
def test_formatting_then_parsing_an_amount_returns_it(spark, values):
    rows = [(locale_text(v, t), str(v)) for v, t in values]
    df = spark.createDataFrame(rows, "text string, want string")
    got = df.select(locale_decimal("text").alias("v"), F.col("want").cast("decimal(18,2)").alias("w")).collect()
    assert all(r.v == r.w for r in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=100))
def test_locale_integers_round_trip(spark, values):
    df = spark.createDataFrame([(f"{v:,}".replace(",", "."), v) for v in values], "text string, want long")
    assert all(r[0] == r[1] for r in df.select(locale_long("text"), "want").collect())


def test_shares_add_up_to_100(spark, odd):
    inputs = LedgerInputs(spark, odd)
    pivot = indicators.stage_pivot(inputs.complete_gold())
    for df, keys, col in [
        (shares.subfunction_share(pivot), ["ano_exercicio"], "participacao_percentual"),
        (shares.subfunction_share(pivot, ("Saúde", "Educação", "Cultura"), by_function=True), ["nome_funcao", "ano_exercicio"], "participacao_percentual"),
        (shares.subfunction_share_all(inputs.complete_gold()), ["ano_exercicio", "cod_funcao"], "participacao_percentual"),
        (shares.subfunction_share_all(inputs.complete_gold(), by="cod_subfuncao"), ["ano_exercicio", "cod_funcao"], "participacao_percentual"),
    ]:
        totals = df.groupBy(*keys).agg(F.sum(col).alias("t")).collect()
        assert totals and all(abs(r.t - 100.0) < 1e-9 for r in totals)
    entity = shares.function_share_of_total(inputs.ledger).where(F.col("participacao").isNotNull())
    sums = entity.groupBy("cod_ibge", "ano_exercicio").agg(F.sum("participacao").alias("t"), F.min("valor").alias("m"))
    assert all(abs(r.t - 100.0) < 1e-6 for r in sums.where(F.col("m") >= 0).collect())


def test_results_do_not_depend_on_partitioning(spark, odd):
    base = LedgerInputs(spark, odd)
    shuffled = LedgerInputs.from_frames(
        base.ledger.repartition(7, F.rand(seed=3)), base.price_index.repartition(3), base.catalog
    )
    for name in ("execution_rate", "hierarchy_consistency", "stage_totals", "validation_report", "function_per_capita"):
        a = sorted(map(tuple, getattr(ledger_reports, name)(spark, base).collect()), key=str)
        b = sorted(map(tuple, getattr(ledger_reports, name)(spark, shuffled).collect()), key=str)
        assert len(a) == len(b)
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                assert (u == v) or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u))), name
