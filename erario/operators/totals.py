"""Yearly totals, their changes and per-capita spending.

Inputs carry ``valor_real`` and are restricted to the years a report covers
(usually the complete years). Several reports reproduce published figures
that add every account level together or divide by population summed over
rows; their docstrings say so, and sibling reports give the figures counted
once at function level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.accounts import is_function_row
from erario.functions.numbers import positive_ratio, ratio, round_half_away
from erario.schema import CARRY_UNVERIFIED, CARRY_VERIFIED, COMMITTED, PAID, VERIFIED

# Relative rank error of the approximate percentiles (1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def paid_rows(gold: DataFrame, function_level: bool = False) -> DataFrame:
    """Rows of the paid stage, optionally only at function level."""
    cond = F.col("etapa_despesa") == PAID
    if function_level:
        cond = cond & is_function_row()
    return gold.where(cond)


def nominal_vs_real(gold: DataFrame, function_level: bool = False) -> DataFrame:
    """``ano_exercicio, total_nominal, total_real``: paid totals per year.

    With ``function_level=False`` every account level is added, so money is
    counted several times (totals contain functions, which contain
    subfunctions), as the published chart does. ``function_level=True``
    counts each amount once.
    """
    return (
        paid_rows(gold, function_level)
        .groupBy("ano_exercicio")
        .agg(F.sum("valor").alias("total_nominal"), F.sum("valor_real").alias("total_real"))
    )


def in_billions(totals: DataFrame) -> DataFrame:
    """Restate yearly totals in billions, for display."""
    return totals.select(
        "ano_exercicio",
        (F.col("total_nominal").cast("double") / F.lit(1e9)).alias("valor_nominal_bi"),
        (F.col("total_real").cast("double") / F.lit(1e9)).alias("valor_real_bi"),
    )


def year_over_year(totals: DataFrame, value: str = "total_real", by=()) -> DataFrame:
    """Add ``variacao`` and ``variacao_percentual`` against the previous row's year.

    The window is partitioned by ``by`` (e.g. the function) and ordered by
    year; each partition holds one row per year, so it stays small.
    """
    w = Window.partitionBy(*by).orderBy("ano_exercicio") if by else Window.orderBy("ano_exercicio")
    prev = F.lag(value).over(w)
    return totals.withColumns(
        {
            "variacao": (F.col(value) - prev),
            "variacao_percentual": F.when(prev != 0, F.lit(100.0) * ratio(F.col(value) - prev, prev)),
        }
    )


def function_trend(gold: DataFrame) -> DataFrame:
    """Nominal and real paid totals per year and function (function level)."""
    return (
        paid_rows(gold, function_level=True)
        .groupBy("ano_exercicio", "cod_funcao")
        .agg(F.sum("valor").alias("total_nominal"), F.sum("valor_real").alias("total_real"))
    )


def _entity_years(rows: DataFrame, all_rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` summed per ``by`` columns, entity and year (``_s``), with the entity's population (``_p``).

    The population is the largest in all rows of the entity and year.
    """
    spent = rows.groupBy(*by, "cod_ibge", "ano_exercicio").agg(F.sum("valor_real").alias("_s"))
    people = all_rows.groupBy("cod_ibge", "ano_exercicio").agg(F.max("populacao").alias("_p"))
    return spent.join(people, ["cod_ibge", "ano_exercicio"], "left")


def stage_totals(gold: DataFrame, level: str = "all", population: str = "rows") -> DataFrame:
    """Real spending per stage text, in money, millions and per inhabitant.

    As published (the defaults): every account level is added and population
    is summed over rows, so an entity counts once per row (a row without a
    real value still adds its population). ``level="function"`` counts money
    once, and ``population="entity_year"`` counts each entity once a year,
    with its largest population of that year in ``gold``.
    """
    rows = gold.where(is_function_row()) if level == "function" else gold
    per_row = rows.select("etapa_despesa", F.col("valor_real").alias("_s"), F.col("populacao").alias("_p"))
    counted = _entity_years(rows, gold, "etapa_despesa") if population == "entity_year" else per_row
    grouped = counted.groupBy("etapa_despesa").agg(F.sum("_s").alias("_s"), F.sum("_p").alias("_p"))
    s = F.col("_s").cast("double")
    divides = F.col("_p") > 0 if population == "entity_year" else F.col("_p") != 0
    return grouped.select(
        "etapa_despesa",
        round_half_away(s).alias("total_valor_real"),
        round_half_away(s / F.lit(1e6)).alias("total_valor_milhoes"),
        round_half_away(F.when(divides, s / F.col("_p").cast("double"))).alias("despesa_per_capita"),
    )


def function_per_capita(gold: DataFrame, level: str = "all", population: str = "rows") -> DataFrame:
    """Paid real spending per inhabitant by function: pooled ratio and mean of ratios.

    As published (the defaults): function and subfunction rows are taken
    together, population is summed over rows and the mean is that of the
    rows. ``level="function"`` counts money once; ``population="entity_year"``
    counts each entity once a year, in the mean too. Column names keep the
    published spelling.
    """
    functions = ["cod_funcao", "nome_funcao"]
    rows = paid_rows(gold, function_level=level == "function").where("cod_funcao IS NOT NULL")
    per_row = rows.select(*functions, F.col("valor_real").alias("_s"), F.col("populacao").alias("_p"))
    counted = _entity_years(rows, gold, *functions) if population == "entity_year" else per_row
    own_ratio = F.when(F.col("_p") != 0, F.col("_s").cast("double") / F.col("_p").cast("double"))
    grouped = counted.groupBy(*functions).agg(F.sum("_s").alias("_s"), F.sum("_p").alias("_p"), F.avg(own_ratio).alias("_m"))
    return grouped.select(
        *functions,
        round_half_away(ratio("_s", "_p")).alias("total_valor_per_capta"),
        round_half_away("_m").alias("media_valor_per_capta"),
    )


def top_functions(per_capita: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` functions with the highest mean per-capita spending."""
    return per_capita.orderBy(
        F.desc_nulls_last("media_valor_per_capta"), F.asc_nulls_last("cod_funcao"), F.asc_nulls_last("nome_funcao")
    ).limit(n)


def entity_function_per_capita(gold: DataFrame) -> DataFrame:
    """``cod_ibge, ano_exercicio, cod_funcao, _soma, per_capita`` of paid function rows.

    ``per_capita`` = paid real sum / largest population, over rows with a
    positive population.
    """
    rows = paid_rows(gold, function_level=True).where(F.col("populacao") > 0)
    grouped = rows.groupBy("cod_ibge", "ano_exercicio", "cod_funcao").agg(
        F.sum("valor_real").alias("_soma"), F.max("populacao").alias("_pop")
    )
    return grouped.withColumn("per_capita", ratio("_soma", "_pop"))


def per_capita_by_function_year(gold: DataFrame, all_rows: DataFrame) -> DataFrame:
    """Real paid spending per inhabitant by year and function, each entity counted once.

    An entity's population is its largest population among all its rows of
    the year (``all_rows``), summed over the entities with paid function rows.
    Both sides are pre-aggregated to one row per entity-year (and function)
    before the join, so the join moves little data and tolerates hot entities.
    """
    spent = (
        paid_rows(gold, function_level=True)
        .groupBy("cod_ibge", "ano_exercicio", "cod_funcao")
        .agg(F.sum("valor_real").alias("_soma"))
    )
    pop = all_rows.groupBy("cod_ibge", "ano_exercicio").agg(F.max("populacao").alias("_pop"))
    joined = spent.join(pop, ["cod_ibge", "ano_exercicio"], "left")
    grouped = joined.groupBy("ano_exercicio", "cod_funcao").agg(
        F.sum("_soma").cast("decimal(28,2)").alias("total_real"), F.sum("_pop").alias("populacao_total")
    )
    return grouped.withColumn("per_capita", positive_ratio("total_real", "populacao_total"))


def per_capita_quantiles(gold: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of entities' per-capita paid spending.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    partial sketches, so no group is ever gathered whole.
    """
    x = entity_function_per_capita(gold).where(F.col("_soma").isNotNull())
    grouped = x.groupBy("ano_exercicio", "cod_funcao").agg(
        F.count("per_capita").alias("entidades"),
        F.percentile_approx("per_capita", [0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select(
        "ano_exercicio", "cod_funcao", "entidades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def top_entities_per_function(gold: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` entities with the highest per-capita paid spending per year and function.

    ``row_number() <= n`` lets Spark keep only the top rows of each group on
    the map side (window group limit) before the shuffle.
    """
    x = entity_function_per_capita(gold)
    w = Window.partitionBy("ano_exercicio", "cod_funcao").orderBy(
        F.desc_nulls_last("per_capita"), F.asc("cod_ibge")
    )
    ranked = x.withColumn("posicao", F.row_number().over(w))
    return ranked.where(F.col("posicao") <= n).select(
        "ano_exercicio", "cod_funcao", F.col("posicao").cast("int").alias("posicao"), "cod_ibge", "per_capita"
    )


def steady_filers_trend(gold: DataFrame, panel: DataFrame) -> DataFrame:
    """Committed and paid real spending per year and function of a fixed panel of entities.

    ``panel`` has one row per entity and year with its population (see
    ``coverage.steady_filers``). ``pago_per_capita`` divides by the whole
    panel's population of the year, also for functions that only some
    entities have, so the figures of all functions can be added.
    """
    stage = F.col("etapa_despesa")
    spent = (
        gold.where(is_function_row())
        .groupBy("cod_ibge", "ano_exercicio", "cod_funcao")
        .agg(
            F.sum(F.when(stage == COMMITTED, F.col("valor_real"))).alias("_e"),
            F.sum(F.when(stage == PAID, F.col("valor_real"))).alias("_p"),
        )
        .join(panel.select("cod_ibge").distinct(), "cod_ibge", "left_semi")
        .groupBy("ano_exercicio", "cod_funcao")
        .agg(F.sum("_e").cast("decimal(28,2)").alias("empenhado"), F.sum("_p").cast("decimal(28,2)").alias("pago"))
    )
    people = panel.groupBy("ano_exercicio").agg(F.sum("populacao").alias("_pop"))
    return spent.join(people, "ano_exercicio").select(
        "ano_exercicio", "cod_funcao", "empenhado", "pago",
        positive_ratio("pago", "empenhado", 100.0).alias("taxa_execucao"),
        positive_ratio("pago", "_pop").alias("pago_per_capita"),
    )


def unaccounted_commitments(ledger: DataFrame) -> DataFrame:
    """Money committed but neither paid nor carried over, per year, entity and function.

    ``nao_liquidado`` is what was committed, not verified and not carried
    over; ``nao_pago`` what was verified, not paid and not carried over. Both
    are 0 in sound accounts, and negative when too much was carried over.
    """
    def amount(stage: str):
        return F.coalesce(F.sum(F.when(F.col("etapa_despesa") == stage, F.col("valor"))), F.lit(0)).cast("decimal(28,2)")

    sums = ledger.where(is_function_row()).groupBy("ano_exercicio", "cod_ibge", "cod_funcao").agg(
        amount(COMMITTED).alias("empenhado"), amount(VERIFIED).alias("_l"), amount(PAID).alias("_p"),
        amount(CARRY_UNVERIFIED).alias("_n"), amount(CARRY_VERIFIED).alias("_r"),
    )
    return sums.select(
        "ano_exercicio", "cod_ibge", "cod_funcao", "empenhado",
        (F.col("empenhado") - F.col("_l") - F.col("_n")).cast("decimal(28,2)").alias("nao_liquidado"),
        (F.col("_l") - F.col("_p") - F.col("_r")).cast("decimal(28,2)").alias("nao_pago"),
    )
