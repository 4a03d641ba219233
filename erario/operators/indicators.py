"""Execution indicators: the wide stage table, execution and payment rates,
per-capita spending and the focus city against its peers.

Operators take a ledger carrying ``valor_real`` (see
``erario.operators.deflation.with_real_values``), already restricted to the
years a report covers. A stage with no row is NULL in the wide tables, never
0: the rates below tell "nothing committed" apart from "nothing recorded".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.accounts import is_function_row, municipality
from erario.functions.numbers import positive_ratio
from erario.schema import (
    CARRY_UNVERIFIED,
    CARRY_VERIFIED,
    COMMITTED,
    FOCUS_FUNCTIONS,
    HEALTH,
    PAID,
    PEERS_LABEL,
    STAGES,
    VERIFIED,
)

PIVOT_KEYS = (
    "instituicao",
    "uf",
    "ano_exercicio",
    "cod_funcao",
    "nome_funcao",
    "cod_subfuncao",
    "nome_subfuncao",
    "populacao",
)
WIDE_KEYS = (
    "ano_exercicio",
    "cod_ibge",
    "instituicao",
    "uf",
    "populacao",
    "conta",
    "cod_funcao",
    "nome_funcao",
    "cod_subfuncao",
    "nome_subfuncao",
)


def stage_sums(amount: str = "valor_real") -> list[Column]:
    """One ``sum(amount)`` per stage, over the rows of exactly that stage text."""
    return [
        F.sum(F.when(F.col("etapa_despesa") == stage, F.col(amount))).alias(column) for stage, column in STAGES
    ]


def pivot_stages(df: DataFrame, keys, amount: str = "valor_real") -> DataFrame:
    """Long to wide: one row per ``keys`` group with a column per stage.

    Conditional sums in a single aggregation: one shuffle with map-side
    partial aggregation (``pivot`` would plan an extra pass for the values).
    """
    return df.groupBy(*keys).agg(*stage_sums(amount))


def stage_pivot(gold: DataFrame, functions=FOCUS_FUNCTIONS) -> DataFrame:
    """Wide real amounts by stage for the rows of the named functions."""
    rows = gold.where(F.col("nome_funcao").isin(list(functions)))
    return pivot_stages(rows, PIVOT_KEYS)


def wide_ledger(gold: DataFrame) -> DataFrame:
    """The whole ledger in wide form: one row per entity, year and account."""
    return pivot_stages(gold, WIDE_KEYS)


def execution_rate(pivot: DataFrame) -> DataFrame:
    """Paid over committed, pooled over entities, per year and function (percent).

    ``taxa_execucao`` is 0 when nothing positive was committed and NULL when
    something was committed but nothing was recorded as paid.
    """
    totals = (
        pivot.where(F.col("cod_subfuncao").isNull())
        .groupBy("ano_exercicio", "nome_funcao")
        .agg(F.sum("valor_empenhado").alias("total_empenhado"), F.sum("valor_pago").alias("total_pago"))
    )
    e, p = F.col("total_empenhado"), F.col("total_pago")
    rate = F.when(e > 0, (p.cast("double") / e.cast("double")) * F.lit(100.0)).otherwise(F.lit(0.0))
    return totals.withColumn("taxa_execucao", rate)


def payment_vs_carryover(pivot: DataFrame) -> DataFrame:
    """Paid and carried-over amounts as fractions of committed, per city and function.

    Groups are (city, state, function) with something committed; the state is
    not returned, so namesakes of two states give two rows.
    """
    rows = pivot.where(F.col("cod_subfuncao").isNull()).withColumn("municipio", municipality("instituicao"))
    carry = F.coalesce(F.col("valor_restos_a_pagar_nao_processados"), F.lit(0)) + F.coalesce(
        F.col("valor_restos_a_pagar_processados"), F.lit(0)
    )
    groups = rows.groupBy("municipio", "uf", "nome_funcao").agg(
        F.sum("valor_empenhado").alias("_e"), F.sum("valor_pago").alias("_p"), F.sum(carry).alias("_r")
    )
    e = F.col("_e").cast("double")
    return groups.where(F.col("_e") > 0).select(
        "municipio",
        "nome_funcao",
        (F.col("_p").cast("double") / e).alias("indice_pagamento"),
        (F.col("_r").cast("double") / e).alias("taxa_residual"),
    )


def _percent_label(fraction: Column) -> Column:
    return F.format_string("%.1f", fraction * F.lit(100.0))


def payment_ranking(pvc: DataFrame, function: str = HEALTH) -> DataFrame:
    """One function's cities by payment index, with a paid-everything flag and a label."""
    idx, carry = F.col("indice_pagamento"), F.col("taxa_residual")
    label = F.when(
        idx.isNotNull(),
        F.concat(
            F.lit(" "),
            _percent_label(idx),
            F.lit("% (Restos: "),
            F.coalesce(_percent_label(carry), F.lit("0.0")),
            F.lit("%)"),
        ),
    )
    return (
        pvc.where(F.col("nome_funcao") == function)
        .select(
            "municipio",
            "indice_pagamento",
            "taxa_residual",
            F.coalesce(idx >= 1, F.lit(False)).alias("paga_tudo"),
            label.alias("rotulo"),
        )
        .orderBy(F.desc_nulls_last("indice_pagamento"), F.asc("municipio"))
    )


def payment_ranking_by_function(pvc: DataFrame, functions=FOCUS_FUNCTIONS) -> DataFrame:
    """Payment-index ranks of cities within each function (ties share the rank)."""
    w = Window.partitionBy("nome_funcao").orderBy(F.desc_nulls_last("indice_pagamento"))
    return pvc.where(F.col("nome_funcao").isin(list(functions))).select(
        "nome_funcao",
        "municipio",
        "indice_pagamento",
        "taxa_residual",
        F.coalesce(F.col("indice_pagamento") >= 1, F.lit(False)).alias("paga_tudo"),
        F.rank().over(w).cast("int").alias("posicao"),
    )


def entity_per_capita(pivot: DataFrame, functions=(HEALTH,), by_function: bool = False) -> DataFrame:
    """Real paid spending per inhabitant, per city and year, for function-level rows.

    Groups ignore the state, so namesakes (and names missing the pattern, as
    ``''``) merge, as the published report does.
    """
    rows = pivot.where(
        F.col("nome_funcao").isin(list(functions))
        & (F.col("populacao") > 0)
        & is_function_row()
    ).withColumn("municipio", municipality("instituicao"))
    keys = (["nome_funcao"] if by_function else []) + ["municipio", "ano_exercicio"]
    grouped = rows.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("valor_pago"), F.lit(0))).alias("_pago"), F.max("populacao").alias("_pop")
    )
    return grouped.select(*keys, (F.col("_pago").cast("double") / F.col("_pop").cast("double")).alias("valor_per_capita"))


def focus_municipality(ledger: DataFrame, focus_entity: int) -> Column:
    """City name of an entity code, from its most frequent filer name (ties: smallest)."""
    names = (
        ledger.where((F.col("cod_ibge") == focus_entity) & F.col("instituicao").isNotNull())
        .groupBy("instituicao")
        .count()
    )
    top = names.select(F.min_by("instituicao", F.struct(-F.col("count"), F.col("instituicao"))).alias("i"))
    return municipality(top.scalar())


def focus_vs_peers(per_capita: DataFrame, focus: Column | str, by_function: bool = False) -> DataFrame:
    """The focus city's series beside the plain mean of all other cities, per year.

    One pass: each row is labelled focus or peer and the groups are averaged;
    the focus has one row per year, so its mean is its value.
    """
    focus_col = F.lit(focus) if isinstance(focus, str) else focus
    rows = per_capita.where(F.col("municipio").isNotNull())
    grupo = F.when(F.col("municipio") == focus_col, focus_col).otherwise(F.lit(PEERS_LABEL))
    keys = (["nome_funcao"] if by_function else []) + ["ano_exercicio"]
    return (
        rows.withColumn("grupo", grupo)
        .groupBy(*keys, "grupo")
        .agg(F.avg("valor_per_capita").alias("valor_per_capita"))
    )


def focus_vs_peers_stacked(per_capita: DataFrame, focus: Column | str) -> DataFrame:
    """The focus comparison built as two series stacked with a union.

    Equal to ``focus_vs_peers``; kept for readers who think of the report as
    "the city's series plus the peers' mean series".
    """
    focus_col = F.lit(focus) if isinstance(focus, str) else focus
    rows = per_capita.where(F.col("municipio").isNotNull())
    own = rows.where(F.col("municipio") == focus_col).select(
        "ano_exercicio", focus_col.alias("grupo"), "valor_per_capita"
    )
    others = (
        rows.where(~F.col("municipio").eqNullSafe(focus_col))
        .groupBy("ano_exercicio")
        .agg(F.avg("valor_per_capita").alias("valor_per_capita"))
        .select("ano_exercicio", F.lit(PEERS_LABEL).alias("grupo"), "valor_per_capita")
    )
    return own.unionByName(others)


def recode_labels(df: DataFrame, mapping: dict, column: str = "grupo") -> DataFrame:
    """Replace whole label values (e.g. a spelling without accents) for display."""
    return df.replace(mapping, subset=[column])


def carryover_by_year(gold: DataFrame) -> DataFrame:
    """Carried-over over committed real spending per year and function (function level)."""
    rows = gold.where(is_function_row())
    stage = F.col("etapa_despesa")
    grouped = rows.groupBy("ano_exercicio", "cod_funcao").agg(
        F.sum(F.when(stage == COMMITTED, F.col("valor_real"))).alias("empenhado"),
        F.sum(F.when(stage.isin(CARRY_UNVERIFIED, CARRY_VERIFIED), F.col("valor_real"))).alias("_restos"),
    )
    restos = F.coalesce(F.col("_restos"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    return grouped.select(
        "ano_exercicio",
        "cod_funcao",
        "empenhado",
        restos.alias("restos"),
        positive_ratio(restos, F.col("empenhado")).alias("taxa_restos"),
    )


def stage_funnel(gold: DataFrame) -> DataFrame:
    """Committed, verified and paid real spending per year and function, with stage conversion rates.

    Function-level rows only, so each amount counts once. ``taxa_liquidacao``
    = 100 x verified / committed and ``taxa_pagamento`` = 100 x paid /
    verified, each NULL unless its denominator is positive: the funnel shows
    whether money stalls before verification or before payment.
    """
    stage = F.col("etapa_despesa")
    grouped = (
        gold.where(is_function_row() & stage.isin(COMMITTED, VERIFIED, PAID))
        .groupBy("ano_exercicio", "cod_funcao")
        .agg(
            F.sum(F.when(stage == COMMITTED, F.col("valor_real"))).alias("empenhado"),
            F.sum(F.when(stage == VERIFIED, F.col("valor_real"))).alias("liquidado"),
            F.sum(F.when(stage == PAID, F.col("valor_real"))).alias("pago"),
        )
    )
    return grouped.withColumns(
        {
            "taxa_liquidacao": positive_ratio("liquidado", "empenhado", 100.0),
            "taxa_pagamento": positive_ratio("pago", "liquidado", 100.0),
        }
    )


def execution_rate_by_entity(ledger: DataFrame) -> DataFrame:
    """Nominal paid over committed per entity, year and function (percent)."""
    stage = F.col("etapa_despesa")
    rows = ledger.where(is_function_row() & stage.isin(COMMITTED, PAID))
    grouped = rows.groupBy("cod_ibge", "ano_exercicio", "cod_funcao").agg(
        F.sum(F.when(stage == COMMITTED, F.col("valor"))).alias("empenhado"),
        F.sum(F.when(stage == PAID, F.col("valor"))).alias("pago"),
    )
    return grouped.withColumn("taxa_execucao", positive_ratio("pago", "empenhado", 100.0))


def state_totals(gold: DataFrame) -> DataFrame:
    """Committed and paid real spending and filers per state and year (function level)."""
    stage = F.col("etapa_despesa")
    return (
        gold.where(is_function_row())
        .groupBy("uf", "ano_exercicio")
        .agg(
            F.sum(F.when(stage == COMMITTED, F.col("valor_real"))).alias("empenhado"),
            F.sum(F.when(stage == PAID, F.col("valor_real"))).alias("pago"),
            F.countDistinct("cod_ibge").alias("entidades"),
        )
    )


def entity_year_summary(ledger: DataFrame) -> DataFrame:
    """Per entity and year: accounts filed, nominal committed and paid, paid per inhabitant."""
    stage = F.col("etapa_despesa")
    fn = is_function_row()
    grouped = ledger.groupBy("cod_ibge", "ano_exercicio").agg(
        F.countDistinct("conta").alias("contas"),
        F.sum(F.when(fn & (stage == COMMITTED), F.col("valor"))).alias("empenhado"),
        F.sum(F.when(fn & (stage == PAID), F.col("valor"))).alias("pago"),
        F.max("populacao").alias("populacao"),
    )
    return grouped.withColumn("pago_per_capita", positive_ratio("pago", "populacao"))

