"""Shares: subfunctions within a function, functions within an entity's
spending, and category frequencies.

Each share divides by a window sum over a small group (the subfunctions of a
year, the functions of an entity-year), after the amounts have been
aggregated, so no window ever spans raw ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.accounts import is_function_row
from erario.functions.numbers import round_half_away
from erario.schema import CATEGORY_COLUMNS, HEALTH, PAID


def subfunction_share(pivot: DataFrame, functions=(HEALTH,), by_function: bool = False) -> DataFrame:
    """Share of each subfunction name in the year's paid real spending of a function.

    Subfunctions group by name; rows without a subfunction name (function
    rows) and non-positive sums are dropped before the yearly total is taken,
    so the shares add up to 100 per year.
    """
    keys = (["nome_funcao"] if by_function else []) + ["ano_exercicio"]
    grouped = (
        pivot.where(F.col("nome_funcao").isin(list(functions)))
        .groupBy(*keys, "nome_subfuncao")
        .agg(F.sum(F.coalesce(F.col("valor_pago"), F.lit(0))).alias("valor_pago_subfuncao"))
        .where(F.col("nome_subfuncao").isNotNull() & (F.col("valor_pago_subfuncao") > 0))
    )
    total = F.sum("valor_pago_subfuncao").over(Window.partitionBy(*keys))
    return grouped.withColumn(
        "participacao_percentual",
        F.col("valor_pago_subfuncao").cast("double") / total.cast("double") * F.lit(100.0),
    )


def subfunction_share_all(gold: DataFrame, by: str = "nome_subfuncao") -> DataFrame:
    """Share of each subfunction in its function's paid real subfunction spending.

    Subfunctions are told apart by ``by``: their name (default) or their
    code (``cod_subfuncao``), which keeps apart subfunctions that share a name.
    """
    grouped = (
        gold.where((F.col("etapa_despesa") == PAID) & F.col("cod_subfuncao").isNotNull())
        .groupBy("ano_exercicio", "cod_funcao", by)
        .agg(F.sum("valor_real").alias("valor"))
        .where(F.col("valor") > 0)
    )
    total = F.sum("valor").over(Window.partitionBy("ano_exercicio", "cod_funcao"))
    share = F.lit(100.0) * F.col("valor").cast("double") / total.cast("double")
    return grouped.withColumn("participacao_percentual", F.when(total != 0, share))


def function_share_of_total(ledger: DataFrame) -> DataFrame:
    """Each function's share of an entity's paid function-level spending in a year."""
    grouped = (
        ledger.where(is_function_row() & (F.col("etapa_despesa") == PAID))
        .groupBy("cod_ibge", "ano_exercicio", "cod_funcao")
        .agg(F.sum("valor").alias("valor"))
    )
    total = F.sum("valor").over(Window.partitionBy("cod_ibge", "ano_exercicio"))
    share = F.when(total > 0, F.lit(100.0) * F.col("valor").cast("double") / total.cast("double"))
    return grouped.withColumn("participacao", share)


def category_frequency(ledger: DataFrame, column: str = "nome_funcao") -> DataFrame:
    """Rows per non-NULL value of ``column`` and their percentage of all rows.

    The denominator counts every row, NULL values included, so the shares of
    the listed values need not reach 100.
    """
    if column not in CATEGORY_COLUMNS:
        raise ValueError(f"category column must be one of {', '.join(CATEGORY_COLUMNS)}, not {column!r}")
    total = ledger.select(F.count(F.lit(1))).scalar()
    counts = ledger.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("contagem"))
    return counts.select(
        F.col(column).alias("categoria"),
        "contagem",
        round_half_away(F.col("contagem").cast("double") * F.lit(100.0) / total.cast("double")).alias("percentual"),
    )


def top_categories(ledger: DataFrame, column: str = "nome_subfuncao", n: int = 15) -> DataFrame:
    """The ``n`` most frequent values of ``column`` (ties by value, binary order)."""
    return category_frequency(ledger, column).orderBy(F.desc("contagem"), F.asc("categoria")).limit(n)
