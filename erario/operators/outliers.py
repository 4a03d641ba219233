"""Entities whose spending lies far outside that of their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.numbers import ratio
from erario.operators.ranks import grouped_quantiles
from erario.operators.totals import paid_rows
from erario.session import drop_staged, stage

# Distance from the quartiles, in interquartile ranges, beyond which a value is an outlier.
FENCE = 1.5


def spending_outliers(ledger: DataFrame, fence: float = FENCE) -> DataFrame:
    """``cod_ibge, ano_exercicio, cod_funcao, per_capita, limite_inferior, limite_superior``.

    Compares each entity's nominal paid spending per inhabitant with that of
    all entities for the same year and function, and returns those outside
    the quartiles by more than ``fence`` interquartile ranges. Double filings
    count twice and therefore show up. Rows without an amount or a positive
    population are left out.
    """
    group = ["ano_exercicio", "cod_funcao"]
    spent = (
        paid_rows(ledger, function_level=True)
        .groupBy("cod_ibge", *group)
        .agg(F.sum("valor").alias("_soma"), F.max("populacao").alias("_pop"))
        .where("_soma IS NOT NULL AND _pop > 0")
        .select("cod_ibge", *group, ratio("_soma", "_pop").alias("per_capita"))
    )
    spent, path = stage(spent, "per-capita")
    quartiles = grouped_quantiles(spent, group, "per_capita", {"q25": 0.25, "q75": 0.75}, tie="cod_ibge")
    reach = F.lit(float(fence)) * (F.col("q75") - F.col("q25"))
    same = [spent[c].eqNullSafe(quartiles[c]) for c in group]
    found, _ = stage(
        spent.join(quartiles, same)
        .select(
            "cod_ibge", *[spent[c] for c in group], "per_capita",
            (F.col("q25") - reach).alias("limite_inferior"), (F.col("q75") + reach).alias("limite_superior"),
        )
        .where("per_capita < limite_inferior OR per_capita > limite_superior"),
        "outliers",
    )
    drop_staged(ledger.sparkSession, path)
    return found
