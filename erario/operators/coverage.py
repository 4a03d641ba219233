"""Who filed when: completeness of years, regular filers, gaps and namesakes.

Late filers make the latest year incomplete, so most reports keep only the
complete years: those in which every state filed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.accounts import municipality
from erario.schema import EXPECTED_STATES

# Above this many complete years the filter becomes a semi join.
MAX_LITERAL_YEARS = 10_000


def completeness(ledger: DataFrame, entity_col: str = "uf") -> DataFrame:
    """``ano_exercicio, qtd_capitais``: distinct non-NULL ``entity_col`` per year.

    Run it on the whole ledger, before any other filter.
    """
    return ledger.groupBy("ano_exercicio").agg(F.countDistinct(entity_col).alias("qtd_capitais"))


def complete_years(ledger: DataFrame, expected: int = EXPECTED_STATES, entity_col: str = "uf") -> DataFrame:
    """``ano_exercicio`` of the years in which exactly ``expected`` states filed."""
    return completeness(ledger, entity_col).where(F.col("qtd_capitais") == expected).select("ano_exercicio")


def complete_year_list(ledger: DataFrame, expected: int = EXPECTED_STATES, entity_col: str = "uf") -> list[int] | None:
    """The complete years as a sorted list, or None when there are too many to inline."""
    rows = complete_years(ledger, expected, entity_col).limit(MAX_LITERAL_YEARS + 1).collect()
    if len(rows) > MAX_LITERAL_YEARS:
        return None
    return sorted(r[0] for r in rows)


def in_complete_years(
    df: DataFrame, ledger: DataFrame, expected: int = EXPECTED_STATES, years: list[int] | None = None
) -> DataFrame:
    """Keep the rows of ``df`` whose ``ano_exercicio`` is a complete year of ``ledger``.

    The year list is small (one entry per fiscal year), so it is inlined as an
    ``IN`` filter that reaches the Parquet scan and prunes year partitions;
    an unexpectedly long list falls back to a semi join.
    """
    if years is None:
        years = complete_year_list(ledger, expected)
    if years is None:
        return df.join(complete_years(ledger, expected), "ano_exercicio", "left_semi")
    return df.where(F.col("ano_exercicio").isin(years))


def municipality_names(ledger: DataFrame) -> DataFrame:
    """``instituicao, municipio`` for each distinct filer name, NULL included."""
    return ledger.select("instituicao").distinct().withColumn("municipio", municipality("instituicao"))


def always_reporting(ledger: DataFrame) -> DataFrame:
    """``municipio, uf`` of the cities present in every year of the ledger.

    Incomplete years count too. Namesakes within one state merge.
    """
    total_years = ledger.select(F.countDistinct("ano_exercicio")).scalar()
    # Distinct filer names per state and year are few; derive the city there.
    filers = ledger.select("instituicao", "uf", "ano_exercicio").distinct()
    per_city = filers.withColumn("municipio", municipality("instituicao")).groupBy("uf", "municipio").agg(
        F.countDistinct("ano_exercicio").alias("_anos")
    )
    return per_city.where(F.col("_anos") == total_years).select("municipio", "uf")


def missing_filers(ledger: DataFrame) -> DataFrame:
    """``cod_ibge, uf`` of entities that filed the year before the latest but not the latest."""
    latest = ledger.select(F.max("ano_exercicio")).scalar()
    recent = ledger.where(F.col("ano_exercicio") >= latest - 1)
    per_entity = recent.groupBy("cod_ibge").agg(
        F.max(F.when(F.col("ano_exercicio") == latest - 1, F.col("uf"))).alias("uf"),
        F.max((F.col("ano_exercicio") == latest - 1).cast("int")).alias("_prev"),
        F.max((F.col("ano_exercicio") == latest).cast("int")).alias("_cur"),
    )
    return per_entity.where((F.col("_prev") == 1) & (F.col("_cur") == 0)).select("cod_ibge", "uf")


def filing_history(ledger: DataFrame) -> DataFrame:
    """Per entity: years filed, first and last year, and the years missing between them."""
    entity_years = ledger.groupBy("cod_ibge", "ano_exercicio").agg(F.max("uf").alias("_uf"))
    per_entity = entity_years.groupBy("cod_ibge").agg(
        F.max("_uf").alias("uf"),
        F.count("ano_exercicio").alias("anos"),
        F.min("ano_exercicio").alias("primeiro_ano"),
        F.max("ano_exercicio").alias("ultimo_ano"),
        # One entry per fiscal year the entity filed: bounded by the years.
        F.collect_set("ano_exercicio").alias("_anos"),
    )
    gaps = F.array_sort(
        F.array_except(F.sequence(F.col("primeiro_ano"), F.col("ultimo_ano")), F.col("_anos"))
    )
    return per_entity.select(
        "cod_ibge",
        "uf",
        "anos",
        F.col("primeiro_ano").cast("int").alias("primeiro_ano"),
        F.col("ultimo_ano").cast("int").alias("ultimo_ano"),
        F.coalesce(gaps, F.array().cast("array<int>")).cast("array<int>").alias("lacunas"),
    )


def entities_per_state_year(ledger: DataFrame) -> DataFrame:
    """``uf, ano_exercicio, entidades, linhas``: filers and rows per state and year."""
    return ledger.groupBy("uf", "ano_exercicio").agg(
        F.countDistinct("cod_ibge").alias("entidades"), F.count(F.lit(1)).alias("linhas")
    )


def namesake_entities(ledger: DataFrame) -> DataFrame:
    """``municipio, entidades, ufs`` for city names held by more than one entity code."""
    filers = ledger.select("instituicao", "cod_ibge", "uf").distinct()
    named = filers.withColumn("municipio", municipality("instituicao")).where(F.col("municipio").isNotNull())
    per_name = named.groupBy("municipio").agg(
        F.countDistinct("cod_ibge").alias("entidades"), F.countDistinct("uf").alias("ufs")
    )
    return per_name.where(F.col("entidades") > 1)


def steady_filers(ledger: DataFrame) -> DataFrame:
    """``cod_ibge, ano_exercicio, populacao`` of the entities that filed in every year of the ledger.

    One row per entity and year, with the largest population it reported.
    Incomplete years count too, so every year describes the same entities.
    """
    entity_years = ledger.groupBy("cod_ibge", "ano_exercicio").agg(F.max("populacao").alias("populacao"))
    total_years = ledger.select(F.countDistinct("ano_exercicio")).scalar()
    steady = entity_years.groupBy("cod_ibge").agg(F.count("ano_exercicio").alias("_anos")).where(F.col("_anos") == total_years)
    return entity_years.where("ano_exercicio IS NOT NULL").join(steady.select("cod_ibge"), "cod_ibge", "left_semi")


def utc_month(instant) -> Column:
    """First day of the calendar month (UTC) of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def filing_progress(rows: DataFrame, expected: int = EXPECTED_STATES) -> DataFrame:
    """``ano_exercicio, mes, novas, acumuladas, estados, completo`` for each month with new filers.

    ``rows`` are report rows with ``received_at``. Only the first arrival of
    an entity, and of a state, counts for a fiscal year: both are found by
    one aggregation each, so the running sums see one row per month.
    """

    def first_months(column: str, counted: str, other: str) -> DataFrame:
        firsts = rows.where(F.col(column).isNotNull()).groupBy("ano_exercicio", column).agg(F.min("received_at").alias("_em"))
        monthly = firsts.groupBy("ano_exercicio", utc_month("_em").alias("mes")).agg(F.count(F.lit(1)).alias(counted))
        return monthly.withColumn(other, F.lit(0).cast("long"))

    months = (
        first_months("cod_ibge", "novas", "_estados")
        .unionByName(first_months("uf", "_estados", "novas"))
        .groupBy("ano_exercicio", "mes")
        .agg(F.sum("novas").alias("novas"), F.sum("_estados").alias("_estados"))
    )
    so_far = Window.partitionBy("ano_exercicio").orderBy("mes")
    return (
        months.withColumns({"acumuladas": F.sum("novas").over(so_far), "estados": F.sum("_estados").over(so_far)})
        .where("novas > 0")
        .select("ano_exercicio", "mes", "novas", "acumuladas", "estados", (F.col("estados") == expected).alias("completo"))
    )
