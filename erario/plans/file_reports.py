"""Named reports and jobs over the landing files and the report lines.

Each function takes ``(spark, root)`` and reads the tables of ``root``.
Jobs that write (ingest, gold, quarantine, merge) write into a fresh folder
under the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.errors import ContractError
from erario.operators import coverage, refilings
from erario.operators.deflation import year_end_index
from erario.plans import gold as gold_job
from erario.plans import ingest, refresh, upkeep
from erario.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from erario.session import fresh_folder
from erario.sources import archives as landing
from erario.sources import reports, tables


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """Zip archives of the landing files with their size and arrival time."""
    return landing.archive_scan(tables.filing_archives(spark, root))


def archive_expand(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every member of the zip archives."""
    files = tables.filing_archives(spark, root)
    return landing.archive_expand(files.where(F.col("path").endswith(".zip")))


def preamble_years(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal year of each report file, from its first line."""
    return reports.preamble_years(tables.filing_lines(spark, root))


def filing_delays(spark: SparkSession, root: str) -> DataFrame:
    """Days between the end of each report's fiscal year and its arrival."""
    return reports.filing_delays(tables.filing_lines(spark, root))


def filing_progress(spark: SparkSession, root: str) -> DataFrame:
    """How many entities and states had filed for each fiscal year, month by month."""
    return coverage.filing_progress(reports.report_rows(tables.filing_lines(spark, root), extra=("received_at",)))


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every report data line, bound by header name."""
    return reports.report_rows(tables.filing_lines(spark, root))


def malformed_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Report data lines that do not parse cleanly, with the reason."""
    return reports.malformed_report_lines(tables.filing_lines(spark, root))


def refiling_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose amount changed between the first and the latest received version."""
    return ingest.refiling_changes(tables.filing_lines(spark, root))


def duplicate_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Report files whose whole content repeats another file."""
    return refilings.duplicate_report_files(tables.filing_lines(spark, root))


def ingest_archives(spark: SparkSession, root: str) -> DataFrame:
    """Zipped reports of the landing files -> validated silver ledger (read back)."""
    silver = fresh_folder(spark, "silver")
    result = ingest.ingest_archives(tables.filing_archives(spark, root), tables.function_catalog(spark, root), silver)
    if result.silver_path is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return ingest.read_silver(spark, result.silver_path)


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Archives found, report files expanded and rows validated by one archive ingest."""
    files = tables.filing_archives(spark, root)
    silver = fresh_folder(spark, "silver")
    try:
        result = ingest.ingest_archives(files, tables.function_catalog(spark, root), silver)
        counts = (result.archives, result.reports, result.rows)
    except ContractError as err:
        result = err.result
        if result is None:  # no report rows at all: count the archives and members directly
            zips = files.where(F.col("path").endswith(".zip"))
            members = landing.archive_expand(zips).where(F.col("member").endswith(".csv"))
            counts = (zips.count(), members.select("archive", "member").distinct().count(), 0)
        else:
            counts = (result.archives, result.reports, 0)
    schema = "arquivos_compactados bigint, arquivos_csv bigint, linhas_validadas bigint"
    return spark.createDataFrame([counts], schema)


def ingest_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Failures of the parsed report lines against the contract; silver is written when there are none."""
    silver = fresh_folder(spark, "silver")
    return ingest.ingest_lines(
        tables.filing_lines(spark, root), tables.function_catalog(spark, root), silver, raise_on_failure=False
    )


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold ledger in money of the latest fiscal year, written and read back."""
    return gold_job.build_gold(
        tables.ledger_entries(spark, root), tables.price_index_months(spark, root), fresh_folder(spark, "gold")
    )


def gold_in_newest_money(spark: SparkSession, root: str) -> DataFrame:
    """Gold ledger in money of the newest year of the price index, even if the ledger ends earlier."""
    index = tables.price_index_months(spark, root)
    newest = year_end_index(index).where("numero_indice > 0").agg(F.max("ano")).first()[0]
    return gold_job.build_gold(
        tables.ledger_entries(spark, root), index, fresh_folder(spark, "gold"), newest, view_name="gold_newest_money"
    )


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows passing every check, written to silver (failing rows go to quarantine)."""
    silver, quarantine = fresh_folder(spark, "silver"), fresh_folder(spark, "quarantine")
    ingest.quarantine_split(tables.ledger_entries(spark, root), silver, quarantine)
    return ingest.read_silver(spark, silver)


def repair_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows that pass every check once certain faults are repaired (others go to quarantine)."""
    silver, quarantine = fresh_folder(spark, "silver"), fresh_folder(spark, "quarantine")
    ingest.repair_ledger(tables.ledger_entries(spark, root), tables.function_catalog(spark, root), silver, quarantine)
    return ingest.read_silver(spark, silver)


def merge_refilings(spark: SparkSession, root: str) -> DataFrame:
    """Silver after merging every report in arrival order, latest version per key."""
    rows = ingest.versioned_rows(tables.filing_lines(spark, root), tables.function_catalog(spark, root))
    merged = ingest.merge_refilings(spark, rows, fresh_folder(spark, "silver"))
    return merged.select(*LEDGER_COLUMNS, "received_at")


def gold_from_refilings(spark: SparkSession, root: str) -> DataFrame:
    """Gold kept current while reports arrive month by month."""
    return upkeep.gold_from_refilings(
        tables.filing_lines(spark, root), tables.function_catalog(spark, root), tables.price_index_months(spark, root),
        fresh_folder(spark, "silver"), fresh_folder(spark, "gold"),
    )


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and sums of the tables that one refresh from the state archives leaves behind."""
    return refresh.refresh_reports(
        spark, tables.state_archives(spark, root), tables.price_index_months(spark, root),
        tables.function_catalog(spark, root), fresh_folder(spark, "published"),
    )


def profile_from_refilings(spark: SparkSession, root: str) -> DataFrame:
    """Profile of silver per fiscal year and overall, kept current while reports arrive."""
    return upkeep.profile_from_refilings(
        tables.filing_lines(spark, root), tables.function_catalog(spark, root),
        fresh_folder(spark, "silver"), fresh_folder(spark, "profile"),
    )
