"""Ingest jobs: landing archives or report lines -> validated silver ledger.

A job parses and classifies every report, stages the result as a Parquet
table in the shared checkpoint folder (so archives are expanded once and a
lost executor re-reads it), checks the whole table against the contract,
and writes the silver Parquet (partitioned by fiscal year) only when no
check fails. A failing table raises one ``ContractError`` carrying every
failure, and nothing is written. An archive that cannot be opened, or a
report without a fiscal year, raises ``IngestError`` naming it.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from erario.errors import ContractError, IngestError
from erario.functions.accounts import DERIVED_COLUMNS, classify
from erario.operators import quality
from erario.operators.quality import FAILURE_SCHEMA, column_failures, failing_checks, type_failures, validation_report
from erario.operators.refilings import keyed_rows, merged_versions, refiling_changes as _refiling_changes
from erario.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, MONEY
from erario.session import drop_staged, path_exists, setting, stage
from erario.sources import archives as landing
from erario.sources import folders, report_folder, reports

# Fiscal years that a task writes side by side; only rows of further ones are sorted by year first.
OPEN_YEARS = "100"
# Failure rows shown in the message of a ContractError.
SAMPLE_FAILURES = 20
# Messages raised inside tasks for unreadable inputs (see sources.archives and sources.reports).
INPUT_FAILURES = ("cannot open archive", "cannot read member", "report file has no fiscal year")


@contextmanager
def reading_inputs():
    """Turn a task failure on an unreadable input into an ``IngestError`` that names it."""
    try:
        yield
    except Exception as exc:
        text = str(exc)
        for marker in INPUT_FAILURES:
            if marker in text:
                # A traceback also quotes the line of code that raised the message, with its placeholders.
                found = [line[line.index(marker) :] for line in text.splitlines() if marker in line and "{" not in line]
                raise IngestError(found[-1] if found else marker) from exc
        raise


log = logging.getLogger(__name__)


@dataclass
class IngestResult:
    """Outcome of an ingest run: where silver went and what was counted."""

    silver_path: str | None
    archives: int
    reports: int
    rows: int


def silver_rows(lines: DataFrame, catalog: DataFrame, extra=()) -> DataFrame:
    """Parsed and classified report rows with the 13 silver columns (plus ``extra``)."""
    parsed = reports.report_rows(lines, extra)
    return classify(parsed, catalog).select(*LEDGER_COLUMNS, *extra)


def read_silver(spark: SparkSession, path: str, extra=()) -> DataFrame:
    """Read a silver (or gold) table back in contract column order; ``extra`` are amounts that gold adds."""
    fields = [*LEDGER_SCHEMA.fields, *(StructField(name, MONEY) for name in extra)]
    df = spark.read.schema(StructType(fields)).parquet(path)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
    return df.select(*cols, *extra)


def write_partitioned(df: DataFrame, path: str, partition: str = "ano_exercicio") -> None:
    """Replace the table at ``path`` with ``df``, partitioned by fiscal year.

    Each task keeps one file a year open, so that no task has to sort its rows.
    """
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_YEARS):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition).parquet(path)


def _raise_failures(failures: DataFrame) -> None:
    sample = failures.orderBy("coluna", "verificacao", "valor_falho").limit(SAMPLE_FAILURES).collect()
    if not sample:
        return
    total = failures.count()
    lines = [f"  {r['coluna']} {r['verificacao']} {r['valor_falho']!r}: {r['n']} rows" for r in sample]
    raise ContractError(
        f"ledger breaks its contract: {total} failing (column, check, value) groups\n" + "\n".join(lines),
        failures=failures,
        sample=sample,
        total=total,
    )


def check_contract(rows: DataFrame) -> DataFrame:
    """Return ``rows`` when they pass the contract; otherwise raise one ``ContractError``.

    Gathers column, type and value failures and repeated keys, and raises once.
    """
    _raise_failures(contract_failures(rows))
    return rows


def contract_failures(rows: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Every contract failure of ``rows``: columns, types, values and repeated keys.

    With ``lines`` (the report lines ``rows`` came from), each header name
    outside the known ones adds a ``column_in_schema`` failure.
    """
    spark = rows.sparkSession
    failures = validation_report(rows).unionByName(type_failures(rows))
    columns = column_failures(rows, LEDGER_COLUMNS)
    if columns:
        failures = failures.unionByName(spark.createDataFrame(columns, FAILURE_SCHEMA))
    if lines is not None:
        extra = reports.extra_headers(lines).select(
            "coluna",
            F.lit("column_in_schema").alias("verificacao"),
            F.lit(None).cast("string").alias("valor_falho"),
            F.lit(1).cast("bigint").alias("n"),
        )
        failures = failures.unionByName(extra)
    return failures


def ingest_lines(lines: DataFrame, catalog: DataFrame, silver_path: str, raise_on_failure: bool = True) -> DataFrame:
    """Parse, classify and validate bronze lines; write silver when nothing fails.

    Returns the failure table (empty when silver was written), itself a
    staged table in the shared checkpoint folder so it can be read after
    the job.
    """
    with reading_inputs():
        rows, rows_path = stage(silver_rows(lines, catalog), "silver-rows")
    failures, _ = stage(contract_failures(rows, lines), "failures")
    try:
        if failures.isEmpty():
            write_partitioned(rows, silver_path)
        elif raise_on_failure:
            _raise_failures(failures)
    finally:
        drop_staged(lines.sparkSession, rows_path)
    return failures


def ingest_archives(files: DataFrame, catalog: DataFrame, silver_path: str) -> IngestResult:
    """Zipped yearly reports -> validated silver ledger at ``silver_path``.

    ``files`` is a binary file listing (``path, content``, ...). Members whose
    names end in ``.csv`` are reports; other members are ignored. With no
    ``.zip`` file nothing is written.
    """
    zips = files.where(F.col("path").endswith(".zip"))
    return _ingest_expanded(zips, landing.archive_expand, catalog, silver_path)


def ingest_folder(spark: SparkSession, folder: str, catalog: DataFrame, silver_path: str) -> IngestResult:
    """As ``ingest_archives``, for the ``.zip`` files below a folder, however large each is.

    Every member is unpacked by a task of its own, so a single archive with
    the reports of all entities keeps the whole cluster busy.
    """
    return _ingest_expanded(folders.list_files(spark, folder, ".zip"), landing.expand_files, catalog, silver_path)


def _ingest_expanded(zips: DataFrame, expand, catalog: DataFrame, silver_path: str) -> IngestResult:
    n_archives = zips.count()
    if n_archives == 0:
        log.warning("no .zip archives found; nothing written to %s", silver_path)
        return IngestResult(None, 0, 0, 0)
    spark = zips.sparkSession
    with reading_inputs():
        lines, lines_path = stage(expand(zips), "lines")
    rows_path = None
    try:
        n_reports = lines.where(F.col("member").endswith(".csv")).select("archive", "member").distinct().count()
        with reading_inputs():
            rows, rows_path = stage(silver_rows(lines, catalog), "silver-rows")
        n_rows = rows.count()
        if n_rows == 0:
            raise ContractError("the archives hold no report rows", total=0)
        # Staged, so that the caller can read every failure after the job's own tables are gone.
        failures, failures_path = stage(contract_failures(rows, lines), "failures")
        try:
            _raise_failures(failures)
        except ContractError as err:
            # What was found before the check failed, for run metrics.
            err.result = IngestResult(None, n_archives, n_reports, 0)
            raise
        drop_staged(spark, failures_path)
        write_partitioned(rows, silver_path)
    finally:
        drop_staged(spark, *[p for p in (lines_path, rows_path) if p])
    log.info("ingested %d archives, %d report files, %d rows into %s", n_archives, n_reports, n_rows, silver_path)
    return IngestResult(silver_path, n_archives, n_reports, n_rows)


def consolidate_folder(spark: SparkSession, folder: str, catalog: DataFrame, out: str) -> DataFrame:
    """Loose report files below ``folder`` -> one classified table at ``out``, with the file of each row.

    Nothing is validated: unreadable numbers are NULL and repeated rows stay.
    A file without a readable fiscal year fails the job, naming it, before
    anything is written. Returns the table as read back.
    """
    with reading_inputs():
        lines, path = stage(report_folder.folder_lines(spark, folder), "lines")
        reports.preamble_years(lines).agg(F.max("ano_exercicio")).collect()
    rows = classify(reports.report_rows(lines), catalog).select(F.col("member").alias("arquivo"), *LEDGER_COLUMNS)
    rows.write.mode("overwrite").parquet(out)
    drop_staged(spark, path)
    return spark.read.schema(rows.schema).parquet(out)


def quarantine_split(ledger: DataFrame, silver_path: str, quarantine_path: str) -> tuple[int, int]:
    """Write rows passing every check to silver and failing rows, with reasons, to quarantine.

    A row whose key is repeated fails with every copy. Returns
    ``(passed, quarantined)``; together they equal the input rows.
    """
    checked, checked_path = stage(failing_checks(ledger), "checked")
    passed = checked.where(F.col("motivos") == "").select(*LEDGER_COLUMNS)
    failed = checked.where(F.col("motivos") != "").select(*LEDGER_COLUMNS, "motivos")
    write_partitioned(passed, silver_path)
    write_partitioned(failed, quarantine_path)
    counts = checked.agg(
        F.sum((F.col("motivos") == "").cast("long")), F.sum((F.col("motivos") != "").cast("long"))
    ).first()
    drop_staged(ledger.sparkSession, checked_path)
    passed_n, failed_n = int(counts[0] or 0), int(counts[1] or 0)
    log.info("quarantine split: %d rows passed, %d quarantined", passed_n, failed_n)
    return passed_n, failed_n


def versioned_rows(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Silver rows with ``received_at`` and their source ``archive`` and ``line_no``."""
    parsed = reports.report_rows(lines, extra=("received_at",))
    return classify(parsed, catalog).select(*LEDGER_COLUMNS, "received_at", "archive", "line_no")


@dataclass
class RepairResult:
    """Rows of a ledger repair: all that came in are merged, quarantined or passed."""

    repaired: int
    merged: int
    quarantined: int
    passed: int


def repair_ledger(ledger: DataFrame, catalog: DataFrame, silver_path: str, quarantine_path: str) -> RepairResult:
    """Mend what has one certain correction, write what then passes, and quarantine the rest.

    Rows that are equal once repaired become one (``merged`` counts those that
    went). Rows failing a check go to quarantine with their reasons, including
    all versions of a key that still differ. See ``quality.repaired``.
    """
    spark = ledger.sparkSession
    # Codes and names follow from the account, so they are derived again after the shuffle instead of taking part in it.
    given = [c for c in LEDGER_COLUMNS if c not in DERIVED_COLUMNS]
    distinct = quality.repaired(ledger, catalog).groupBy(*given).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_repaired").cast("long")).alias("_mended")
    )
    rows, rows_path = stage(classify(distinct, catalog).select(*LEDGER_COLUMNS, "_n", "_mended"), "repaired")
    checked, checked_path = stage(failing_checks(rows), "checked")
    passes = F.col("motivos") == ""
    write_partitioned(checked.where(passes).select(*LEDGER_COLUMNS), silver_path)
    write_partitioned(checked.where(~passes).select(*LEDGER_COLUMNS, "motivos"), quarantine_path)
    counts = checked.agg(
        F.sum("_mended"), F.sum(F.col("_n") - 1), F.count(F.when(~passes, 1)), F.count(F.when(passes, 1))
    ).first()
    drop_staged(spark, rows_path, checked_path)
    result = RepairResult(*[int(n or 0) for n in counts])
    log.info("ledger repair: %s", result)
    return result


VERSION_COLUMNS = [*LEDGER_COLUMNS, "received_at", "archive", "line_no"]
VERSION_SCHEMA = StructType(
    [*LEDGER_SCHEMA.fields, StructField("received_at", TimestampType()),
     StructField("archive", StringType()), StructField("line_no", LongType())]
)


def read_versions(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver table kept by ``merge_refilings``; empty when nothing was merged yet."""
    if not path_exists(spark, silver_path):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(silver_path).select(*VERSION_COLUMNS)


def replace_years(df: DataFrame, path: str) -> None:
    """Replace only the fiscal years that ``df`` holds in the table at ``path``."""
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_YEARS):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ano_exercicio").parquet(path)


def merge_years(spark: SparkSession, incoming: DataFrame, silver_path: str, years: list[int], announce=None) -> list[int]:
    """Merge versioned rows of ``years`` into silver, latest version per key.

    Reads only the partitions of ``years`` and writes only those in which a
    newer version arrived. Returns the years that gained or changed rows;
    ``announce`` is called with them before silver is written.
    """
    stored = read_versions(spark, silver_path).where(F.col("ano_exercicio").isin(years))
    merged, path = stage(merged_versions(stored, incoming, VERSION_COLUMNS, LEDGER_COLUMNS), "merged")
    # One row per fiscal year.
    found = merged.where("_moved").groupBy("ano_exercicio").agg(F.max("_changed").alias("changed")).collect()
    moved, changed = [r[0] for r in found], sorted(r[0] for r in found if r["changed"])
    if changed and announce:
        announce(changed)
    if moved:
        replace_years(merged.where(F.col("ano_exercicio").isin(moved)).select(*VERSION_COLUMNS), silver_path)
    drop_staged(spark, path)
    return changed


def merge_refilings(spark: SparkSession, rows: DataFrame, silver_path: str) -> DataFrame:
    """Upsert versioned rows into the silver table at ``silver_path``, latest version per key.

    The version received last stays (then greatest archive, then line). Only
    fiscal years that receive a newer version are written; others are left as
    they are, so a rerun with the same rows writes nothing. Rows with a NULL
    key part are left out. Returns the whole table as read back.
    """
    incoming, path = stage(keyed_rows(rows).select(*VERSION_COLUMNS), "versions")
    # One entry per fiscal year: a short list.
    years = [r[0] for r in incoming.select("ano_exercicio").distinct().collect()]
    if years:
        merge_years(spark, incoming, silver_path, years)
    drop_staged(spark, path)
    return read_versions(spark, silver_path)


def refiling_changes(lines: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Keys whose amount changed between the first and latest received version."""
    parsed = reports.report_rows(lines, extra=("received_at",))
    return _refiling_changes(parsed)

