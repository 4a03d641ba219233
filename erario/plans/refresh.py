"""Refresh everything in one call: silver, gold, the named views and every ledger report.

All tables of a refresh go into a new version folder, which counts as
published only once a marker file is written into it at the very end. Readers
take the newest published version, so they see either all tables of a refresh
or, when it failed, those of the one before.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators import profile
from erario.plans import gold as gold_job
from erario.plans import ingest, ledger_reports
from erario.plans.inputs import LedgerInputs

PUBLISHED = "_PUBLISHED"
# Reports written at the same time; each is a few small jobs.
PARALLEL_REPORTS = 4


def _smallest_entity(inputs: LedgerInputs) -> int:
    return inputs.ledger.agg(F.min("cod_ibge")).first()[0]


# Reports rebuilt by a refresh: how each is made, and the column whose sum the summary gives.
LEDGER_REPORTS = {
    "completeness": (ledger_reports.completeness, "qtd_capitais"),
    "complete_years": (ledger_reports.complete_years, None),
    "always_reporting": (ledger_reports.always_reporting, None),
    "profile_describe": (lambda spark, i: profile.profile_describe(i.gold()), "count"),
    "category_frequency": (lambda spark, i: ledger_reports.category_frequency(spark, i, "etapa_despesa"), "contagem"),
    "nominal_vs_real": (ledger_reports.nominal_vs_real, "total_real"),
    "stage_totals": (ledger_reports.stage_totals, "total_valor_real"),
    "function_per_capita": (ledger_reports.function_per_capita, "media_valor_per_capta"),
    "top_functions": (ledger_reports.top_functions, "media_valor_per_capta"),
    "stage_pivot": (ledger_reports.stage_pivot, "valor_pago"),
    "execution_rate": (ledger_reports.execution_rate, "taxa_execucao"),
    "payment_ranking_by_function": (ledger_reports.payment_ranking_by_function, "indice_pagamento"),
    "focus_vs_peers_by_function": (
        lambda spark, i: ledger_reports.focus_vs_peers_by_function(spark, i, _smallest_entity(i)), "valor_per_capita"),
    "subfunction_share_by_function": (ledger_reports.subfunction_share_by_function, "valor_pago_subfuncao"),
}


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_version(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest published refresh below ``out``, or None."""
    root, fs = _file_system(spark, out)
    if not fs.exists(root):
        return None
    versions = sorted((s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()), reverse=True)
    return next((f"{out}/{v}" for v in versions if fs.exists(_file_system(spark, f"{out}/{v}/{PUBLISHED}")[0])), None)


def refresh_reports(
    spark: SparkSession, archives: str | DataFrame, price_index: DataFrame, catalog: DataFrame, out: str,
    reports: dict | None = None,
) -> DataFrame:
    """Rebuild silver, gold and every report from the landing archives, and publish them as one unit.

    ``archives`` is a landing folder or a binary file listing. Writes
    ``silver``, ``gold`` and one table per report into a new version folder
    below ``out`` and registers the views ``gold_ledger``, ``deflator`` and
    ``stage_pivot`` over them. When anything fails, the new folder is removed
    and the earlier version stays the published one. Superseded versions are
    kept, since readers may still use them. Without a ``.zip`` file nothing is
    written. Returns ``tabela, linhas, soma`` for each table written.
    """
    reports = LEDGER_REPORTS if reports is None else reports
    version = f"{out}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    summed = {"silver": "valor", "gold": "valor_real"} | {name: column for name, (_, column) in reports.items()}
    try:
        read = ingest.ingest_folder if isinstance(archives, str) else lambda _, files, *rest: ingest.ingest_archives(files, *rest)
        result = read(spark, archives, catalog, f"{version}/silver")
        if result.silver_path is None:
            return spark.createDataFrame([], "tabela string, linhas bigint, soma double")
        silver = ingest.read_silver(spark, result.silver_path)
        gold = gold_job.build_gold(silver, price_index, f"{version}/gold", view_name=None)
        inputs = LedgerInputs.from_frames(silver, price_index, catalog)
        deflator = inputs.deflator.frame(spark)  # shared by all reports, so computed before they start

        def write(name: str) -> None:
            reports[name][0](spark, inputs).write.mode("errorifexists").parquet(f"{version}/{name}")

        with ThreadPoolExecutor(PARALLEL_REPORTS) as pool:
            list(pool.map(write, reports))
        tables = {name: spark.read.parquet(f"{version}/{name}") for name in summed}
        summary = reduce(DataFrame.unionByName, [
            table.agg(
                F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas"),
                (F.sum(summed[name]) if summed[name] else F.lit(None)).cast("double").alias("soma"),
            )
            for name, table in tables.items()
        ])
        marker, fs = _file_system(spark, f"{version}/{PUBLISHED}")
        fs.create(marker, False).close()
    except Exception:
        folder, fs = _file_system(spark, version)
        fs.delete(folder, True)
        raise
    gold.createOrReplaceTempView(gold_job.GOLD_VIEW)
    deflator.createOrReplaceTempView("deflator")
    if "stage_pivot" in tables:
        tables["stage_pivot"].createOrReplaceTempView("stage_pivot")
    return summary
