"""Loose report files of a folder as numbered text lines.

Spark reads large files as several splits, so no task sees a whole file. A
report binds its columns by lines 1 and 4, however, so every line needs its
number in the file. The scan therefore keeps the split and the order of each
line; once staged, one row per split tells how many lines came before it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.errors import IngestError
from erario.session import bounded_broadcast, stage
from erario.sources.archives import EXPANDED_SCHEMA, PIECE_BYTES, _line_batches
from erario.sources.folders import list_files, open_file

# Ship the reader by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATIN_1 = "ISO-8859-1"


def _read_files(batches):
    """mapInArrow body: one input row per file, output rows per line."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open_file(path) as fh:
                yield from _line_batches("", path, iter(lambda: fh.read(PIECE_BYTES), b""))


def _is_skipped(path: str, root: str) -> bool:
    parts = path.removeprefix(root).strip("/").split("/")
    return any(p.startswith(".") or (p.startswith("_") and "=" not in p) for p in parts)


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``archive, member, line_no, line`` of every ``.csv`` file below ``folder``, at any depth.

    ``archive`` is the folder and ``member`` the file's path below it, in
    plain text. Latin-1 text is split at ``\\n``, so a trailing ``\\r`` stays, as
    in the lines of unpacked archives. Spark skips names that start with ``_``
    or ``.``; a task reads each such file on its own. An empty file fails,
    naming it.
    """
    found = list_files(spark, folder, ".csv")
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(jvm_path).toString()
    empty = found.where("length = 0").first()
    if empty:
        raise IngestError(f"report file has no fiscal year on line 1: {empty['path']}")
    # File names only, one per report.
    paths = [r["path"] for r in found.select("path").toLocalIterator()]
    skipped = [(p,) for p in paths if _is_skipped(p, root)]
    parts = []
    if len(skipped) < len(paths):
        parts.append(_numbered(_scan(spark, folder)))
    if skipped:
        parts.append(spark.createDataFrame(skipped, "path string").mapInArrow(_read_files, EXPANDED_SCHEMA))
    if not parts:
        return spark.createDataFrame([], EXPANDED_SCHEMA)
    lines = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    below = F.ltrim(F.replace("member", F.lit(root), F.lit("")), F.lit("/"))
    return lines.select(F.lit(folder).alias("archive"), below.alias("member"), "line_no", "line")


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines as Spark's splittable text source gives them, with their file, split and order."""
    text = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
    )
    # The path is percent-encoded, except for a plus sign.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return text.select(
        path.alias("member"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_order"),
        # The source hands over the file's bytes unchanged.
        F.decode(F.col("value").cast("binary"), LATIN_1).alias("line"),
    )


def _numbered(scanned: DataFrame) -> DataFrame:
    """``scanned`` with each line's number in its file."""
    staged, _ = stage(scanned, "report-lines")
    splits = staged.groupBy("member", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_order").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("member").orderBy("_split")) - F.col("_n")
    places = splits.select("member", "_split", "_first", before.alias("_before"))
    return staged.join(bounded_broadcast(places), ["member", "_split"]).select(
        F.lit("").alias("archive"), "member", (F.col("_before") + F.col("_order") - F.col("_first") + 1).alias("line_no"), "line"
    )
