"""Session settings, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: UTC timestamps, adaptive execution with
# skew-join splitting and partition coalescing, dynamic partition overwrite
# so that a job replaces only the fiscal years it rewrites, and no web UI
# (batch jobs; enable it explicitly when wanted).
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Largest number of rows a side may have to be broadcast after a count.
DEFAULT_BROADCAST_ROWS = 100_000


def build_session(master: str | None = None, app_name: str = "erario", conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their intermediate tables and streaming checkpoints there, so
    that every executor reads the same storage. A session without the
    setting fails here, before any work is done.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; start the session with a folder there that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Settings that are changed for a while: how many blocks use each, and its value before.
_CHANGED: dict[tuple[str, str], tuple[int, str | None]] = {}
_CHANGING = threading.Lock()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for the length of a block; blocks may overlap in threads."""
    with _CHANGING:
        users, before = _CHANGED.get((name, value), (0, None))
        if not users:
            before = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _CHANGED[name, value] = users + 1, before
    try:
        yield
    finally:
        with _CHANGING:
            users, before = _CHANGED.pop((name, value))
            if users > 1:
                _CHANGED[name, value] = users - 1, before
            elif before is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before)


# Staging folders made by this process; only these may be removed again.
_STAGED: set[str] = set()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str, partition_by=()) -> tuple[DataFrame, str]:
    """Write ``df`` to a new Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing, say, an archive expansion) and is columnar and compressed,
    unlike a row-serialised RDD checkpoint. ``partition_by`` columns let readers
    of a part skip the rest. The shuffle files behind the table are removed as
    soon as it is written, not when the driver next collects garbage. Returns
    the table and its path; remove it with ``drop_staged`` once nothing reads it.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, f"stage-{name}")
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    _STAGED.add(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns), path


def drop_staged(spark: SparkSession, *paths: str) -> None:
    """Remove staging tables that this process wrote with ``stage``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        if path not in _STAGED:
            raise ValueError(f"not a staging table of this run: {path}")
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
        _STAGED.discard(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage ``path`` names."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows (a small action on a small side).
    Beyond the bound the plain DataFrame is returned and the join falls back
    to a shuffle join, which adaptive execution may still turn into a
    broadcast once the real size is known.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, keys, min_partitions: int | None = None) -> DataFrame:
    """Hash-distribute ``df`` on ``keys`` when its source has fewer splits than cores.

    For CPU-heavy per-row work (parsing text) on an input read as very few
    splits; ``keys`` should be (nearly) unique per row so no partition is hot.
    A large input already has many splits and is returned unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target, *keys) if df.rdd.getNumPartitions() < target else df
