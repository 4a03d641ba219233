"""Exact duplicates: equal texts, found by a 128-bit hash and confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, stage

# Tasks over which the copies of one text are dealt.
SALTS = 64


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Name the row that stays for every document.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. The smallest id of equal texts stays, or the
    largest with ``keep="largest"``. A null text equals an empty one. Rows
    that repeat an id with the same text are all marked alike; a null id
    stays only where its group has no other. Other columns are ignored.

    Only hashes are grouped first. The texts of repeated hashes are then
    compared through a pre-aggregated grouping by their bytes, so that no
    task holds a group of copies; texts that merely share a hash part there.
    Up to ``broadcast_rows`` repeated hashes are sent to the texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    best = F.min if keep == "smallest" else F.max
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).withColumn("_hash", content_hash("_text"))
    slim, _ = stage(rows.select("_id", "_hash", F.sha2("_text", 256).alias("text_sha256")), "hashes")
    groups, _ = stage(slim.groupBy("_hash").agg(best("_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    repeated = groups.where("group_size > 1").select("_hash")
    few = repeated.limit(broadcast_rows + 1).count() <= broadcast_rows
    # Where the texts must be shuffled, the copies of one text are dealt over many tasks and merged there first.
    salts = 1 if few else SALTS
    salted = repeated.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    copies = rows.withColumn("_salt", F.pmod(F.xxhash64("_id"), F.lit(salts)).cast("int")).join(
        F.broadcast(salted) if few else salted, ["_hash", "_salt"], "left_semi")
    merged = copies.groupBy("_hash", "_salt", "_text").agg(best("_id").alias("keep_id"), F.count("*").alias("group_size"))
    variants = merged.groupBy("_hash", "_text").agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    per_text, _ = stage(variants.withColumn("text_sha256", F.sha2("_text", 256)).drop("_text"), "variants")
    collided = per_text.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    clean = groups.join(bounded_broadcast(collided), "_hash", "left_anti")
    apart = per_text.join(bounded_broadcast(collided), "_hash", "left_semi")
    whole = slim.join(clean, "_hash").select("_id", "keep_id", "group_size", "text_sha256")
    split = slim.join(apart, ["_hash", "text_sha256"]).select("_id", "keep_id", "group_size", "text_sha256")
    return whole.unionByName(split).select(
        F.col("_id").alias(id_col), "keep_id", F.col("group_size").cast("long"),
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
