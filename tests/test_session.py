"""Staged tables leave no shuffle files behind, and settings change only for the length of a block."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from erario.llm import ngram_join, repeated_passages
from erario.session import setting, stage


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    paths = [files.apply(i).getPath() for i in range(files.size())]
    return {path for path in paths if path.endswith(".data")}


def test_shuffle_files_go_once_a_table_is_staged(spark):
    before = shuffle_files(spark)
    table, _ = stage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert shuffle_files(spark) <= before
    assert sorted(r["count"] for r in table.collect()) == [142, 143, 143, 143, 143, 143, 143]


def test_near_copies_keep_no_signatures_on_disk(spark):
    texts = [(i, " ".join(f"w{i % 5}-{k}" for k in range(60))) for i in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = ngram_join.similar_texts(docs)
    # What the last step leaves to do is small: sizes and components, no signatures.
    assert not [f for f in found.inputFiles() if "stage-shingles" in f]
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 5 for i in range(20)}


def test_setting_is_restored_after_the_last_block(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    first, second = setting(spark, name, "7"), setting(spark, name, "7")
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(name) == "7"
    second.__exit__(None, None, None)
    assert spark.conf.get(name) == before


def test_repeated_passages_leave_no_anchors_on_disk(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(str(rng.random()) for _ in range(200))) for i in range(300)]
    before = shuffle_files(spark)
    found = repeated_passages.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sum(os.path.getsize(f) for f in shuffle_files(spark) - before) < sum(len(t) for _, t in texts) / 10
    assert found.where("n_removed > 0").isEmpty()
