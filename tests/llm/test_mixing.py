"""Targets against a plain water-filling loop, and the words that the mix takes."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from erario.llm import mixing, queries
from tests.llm.corpora import SCHEMA, odd_documents


def expected_targets(sizes: dict, weights: dict, cap: float) -> dict:
    total, full = sum(sizes.values()), {}
    while True:
        rest = {k: w for k, w in weights.items() if k not in full}
        left = total - sum(full.values())
        over = [k for k in rest if left * rest[k] / sum(rest.values()) > cap * sizes[k]]
        if not over:
            return full | {k: left * w / sum(rest.values()) for k, w in rest.items()}
        full |= {k: cap * sizes[k] for k in over}


def test_mix_matches_plain_loop(spark, scratch):
    rows = odd_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = queries.source_mix(spark, scratch).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = expected_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 3)
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.taken <= 3 * r.size and r.taken == r["copies"] * r["size"]
        taken[r.source] += r.taken
    for s in names:
        largest = max(r["size"] for r in got if r.source == s)
        assert abs(taken[s] - want[s]) <= largest / 2 + 1
    again = queries.source_mix(spark, scratch).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def test_caps_bind_and_empty_input(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 0, 5), ("c", 1, 1)], "source string, source_size long, weight int")
    got = {r.source: r.target for r in mixing.source_targets(sources, 11).collect()}
    assert got == {"a": pytest.approx(8.0), "b": 0.0, "c": 3.0}
    assert {r.target for r in mixing.source_targets(sources, 1000).collect()} == {30.0, 0.0, 3.0}
    assert mixing.source_targets(sources.where(F.lit(False)), 0).count() == 0


def test_columns_of_any_name_come_back(spark):
    names = ["_whole", "_cut", "_source", "_copy", "_draw", "_words", "row", "col"]
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    odd = docs.withColumns({name: F.lit(name) for name in names})
    got = mixing.repeat_documents(odd)
    assert got.columns == odd.columns
    assert got.groupBy(*names).count().collect() == [(*names, mixing.repeat_documents(docs).count())]


def test_mix_of_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert queries.source_mix(spark, scratch).count() == 0
