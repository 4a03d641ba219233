"""Removed passages against a look-up of every 50-byte string."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from erario.llm import queries, repeated_passages
from tests.llm.corpora import SCHEMA, odd_documents, sentence


def expected(rows):
    first = {}
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for i, data in texts:
        for k in range(len(data) - 49):
            first[data[k : k + 50]] = min(i, first.get(data[k : k + 50], i))
    for i, data in texts:
        cut = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < i:
                cut[k : k + 50] = True
        spans = int(np.count_nonzero(cut[1:] < cut[:-1]))
        rest = bytes(b for b, c in zip(data, cut, strict=False) if not c)
        yield i, len(data), int(cut.sum()), spans, hashlib.sha256(rest).hexdigest()


def corpus():
    rng = random.Random(8)
    lines = [sentence(rng, rng.randint(5, 25)) for _ in range(8)]
    rows = odd_documents(n=30)
    rows += [(300 + i, "\n".join(rng.choice([rng.choice(lines), sentence(rng, 9)]) for _ in range(6)), "en", "a", 0) for i in range(50)]
    rows += [(400 + i, "ab" * rng.randint(10, 60) + "é" * rng.randint(0, 60), "en", "a", 0) for i in range(10)]
    rows += [(500 + i, lines[0][: 48 + i], "en", "a", 0) for i in range(5)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("common", "merge"), [(20_000, 1_500_000), (15, 500)], ids=["merged", "common anchors apart"])
def test_removal_matches_every_string(spark, scratch, monkeypatch, common, merge):
    monkeypatch.setattr(repeated_passages, "COMMON_ANCHOR", common)
    monkeypatch.setattr(repeated_passages, "MERGE_BYTES", merge)
    rows = corpus()
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, queries.repeated_text(spark, scratch).collect())) == sorted(expected(rows))


def test_merged_transforms_find_the_first_owner(monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 300)
    rng = random.Random(2)
    base = "".join(rng.choice("abc") for _ in range(400))
    snippets = [base[k : k + rng.randint(50, 84)].encode() for k in (rng.randint(0, 300) for _ in range(90))]
    owners = np.array(rng.sample(range(1000), len(snippets)))
    got = repeated_passages.first_owners(np.frombuffer(b"".join(snippets), np.uint8), np.array([len(s) for s in snippets]), owners)
    want = {}
    for s, o in zip(snippets, owners, strict=True):
        for k in range(len(s) - 49):
            want[s[k : k + 50]] = min(o, want.get(s[k : k + 50], o))
    none = np.iinfo(np.int64).max
    assert got.tolist() == [want.get(s[k : k + 50], none) if k + 50 <= len(s) else none for s in snippets for k in range(len(s))]


def test_wide_symbols_are_sorted_stably():
    values = np.random.default_rng(3).integers(0, 1 << 18, 200_000).astype(np.uint32)
    assert (repeated_passages._stable_order(values) == np.argsort(values, kind="stable")).all()


def test_runs_tell_whether_their_anchor_is_common():
    texts = [sentence(random.Random(k), 40) for k in (1, 1, 2)]
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    anchors = [repeated_passages.anchor_runs(d, np.array([0, len(d)]))[3].tolist() for d in data]
    common = anchors[0][:2]
    lists = pa.list_(pa.int64())
    batch = pa.RecordBatch.from_arrays(
        [pa.array([1, 2, 3]), pa.array([0, 0, 0]), pa.array(texts), pa.array(anchors, lists), pa.array([common, common, []], lists)],
        ["id", "key", "text", "shared", "common"])
    rows = [r for b in repeated_passages._snippets([batch]) for r in b.to_pylist()]
    assert len(rows) == sum(map(len, anchors))
    assert all(r["common"] == (r["id"] < 3 and r["anchor"] in common) for r in rows)


def test_copies_of_whole_texts_are_not_compared(spark, scratch, monkeypatch):
    anchors = spark.sparkContext.accumulator(0)
    inner = repeated_passages._anchors

    def counted(batches):
        for batch in inner(batches):
            anchors.add(len(set(batch.column(0).to_pylist())))
            yield batch

    monkeypatch.setattr(repeated_passages, "_anchors", counted)
    text = sentence(random.Random(4), 40)
    docs = spark.createDataFrame([(i, text) for i in range(9)], "doc_id long, text string").coalesce(1)
    rows = repeated_passages.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in rows) == [(i, len(text.encode()) * (i > 0), int(i > 0)) for i in range(9)]
    assert 1 <= anchors.value <= 2  # Spark may read the first text twice


def test_common_snippets_are_joined_once_a_document(spark):
    phrase = b"abcdefgh" * 8  # made up: a phrase that fills whole texts
    rows = [(7, i, 0, at, bytearray(phrase), True) for i in range(5) for at in range(0, 800, 8)]
    snippets = spark.createDataFrame(rows, "anchor long, id long, key long, at int, snippet binary, common boolean")
    found = repeated_passages._by_snippet(snippets).collect()
    assert sorted(map(tuple, found)) == [(i, 0, 0, 792 + 64) for i in range(1, 5)]


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert queries.repeated_text(spark, scratch).count() == 0
