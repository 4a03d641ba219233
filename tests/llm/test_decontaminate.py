"""Benchmark passages against a search of every window in every document."""

import hashlib
import random
import re

from erario.llm import decontaminate, queries
from tests.llm.corpora import SCHEMA, odd_documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        n = min(10, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(name))
    ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), ids, bool(hit)


def corpus():
    rng = random.Random(4)
    items = [(i, sentence(rng, rng.randint(1, 30))) for i in range(12)]
    items = [(i, t) for i, t in items if len(t.split()) > 3] + [(50, None), (51, ""), (52, "stone river map"), (53, items[3][1])]
    rows = odd_documents(n=40)
    for i in range(60):
        _, text = rng.choice([x for x in items if x[1]])
        part = text.split()[rng.randint(0, 3) :]
        rows.append((500 + i, f"{sentence(rng, rng.randint(0, 12))}, {'; '.join(part).upper()} - {sentence(rng, 5)}", "en", "a", 0))
    return rows, items


def test_hits_match_every_window(spark, scratch, monkeypatch):
    rows, items = corpus()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    want = sorted((i, *expected(t, items)) for i, t, *_ in rows)
    assert sorted(map(tuple, queries.benchmark_hits(spark, scratch).collect())) == want
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", 60)  # several automata, one after the other
    assert sorted(map(tuple, queries.benchmark_hits(spark, scratch).collect())) == want


def test_passages_are_cut_and_clean_texts_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before it: {passage.title()}! And some more words after it that are long enough to stay, truly.", "x"),
            (2, passage, "x"), (3, None, "x"), (4, "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    items = spark.createDataFrame([("i", passage)], "item_id string, text string")
    got = {r.doc_id: r for r in decontaminate.decontaminate(docs, items).collect()}
    assert got[1].text == "Before it: ! And some more words after it that are long enough to stay, truly."
    assert 2 not in got and got[3].text is None and got[4].text == "clean" and got[1].spans == "x"
    assert decontaminate.decontaminate(docs, items.limit(0)).count() == 4
