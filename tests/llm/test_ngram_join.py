"""Components of similar texts against a comparison of all pairs."""

import random
import re

import pytest

from erario.llm import ngram_join, queries
from erario.llm.ngram_join import similar_texts
from tests.llm.corpora import SCHEMA, odd_documents


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    sets = [(i, shingles(t, n)) for i, t, *_ in rows]
    root = {i: i for i, _ in sets}
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {x: low if r == high else r for x, r in root.items()}
    return sorted((i, len(s), root[i]) for i, s in sets)


def near_copies(seed, n):
    """Groups of texts that differ from one another in a few words, of many lengths."""
    rng = random.Random(seed)
    rows = odd_documents(n=30)
    vocabulary = [f"w{i}" for i in range(3000)]
    for group in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([2, 5, 9, 12, 25, 60, 150, 400]))]
        for _ in range(rng.randint(1, 8)):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            cut = rng.randint(0, len(copy) // 15)
            rows.append((1000 + len(rows) * 7 % 991 + 1000 * group, " ".join(copy[cut:]), "en", "a", 0))
    return rows


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("tree", [2_000_000, 300], ids=["one tree", "many trees"])
def test_components_match_all_pairs(spark, monkeypatch, words, percent, tree):
    monkeypatch.setattr(ngram_join, "TREE_SHINGLES", tree)
    rows = near_copies(words, 60)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, similar_texts(docs, words, percent).collect())) == expected(rows, words, percent)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert queries.similar_documents(spark, scratch).count() == 0


def test_a_text_of_one_word_equals_only_itself(spark):
    docs = spark.createDataFrame([(3, "a"), (2, "A"), (1, "b"), (None, "a")], "doc_id long, text string")
    assert sorted(map(tuple, similar_texts(docs).collect()), key=str) == [(1, 1, 1), (2, 1, 2), (3, 1, 2), (None, 1, None)]
