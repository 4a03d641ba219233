"""Language models: held-out accuracy, proper probabilities and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from erario.llm import language_id, queries
from tests.llm.corpora import SCHEMA, odd_documents


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, root).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert np.mean([r.rejected for r in found]) < 0.01


def test_a_language_left_out_of_training_is_rejected(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    texts = {}
    for lang, text in spark.read.parquet(path).where("length(text) >= 200").orderBy("doc_id").select("lang", "text").collect():
        texts.setdefault(lang, []).append(text)
    known = [[name for name in texts if name != left_out] for left_out in texts] + [["en"]]
    for names in known:
        model = language_id.train_models({name: texts[name][::2] for name in names})
        for own in (True, False):
            found, _ = model.entropies([text for name in texts if (name in names) == own for text in texts[name][1::2]])
            accepted = np.mean(found.min(1) <= model.limit[found.argmin(1)])
            assert accepted > 0.98 if own else accepted < 0.05, (names, own, accepted)


def test_probabilities_add_up_to_one():
    """Over the letters that some language has and all others, of which there are 100,000 in all."""
    model = language_id.train_models({"a": ["abab aabb ba"] * 3, "b": ["bcbc ccb"] * 3})
    for before in ("ab", "b", "cb", "zz"):
        text = [before + c for c in "abcq"] + [before + " x"]
        chars, starts = language_id.normalised(text)
        ends = starts[1:] - 1
        ends[4] -= 1
        found = np.exp(model.log_likelihood(chars, starts)[ends].astype(np.float64))
        total = found.sum(0) + (1e5 - 5) * found[3]
        assert np.allclose(total, 1, atol=1e-3), (before, total)


def test_foreign_and_empty_texts(spark):
    samples = {"en": ["the stone under the tree by the river"] * 20, "de": ["der Stein unter dem Baum an dem Fluss"] * 20}
    model = language_id.train_models(samples)
    texts = ["The river, the stone!", "Unter dem Baum", "слово за словом и ещё много других слов", "123 !?", "", None]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.row.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert [found[i].rejected for i in range(6)] == [False, False, True, True, True, True]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_rows_and_nothing_to_learn(spark, scratch):
    rows = odd_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/a/documents.parquet")
    assert queries.languages(spark, f"{scratch}/a").count() == len(rows)
    spark.createDataFrame([(1, "words", None, None, 5)], SCHEMA).write.parquet(f"{scratch}/b/documents.parquet")
    assert [r.lang_pred for r in queries.languages(spark, f"{scratch}/b").collect()] == ["und"]
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/c/documents.parquet")
    assert queries.languages(spark, f"{scratch}/c").count() == 0


def plain_model(texts, order):
    """Interpolated Kneser-Ney from nested counts: a function (context, letter) -> probability."""
    discount, lines = language_id.DISCOUNT, [" " + " ".join("".join(c if c.isalpha() else " " for c in t.lower()).split()) for t in texts]
    padded = [" " * order + line for line in lines]
    windows = lambda n: [(line[i - n + 1 : i + 1], line[i - n]) for line in padded for i in range(order, len(line))]
    counts = {}
    for n in range(1, order + 1):
        seen = [g for g, _ in windows(n)] if n == order else [g for g, _ in set(windows(n))]
        for gram in seen:
            into = counts.setdefault(gram[:-1], {})
            into[gram[-1]] = into.get(gram[-1], 0) + 1

    def probability(context, letter):
        shorter = probability(context[1:], letter) if context else 1e-5
        found = counts.get(context)
        if not found:
            return shorter
        total = sum(found.values())
        return max(found.get(letter, 0) - discount, 0) / total + discount * len(found) / total * shorter
    return probability


def test_model_matches_plain_kneser_ney():
    samples = {"a": ["abba cab, ab!", "bad cab", "aba"], "b": ["dede bed", "ebb deed abed"]}
    model = language_id.train_models(samples)
    probability = [plain_model([t for i, t in enumerate(samples[k]) if i % 10], language_id.ORDER) for k in "ab"]
    text = "bad deed qabba"
    chars, starts = language_id.normalised([text])
    got, padded = model.log_likelihood(chars, starts), " " * language_id.ORDER + " " + text
    for i in range(1, len(chars)):
        at = i + language_id.ORDER
        want = [np.log(p(padded[at - language_id.ORDER + 1 : at], padded[at])) for p in probability]
        assert np.allclose(got[i], want, atol=1e-3), (text[: i], got[i], want)


def test_samples_of_a_large_language_are_its_first_by_hash(spark):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.when(F.col("id") < 7, "rare").otherwise("common").alias("lang"))
    got = language_id.language_samples(docs, max_docs=20)
    first = docs.where("lang = 'common'").orderBy(F.xxhash64("doc_id")).limit(20)
    assert sorted(got["common"]) == sorted(r.text for r in first.collect())
    assert len(got["rare"]) == 7
