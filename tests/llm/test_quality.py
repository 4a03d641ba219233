"""Quality network: held-out accuracy, gradients, and scores that depend on one text alone."""

import os

import numpy as np
import pyarrow as pa

from erario.llm import quality, queries
from tests.llm.corpora import SCHEMA, odd_documents


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = queries.quality_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    good = [r.predicted for r in found if r["quality"] == 1]
    bad = [r.predicted for r in found if r["quality"] == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.2


def test_gradients_match_differences():
    texts, good = [b"some words", b"!!!! ????", b""], np.array([1, 0, 1], np.float32)
    net = quality.train_network(texts, [1, 0, 1], passes=1)
    for name in ("vectors", "filters", "offsets", "weights", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    data, starts = quality.padded(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))

    def loss():
        found = net.responses(data)
        p = net.score(np.stack([found[a : b - quality.STEPS + 1].max(0) for a, b in zip(starts, starts[1:], strict=False)]))
        return -np.mean(np.log(np.where(good == 1, p, 1 - p)))

    for part, slope in zip((net.vectors, net.filters, net.offsets, net.weights, net.bias), quality._gradients(net, data, starts, good), strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        base, part[at] = loss(), part[at] + 1e-6
        assert abs((loss() - base) / 1e-6 - slope[at]) < 1e-3
        part[at] -= 1e-6


def test_score_ignores_neighbours():
    net = quality.train_network([b"fine words here", b"!! ??"] * 5, [1, 0] * 5, passes=5)
    texts = ["fine words", "", None, "!! ??" * 300_000, "é", "fine words"]
    scorer = quality._scorer(net)
    ids = lambda t: pa.RecordBatch.from_arrays([pa.array(range(len(t))), pa.array(t, pa.string())], ["row", "text"])
    [together] = scorer([ids(texts)])
    alone = [next(iter(scorer([ids([t])]))).column(1)[0].as_py() for t in texts]
    assert np.allclose(together.column(1).to_numpy(), alone, atol=1e-5)


def test_odd_rows_and_no_labels(spark, scratch):
    rows = odd_documents()
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    for name, docs, marks in (("a", rows, labels), ("b", rows, labels.limit(0)), ("c", [], labels)):
        spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/{name}/documents.parquet")
        marks.write.parquet(f"{scratch}/{name}/labels.parquet")
        found = queries.quality_scores(spark, f"{scratch}/{name}").collect()
        assert len(found) == len(docs) and all(0 <= r.score <= 1 for r in found)


def test_scores_match_a_plain_forward_pass(spark):
    """Chunk by chunk and filter by filter, with zero bytes after each text."""
    net = quality.train_network([b"good text here", b"BAD!! BAD!!", b"fine words", b"$$$ !!"] * 3, [1, 0, 1, 0] * 3, passes=2)
    texts = ["", None, "a", "plain words of a text", "x" * 4001, "\u00e9t\u00e9 " * 30]
    want = []
    for text in texts:
        data = (text or "").encode()
        data += bytes(-len(data) % quality.STEP + quality.STEPS * quality.STEP)
        best = [float("-inf")] * quality.FILTERS
        for at in range(0, len(data) - quality.STEPS * quality.STEP + 1, quality.STEP):
            steps = [net.vectors[list(data[at + k * quality.STEP :][: quality.STEP])].ravel() for k in range(quality.STEPS)]
            for f in range(quality.FILTERS):
                found = sum(float(steps[k] @ net.filters[k][:, f]) for k in range(quality.STEPS)) + float(net.offsets[f])
                best[f] = max(best[f], found)
        total = sum(max(b, 0) * float(w) for b, w in zip(best, net.weights)) + float(net.bias[0])
        want.append(1 / (1 + np.exp(-total)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.score for r in quality.score_quality(docs, net).orderBy("row.doc_id").collect()]
    assert np.allclose(got, want, atol=1e-4)
