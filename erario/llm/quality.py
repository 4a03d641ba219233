"""Score texts for quality with a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.shared import text_blocks

# A chunk is 12 bytes; the next one starts 4 bytes on, so chunks overlap and cover the whole text.
STEP, STEPS, WIDTH, FILTERS = 4, 3, 8, 24


@dataclass
class ByteNetwork:
    """Byte vectors, filters over chunks, and weights of the strongest response of each filter."""

    vectors: np.ndarray  # (256, WIDTH)
    filters: np.ndarray  # (STEPS, STEP * WIDTH, FILTERS)
    offsets: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (FILTERS,)
    bias: np.ndarray  # (1,)

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses of all chunks in ``data``, whose length is a multiple of ``STEP``."""
        steps = self.vectors[data].reshape(-1, STEP * WIDTH)
        n = len(steps) - STEPS + 1
        return sum(steps[k : k + n] @ self.filters[k] for k in range(STEPS)) + self.offsets

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of good quality from the strongest responses (negative ones count as 0)."""
        return 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ self.weights + self.bias)))


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts out one after another, each followed by zero bytes to whole steps and one chunk more.

    Returns the bytes and the step at which each text starts. No chunk of
    text then mixes two texts, and an empty text has a chunk of zeros.
    """
    sizes = np.diff(offsets)
    steps = -(-sizes // STEP) + STEPS
    starts = np.concatenate([[0], np.cumsum(steps)])
    out = np.zeros(starts[-1] * STEP, np.uint8)
    out[np.arange(len(data)) + np.repeat(starts[:-1] * STEP - offsets[:-1], sizes)] = data
    return out, starts


def train_network(texts: list[bytes], labels: list[int], passes: int = 30, seed: int = 1, rate: float = 0.01) -> ByteNetwork:
    """Fit the network by gradient descent (Adam) on labelled texts.

    With one class only, or no texts, the bias alone is fitted. Reruns agree.
    """
    rng = np.random.default_rng(seed)
    good = np.array(labels, np.float32)
    prior = (good.sum() + 1) / (len(good) + 2)
    net = ByteNetwork(
        rng.normal(0, 0.5, (256, WIDTH)).astype(np.float32), rng.normal(0, 0.15, (STEPS, STEP * WIDTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, FILTERS).astype(np.float32), np.array([np.log(prior / (1 - prior))], np.float32))
    if len(set(labels)) < 2:
        net.weights[:] = 0
        return net
    parts = [net.vectors, net.filters, net.offsets, net.weights, net.bias]
    first, second, t = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for step in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            whole = [texts[i] for i in batch]
            data, starts = padded(np.frombuffer(b"".join(whole), np.uint8), np.cumsum([0, *map(len, whole)]))
            t += 1
            for p, g, m, v in zip(parts, _gradients(net, data, starts, good[batch]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (1 - step / passes) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return net


def _gradients(net: ByteNetwork, data: np.ndarray, starts: np.ndarray, good: np.ndarray) -> list[np.ndarray]:
    """Gradients of the log loss; each filter learns from its strongest chunk in each text."""
    found = net.responses(data)
    best = np.stack([a + found[a : b - STEPS + 1].argmax(0) for a, b in zip(starts, starts[1:], strict=False)])
    pooled = np.take_along_axis(found, best, 0)
    error = (net.score(pooled) - good) / len(good)
    back = error[:, None] * net.weights * (pooled > 0)
    bytes_at = data.reshape(-1, STEP)[best[..., None] + np.arange(STEPS)]  # text, filter, step, byte
    chunks = net.vectors[bytes_at].reshape(*best.shape, STEPS, STEP * WIDTH)
    filters = np.einsum("tf,tfkc->kcf", back, chunks)
    vectors = np.zeros_like(net.vectors)
    np.add.at(vectors, bytes_at.ravel(), np.einsum("tf,kcf->tfkc", back, net.filters).reshape(-1, WIDTH))
    return [vectors, filters, back.sum(0), np.maximum(pooled, 0).T @ error, error.sum(keepdims=True)]


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int = 4000) -> tuple[list[bytes], list[int]]:
    """At most ``max_docs`` labelled whole texts, the first in the order of a hash of their id."""
    chosen = (labels.where(F.col(label_col).isNotNull()).select("doc_id", F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(max_docs))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "_label", "text").limit(max_docs).collect()
    return [(r.text or "").encode() for r in rows], [int(r["_label"]) for r in rows]


def score_quality(docs: DataFrame, net: ByteNetwork, text_col: str = "text") -> DataFrame:
    """Return ``row`` (the input row, whatever its columns) and ``score``, the probability of good quality.

    Every chunk of the whole text counts. A null text scores as an empty one.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("row"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(_scorer(net), f"row {rows.schema['row'].dataType.simpleString()}, score double")


def _scorer(net: ByteNetwork) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for _, data, offsets in text_blocks(batch.column(1), 500_000):
                laid, starts = padded(data, offsets)
                found = net.responses(laid)
                # The chunks that reach from the end of one text into the next hold more of the next: leave them out.
                edges = np.stack([starts[:-1], starts[1:] - STEPS + 1], 1).ravel()[:-1]
                scores.append(net.score(np.maximum.reduceat(found, edges, axis=0)[::2]))
            total = np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total)], ["row", "score"])
    return score
