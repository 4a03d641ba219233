"""Language identification with interpolated Kneser-Ney models of letters."""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.shared import mix64
from erario.session import bounded_broadcast

ORDER, DISCOUNT = 4, 0.75
# Letters of average evidence that a text's cross-entropy starts from, so that a few odd letters don't decide.
PRIOR = 30
BLOCK_CHARS = 200_000


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for c in filter(str.isalpha, map(chr, range(sys.maxunicode + 1))):
        table[ord(c)] = ord(c.lower()[0])
    return table


def normalised(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one space between words, and where each text starts.

    Every text starts with a space and holds nothing else if it has no letter.
    """
    joined = np.frombuffer("".join(" " + t for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = _letters()[joined]
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 32) | (chars[:-1] != 32)
    keep[starts[:-1]] = True
    return chars[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def grams(chars: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the last ``n`` characters at every position; before a text stand spaces."""
    inside = np.arange(len(chars)) - np.repeat(starts[:-1], np.diff(starts))
    key = np.full(len(chars), n, np.uint64)
    for back in range(n):
        char = np.full(len(chars), 32, np.uint64)
        char[back:] = np.where(inside[back:] >= back, chars[: len(chars) - back], 32)
        key = key * np.uint64(0x9E3779B97F4A7C15) + char
    return mix64(key)


@dataclass
class LanguageModels:
    """Models of all languages over shared sorted hash arrays.

    ``keys[n]`` holds the hashes of all n-grams seen in any language and
    ``logs[n]`` their log probability in each; ``contexts[n]`` and
    ``weights[n]`` hold the log weight that an unseen n-gram's shorter one gets.
    """

    names: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    usual: np.ndarray
    limit: np.ndarray

    def log_likelihood(self, chars: np.ndarray, starts: np.ndarray, top: int = ORDER) -> np.ndarray:
        """Log probability of every character in each language."""
        out = np.zeros((len(chars), len(self.names)), np.float32)
        left = np.arange(len(chars))
        for n in range(top, 0, -1):
            keys = grams(chars, starts, n)[left]
            at, seen = find(self.keys[n], keys)
            out[left[seen]] += self.logs[n][at[seen]]
            left = left[~seen]
            if n == 1 or not len(left):
                break
            before = grams(chars, starts, n - 1)
            context = np.where(left > 0, before[left - 1], before[0])
            at, known = find(self.contexts[n], context)
            out[left[known]] += self.weights[n][at[known]]
        # A letter that no language has: the part that seen letters leave, over 100,000 letters.
        out[left] += self.weights[1][:1].sum(0) - np.float32(np.log(1e5))
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and the number of letters."""
        chars, starts = normalised(texts)
        sums = np.add.reduceat(self.log_likelihood(chars, starts).astype(np.float64), starts[:-1], axis=0)
        letters = np.add.reduceat((chars != 32).astype(np.int64), starts[:-1])
        return (PRIOR * self.usual - sums) / (PRIOR + np.diff(starts))[:, None], letters


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def train_models(samples: dict[str, list[str]]) -> LanguageModels:
    """Fit one model a language and calibrate when to reject.

    Nine tenths of each sample give the counts; the rest show how a model
    judges texts of its own language and of others. A text is to be rejected
    if its best model explains it like a foreign text. A sample of one text serves for both.
    """
    names = sorted(samples)
    fit = {name: [t for i, t in enumerate(samples[name]) if i % 10] or samples[name] for name in names}
    seen = {name: normalised(fit[name]) for name in names}
    empty = np.zeros(0, np.uint64)
    model = LanguageModels(names, [empty] * (ORDER + 1), [np.zeros((0, len(names)), np.float32)] * (ORDER + 1),
                           [empty] * (ORDER + 1), [np.zeros((0, len(names)), np.float32)] * (ORDER + 1),
                           np.full(len(names), 2.5), np.full(len(names), np.inf))
    for n in range(1, ORDER + 1):
        counted = [_continuations(*seen[name], n) for name in names]
        model.keys[n] = np.unique(np.concatenate([c[0] for c in counted])) if names else empty
        model.contexts[n] = np.unique(np.concatenate([c[2] for c in counted])) if names else empty
        model.logs[n] = np.zeros((len(model.keys[n]), len(names)), np.float32)
        model.weights[n] = np.zeros((len(model.contexts[n]), len(names)), np.float32)
        shorter, context = _lower(model, seen, names, n)
        for k, (keys, counts, contexts) in enumerate(counted):
            gram_count = np.zeros(len(model.keys[n]))
            gram_count[np.searchsorted(model.keys[n], keys)] = counts
            own = np.searchsorted(model.contexts[n], contexts)
            total = np.bincount(own, counts, len(model.contexts[n]))
            kinds = np.bincount(own, minlength=len(model.contexts[n]))
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            model.weights[n][:, k] = np.log(weight)
            direct = np.maximum(gram_count - DISCOUNT, 0) / np.maximum(total[context], 1)
            model.logs[n][:, k] = np.log(direct + weight[context] * np.exp(shorter[:, k]))
    _calibrate(model, {name: samples[name][::10] for name in names}, {name for name in names if len(samples[name]) == 1})
    return model


def _continuations(chars: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams with their counts and contexts.

    Below the highest order an n-gram counts once for each character that comes before it.
    """
    keys = grams(chars, starts, n)
    shorter = grams(chars, starts, n - 1) if n > 1 else np.zeros(len(chars), np.uint64)
    context = np.concatenate([shorter[:1], shorter[:-1]])
    if n < ORDER:
        _, first = np.unique(grams(chars, starts, n + 1), return_index=True)
        keys, context = keys[first], context[first]
    found, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return found, counts, context[first]


def _lower(model: LanguageModels, seen: dict, names: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each n-gram the log probability of its shorter one in each language, and its context's place."""
    shorter = np.full((len(model.keys[n]), len(names)), -np.log(1e5), np.float32)
    context = np.zeros(len(model.keys[n]), np.int64)
    for name in names:
        chars, starts = seen[name]
        keys, first = np.unique(grams(chars, starts, n), return_index=True)
        at, there = find(model.keys[n], keys)
        at, first = at[there], first[there]
        before = grams(chars, starts, n - 1) if n > 1 else np.zeros(len(chars), np.uint64)
        context[at] = find(model.contexts[n], np.where(first > 0, before[first - 1], before[0]))[0]
        if n > 1:
            shorter[at] = model.log_likelihood(chars, starts, n - 1)[first]
    return shorter, context


def _calibrate(model: LanguageModels, held: dict[str, list[str]], learned: set[str]) -> None:
    """Set each language's usual cross-entropy and the limit above which a text is rejected.

    A text judged without the model of its own language is foreign. The limit
    lies halfway between nearly all own texts and nearly all foreign ones.
    Where only one language is known, foreign texts count as half as far away
    as its own read backwards. Texts of ``learned`` languages were fitted, so
    they don't show how new ones fare.
    """
    for k, name in enumerate(model.names):
        found, letters = model.entropies(held[name])
        if name not in learned and letters.any():
            model.usual[k] = np.median(found[letters > 0, k])
    high, foreign = model.usual.copy(), []
    for k, name in enumerate(model.names):
        found, letters = model.entropies(held[name])
        mine = found[(letters > 0) & (found.argmin(1) == k)]  # others probably carry a wrong label
        if name not in learned and len(mine):
            high[k] = np.quantile(mine[:, k], 0.99)
        if len(model.names) == 1:
            backwards, letters = model.entropies([text[::-1] for text in held[name]])
            foreign.append((high[k] + backwards[letters > 0, 0]) / 2)
        else:
            foreign.append(np.delete(mine, k, axis=1).min(1))
    if sum(map(len, foreign)):
        model.limit[:] = np.maximum(high * 1.1, (high + np.quantile(np.concatenate(foreign), 0.01)) / 2)


def language_samples(docs: DataFrame, max_docs: int = 300) -> dict[str, list[str]]:
    """Whole texts of at most ``max_docs`` documents a language, the first in the order of a hash of the id."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # The lowest hashes, about four times as many as needed, spare the ranking most rows of a large language.
    counts = labelled.groupBy("lang").agg(F.count("*").alias("_count"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    low = labelled.select("lang", "doc_id").join(bounded_broadcast(counts), "lang").where(place * F.col("_count") <= 4 * max_docs)
    chosen = low.select("lang", "doc_id").withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= max_docs)
    texts: dict[str, list[str]] = {}
    # A bounded number of short keys a language, so they can be sent to every task.
    for lang, text in labelled.join(F.broadcast(chosen), ["lang", "doc_id"]).orderBy("lang", "_n", "text").select("lang", "text").collect():
        texts.setdefault(lang, []).append(text)
    return texts


def identify(docs: DataFrame, model: LanguageModels, text_col: str = "text") -> DataFrame:
    """Return ``row`` (the input row, whatever its columns), ``lang_pred``, ``score`` and ``rejected``.

    The language is the one with the lowest cross-entropy per character over
    the whole text; ties go to the first by name. ``score`` is its share of
    the likelihood, tempered to twenty characters. A text is rejected if even
    the best language explains it badly. A null text or one without letters
    is ``und``, scores 0 and is rejected.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(_identifier(model), f"row {rows.schema['row'].dataType.simpleString()}, "
                                               "lang_pred string, score double, rejected boolean")


def _identifier(model: LanguageModels) -> Callable:
    def identify_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rejected, held, size = [], [], [], [], 0

            def judge(texts: list[str]) -> None:
                if not model.names:  # nothing was learned
                    names.extend(["und"] * len(texts))
                    scores.extend([0.0] * len(texts))
                    rejected.extend([True] * len(texts))
                    return
                found, letters = model.entropies(texts)
                best = found.argmin(1)
                lowest = found[np.arange(len(best)), best]
                share = 1 / np.exp(-20 * (found - lowest[:, None])).sum(1)
                names.extend(model.names[b] if n else "und" for b, n in zip(best, letters, strict=True))
                scores.extend(np.where(letters > 0, share, 0.0))
                rejected.extend((letters == 0) | (lowest > model.limit[best]))

            for text in batch.column(1):
                held.append(text.as_py() or "")
                size += len(held[-1])
                if size > BLOCK_CHARS:
                    judge(held)
                    held, size = [], 0
            if held:
                judge(held)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["row", "lang_pred", "score", "rejected"])
    return identify_texts
