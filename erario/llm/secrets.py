"""Find credentials in texts: fixed patterns plus Markov models of random strings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.session import stage

# Kind, pattern, group whose length counts, least length that counts.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Unbroken runs that are long enough to be judged by their characters alone.
SHORTEST = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_-]{5,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def spans_of(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Matches of at least ``least`` characters in ``group``, as ``(start, kind, end, value)``.

    Positions are code points, the end exclusive. ``split`` and
    ``regexp_extract_all`` walk the same matches, so the lengths of the gaps
    and of the matches add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    items = F.zip_with(F.zip_with(F.split(text, pattern, -1), found, lambda g, m: F.struct(g.alias("g"), m.alias("m"))),
                       value, lambda gm, v: F.struct(gm["g"].alias("g"), gm["m"].alias("m"), v.alias("v")))

    def step(acc: Column, item: Column) -> Column:
        start = acc["at"] + F.char_length(item["g"])
        end = start + F.coalesce(F.char_length(item["m"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), item["v"].alias("value")))
        long_enough = item["m"].isNotNull() & (F.char_length(item["v"]) >= least)
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(items, empty, step, lambda acc: acc["spans"])).otherwise(F.array().cast(SPAN))


def label_samples(docs: DataFrame, text_col: str = "text", max_docs: int = 2000) -> DataFrame:
    """Labelled strings ``(token, secret)`` from at most ``max_docs`` documents of either kind.

    Values that a fixed pattern finds are secrets; identifiers in documents
    without any such value are ordinary. The documents are the first in the
    order of a hash of their text, so a rerun takes the same ones; equal
    texts count once. Only hashes are sorted to find them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text.alias("_text")).withColumn("_order", F.xxhash64("_text"))
    any_base = F.col("_text").rlike("|".join(f"(?:{p})" for _, p, _, _ in PATTERNS))
    places, _ = stage(rows.select("_order", any_base.alias("_base")).distinct(), "text-hashes")

    def first_texts(base: bool) -> DataFrame:
        last = places.where(F.col("_base") == base).orderBy("_order").limit(max_docs).agg(F.max("_order")).first()[0]
        return rows.where(F.col("_order") <= F.lit(last).cast("long")).dropDuplicates(["_order"]).where(any_base == base)

    marked, plain = first_texts(True), first_texts(False)
    values = F.flatten(F.array(*(
        F.regexp_extract_all("_text", F.lit(p), F.lit(g)) for _, p, g, _ in PATTERNS)))
    return (marked.select(F.explode(values).alias("token"), F.lit(True).alias("secret"))
            .unionByName(plain.select(F.explode(F.regexp_extract_all("_text", F.lit(IDENTIFIER), F.lit(0))).alias("token"),
                                      F.lit(False).alias("secret"))))


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios (random string against identifier) of each pair of adjacent characters.

    ``samples`` has ``token`` and boolean ``secret``. Each class gets a
    character bigram model that falls back on single characters; a class
    without samples is uniform. The table is square over ``ALPHABET``,
    whatever the amount of samples.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("token") - 1), lambda i: F.substring("token", i, 2))
    counted = (samples.where(F.char_length("token") > 1).select("secret", F.explode(pairs).alias("pair"))
               .where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).groupBy("secret", "pair").count())
    size = len(ALPHABET)
    seen = {True: [0] * size**2, False: [0] * size**2}
    for secret, pair, n in counted.collect():  # at most two rows for each pair of the alphabet
        seen[secret][ALPHABET.index(pair[0]) * size + ALPHABET.index(pair[1])] += n

    def log_likelihood(pairs: list[int]) -> list[float]:
        rows = [sum(pairs[i * size : (i + 1) * size]) for i in range(size)]
        single = [(sum(pairs[i::size]) + 1) / (sum(pairs) + size) for i in range(size)]
        return [math.log((n + size * single[i % size]) / (rows[i // size] + size)) for i, n in enumerate(pairs)]

    return [a - b for a, b in zip(log_likelihood(seen[True]), log_likelihood(seen[False]), strict=True)]


def markov_score(token: Column, table: list[float]) -> Column:
    """Mean log-likelihood ratio of adjacent characters; above 0 a token looks random.

    It is the highest of the mean over the whole token and those over any
    ``SHORTEST`` characters in a row, so words joined to a secret don't hide it.
    In the latter, separators never speak for a secret, as they also join ordinary words.
    """
    codes = F.transform(F.split(token, ""), lambda c: F.call_function("position", c, F.lit(ALPHABET)) - 1)
    size, pairs, letters = len(ALPHABET), SHORTEST - 1, ALPHABET.index("+")
    whole = F.lit(table)
    part = F.lit([min(r, 0.0) if max(i // size, i % size) >= letters else r for i, r in enumerate(table)])

    def ratio(ratios: Column, codes: Column, at: Column) -> Column:
        first, second = F.get(codes, at - 1), F.get(codes, at)
        return F.when((first >= 0) & (second >= 0), F.get(ratios, first * size + second)).otherwise(0.0)

    def score(codes: Column) -> Column:
        def step(acc: Column, _: Column) -> Column:
            near = acc["near"] + ratio(part, codes, acc["at"]) - ratio(part, codes, acc["at"] - pairs)
            return F.struct((acc["at"] + 1).alias("at"), (acc["sum"] + ratio(whole, codes, acc["at"])).alias("sum"), near.alias("near"),
                            F.when(acc["at"] >= pairs, F.greatest(acc["best"], near / pairs)).otherwise(acc["best"]).alias("best"))

        start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("near"), F.lit(float("-inf")).alias("best"))
        return F.aggregate(codes, start, step, lambda acc: F.greatest(acc["best"], acc["sum"] / F.greatest(acc["at"] - 1, F.lit(1))))

    return F.get(F.transform(F.array(codes), score), 0)  # as a lambda's argument the codes are computed once


def find_secrets(docs: DataFrame, table: list[float], text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``secret_spans``: every credential in the whole text, ordered by start, then kind.

    Kinds are the positions in ``PATTERNS``; the kind after the last marks
    runs of 20 characters or more whose Markov score is at least
    ``threshold``. Such a run may lie inside a span of a fixed pattern. A
    null text is empty. All other columns are kept; an earlier
    ``secret_spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    fixed = [spans_of(text, p, k, g, n) for k, (_, p, g, n) in enumerate(PATTERNS)]
    runs = F.filter(spans_of(text, CANDIDATE, len(PATTERNS)), lambda s: markov_score(s["value"], table) >= threshold)
    return docs.withColumn("secret_spans", F.array_sort(F.concat(*fixed, runs)))


def count_kind(spans: str, name: str) -> Column:
    """Number of finds of one fixed pattern."""
    kind = [n for n, *_ in PATTERNS].index(name)
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(k) for k, *_ in PATTERNS), F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
