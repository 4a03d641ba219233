"""How text filters interact: what each removes in every order in which they may run.

The filters split the documents of a part into 2 x 2 x ... cells, by whether each filter fails.
A step of an order is a contraction of that tensor: "pass" on the axes of the filters
before it, "fail" on its own and "all" on those after it. The documents are read once,
however many orders there are.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import stage

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)

UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not start a code point
# Limits of the filters A to C: fewest words, least share of distinct words and largest share of capitals, in percent.
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 200, 50, 2
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

AUDIT_SCHEMA = """part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,
    good_lost long, toxic_lost long, shapley long"""


def failed_filters(text: bytes) -> int:
    """Filters A to D that a text fails, one bit each."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, UPPER_CASE))
    code_points = len(text.translate(None, CONTINUATION))
    few = len(words) < MIN_WORDS
    repetitive = 100 * len(set(words)) < MIN_DISTINCT * len(words)
    loud = 100 * capitals > MAX_CAPITALS * code_points
    marked_up = len(text.translate(None, MARKUP)) < len(text)
    return few | repetitive << 1 | loud << 2 | marked_up << 3


def _judge(batches):
    for batch in batches:
        failed = pa.array((failed_filters(t.as_py()) for t in batch.column("text").cast(pa.binary())), pa.int32())
        kept = ["id", "part", "hash"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), failed], [*kept, "failed"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the filters they fail: ``part, failed, n, good, toxic``.

    ``failed`` has a bit for each of: A fewer than 200 words, B less than half
    of the words distinct, C over 2% capitals, D markup characters, E a copy
    of a document with a smaller id. A row that repeats its id is a copy too,
    and null ids come last. Null texts are empty, null parts are named ``""``,
    repeated labels count once, and other columns are ignored.

    Equal texts fail A to D alike. The documents that pass E are therefore the
    first of each text, found by one grouping of hashes, and those that fail
    it are all others: no task holds a group of copies.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("hash"))
    judged = slim.mapInArrow(_judge, f"id {dict(slim.dtypes)['id']}, part string, hash binary, failed int")
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    marked, _ = stage(judged.join(marks, "id", "left").fillna(0, ["good", "toxic"]), "judged")
    firsts = marked.groupBy("hash").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "part", "failed", "good", "toxic")).alias("f")).select("f.*")
    everyone = marked.select("part", (F.col("failed") + COPY).alias("failed"), F.lit(1).alias("n"), "good", "toxic")
    no_copies = firsts.select("part", (F.col("failed") + COPY).alias("failed"), F.lit(-1).alias("n"), -F.col("good"), -F.col("toxic"))
    passing = firsts.select("part", "failed", F.lit(1).alias("n"), "good", "toxic")
    return everyone.union(no_copies).union(passing).groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))


def contract(cells: np.ndarray) -> pd.DataFrame:
    """Every step of every order, from counts of shape ``(measures, 2, 2, ...)``; the first measure counts documents."""
    axes = cells.ndim - 1
    letters = FILTERS[:axes]
    steps = [(order, step) for order in permutations(range(axes)) for step in range(axes)]

    def select(before, own, after) -> np.ndarray:
        """Contract each step's tensor with what it selects on the axes before, at and after its own."""
        picks = np.array([[before if order.index(f) < step else own if order.index(f) == step else after for f in range(axes)] for order, step in steps])
        names = "uvwxyz"[:axes]
        return np.einsum(f"m{names}," + ",".join(f"n{a}" for a in names) + "->mn", cells, *(picks[:, f] for f in range(axes)))

    removed = select(PASS, FAIL, ALL)
    own = np.array([order[step] for order, step in steps])
    return pd.DataFrame({
        "filter_order": ["".join(letters[f] for f in order) for order, _ in steps],
        "step": [step + 1 for _, step in steps],
        "kept": select(PASS, PASS, ALL)[0],
        "removed": removed[0],
        "redundant": select(ALL, FAIL, ALL)[0] - removed[0],
        "unique_fails": select(PASS, FAIL, PASS)[0],
        "good_lost": removed[1],
        "toxic_lost": removed[2],
        "shapley": np.bincount(own, removed[0], axes).astype(np.int64)[own],
    })


def _audit_part(key, rows: pd.DataFrame) -> pd.DataFrame:
    cells = np.zeros((3, 1 << len(FILTERS)), np.int64)
    cells[:, rows["failed"]] = rows[["n", "good", "toxic"]].to_numpy().T
    # The first filter is the lowest bit, hence the last axis of the reshaped counts.
    found = contract(cells.reshape(3, *[2] * len(FILTERS)).transpose(0, *range(len(FILTERS), 0, -1)))
    return found.assign(part=key[0])[[field.split()[0] for field in AUDIT_SCHEMA.split(",")]]


def filter_interactions(counts: DataFrame) -> DataFrame:
    """What each of the five filters removes at every step of all 120 orders, for each part.

    ``counts`` is the result of ``failure_counts``: at most 32 rows a part.
    ``kept`` documents are left after the step and ``removed`` go in it, among
    them ``good_lost`` and ``toxic_lost``. ``redundant`` ones fail the step's
    filter but went earlier, ``unique_fails`` fail no other filter, and
    ``shapley`` sums what the filter removes over all orders.
    """
    return counts.groupBy("part").applyInPandas(_audit_part, AUDIT_SCHEMA)
