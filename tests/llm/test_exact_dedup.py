"""Equal texts, also when different texts share a hash."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from erario.llm.exact_dedup import exact_duplicates
from tests.llm.corpora import SCHEMA, odd_documents


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)], ids=["md5", "colliding"])
@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["few repeats", "many repeats"])
def test_groups_match_plain_grouping(spark, keep, content_hash, broadcast_rows):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("keep_id", F.lit("clash"))
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    best = min if keep == "smallest" else max
    want = sorted((i, best(groups[t or ""]), len(groups[t or ""]), i == best(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows)
    got = exact_duplicates(docs, keep=keep, content_hash=content_hash, broadcast_rows=broadcast_rows)
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
