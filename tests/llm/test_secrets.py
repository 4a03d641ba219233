"""Spans against Python's regular expressions, and the Markov models on strings they have not seen."""

import hashlib
import os
import random
import re
import string

from pyspark.sql import functions as F

from erario.llm import queries, secrets
from tests.llm.corpora import SCHEMA, odd_documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text: str) -> list[tuple]:
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32])


def test_spans_match_plain_expressions(spark, scratch):
    rng = random.Random(5)
    token = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    # All credentials here are random strings made up for the test.
    pieces = ["é😀", "the stone", "\n", "token=short", "token=passwd:abcdefghij", "API_KEY: '" + token(string.ascii_letters, 12),
              "AKIA" + token(string.ascii_uppercase, 16), "AKIAAKIA1", token("0123456789abcdef", 40), "secret = =x9/8.7-6"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(1, 9))) for _ in range(80)]
    rows = odd_documents() + [(1000 + i, t, "en", "a", 0) for i, t in enumerate([*texts, " ".join(pieces * 200)])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in queries.credential_spans(spark, scratch).collect()}
    for doc_id, text, *_ in rows:
        want = base_spans(text or "")
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in want)
        assert got[doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [got[doc_id][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(s[1] == k for s in want) for k in range(3)]
        assert set(listed.split(",")) - {""} <= set(got[doc_id].spans.split(","))


def test_markov_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(9)
    chars = string.ascii_letters + string.digits + "+/"
    # Random strings made up for the test stand for secrets.
    strings = ["".join(rng.choice(chars) for _ in range(30)) for _ in range(400)]
    names = ["_".join(rng.choice(["read", "table", "parse", "index", "value", "total", "write", "count"]) for _ in range(5)) for _ in range(400)]
    samples = [(s, True) for s in strings[:300]] + [(s, False) for s in names[:300]]
    table = secrets.train_markov(spark.createDataFrame(samples, "token string, secret boolean"))
    held = spark.createDataFrame([(s, True) for s in strings[300:]] + [(s, False) for s in names[300:]], "token string, secret boolean")
    wrong = held.where((secrets.markov_score(held.token, table) >= 0.5) != held.secret)
    assert wrong.count() == 0


def test_words_joined_to_a_secret_do_not_hide_it(spark):
    rng = random.Random(4)
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = secrets.train_markov(secrets.label_samples(queries.documents(spark, root)))
    words = ["services", "hooks", "incoming", "account", "project", "release", "message", "channel"]
    rows = []
    for n in (0, 2, 4, 6, 12):
        for _ in range(100):
            path = "".join(rng.choice(words) + rng.choice("/-_=") for _ in range(n))
            # A random string made up for the test stands for a secret.
            secret = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(32))
            rows += [(n, True, path + secret), (n, False, path + "overview")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "n int, secret boolean, text string"), table)
    share = {(r.n, r.secret): r.share for r in found.groupBy("n", "secret").agg(F.avg((F.size("secret_spans") > 0).cast("int")).alias("share")).collect()}
    assert all(share[n, True] >= 0.9 and share[n, False] <= 0.02 for n in (0, 2, 4, 6, 12)), share


def test_copies_of_one_text_do_not_crowd_out_other_samples(spark):
    # Made-up assignments stand for credentials.
    texts = ["plain_words here"] * 300 + [f"some_name_{i:03}" for i in range(9)] + [f"token=abcdefgh{i}" for i in range(4)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [(r.secret, r.token) for r in secrets.label_samples(docs, max_docs=10).collect()]
    assert sorted(t for secret, t in found if secret) == [f"abcdefgh{i}" for i in range(4)]
    assert sorted(t for secret, t in found if not secret) == ["plain_words", *(f"some_name_{i:03}" for i in range(9))]


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert queries.credential_spans(spark, scratch).count() == 0
