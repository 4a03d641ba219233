"""License signatures: priorities, containment and word positions. All texts are made up for the tests."""

import re

import pytest

from erario.llm import licenses, queries
from tests.llm.corpora import SCHEMA, odd_documents


@pytest.mark.parametrize("text, labels", [
    ("Released under the MIT License.", "mit"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
    ("GNU Lesser General Public License v2.1", "lgpl-2"),
    ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
     "either version 3 of the License, or (at your option) any later version", "agpl,gpl-3"),
    ("Licensed under CC BY-NC-SA 4.0", "cc-by-nc,cc-by-nc-sa"),  # the fixed phrase stays
    ("Licensed under the Apache License, Version 2.0; (c) X. All rights reserved.", "apache-2,proprietary"),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3"),
    ("Permission is hereby granted, free of charge, to any person obtaining\na copy of this software", "mit"),
    ("he has a license to drive, apache country, the general public, python and ruby", ""),
    ("permit licenses; smithy; Lizenz", ""),
])
def test_labels(text, labels):
    _, found = licenses.scan(text.encode())
    assert ",".join(sorted({label for _, label, *_ in found})) == labels


def test_there_are_hundreds_of_gated_rules():
    assert len(licenses.rules()) > 250
    for rule in licenses.rules():
        assert rule.keyword and rule.keyword == rule.keyword.lower()


def test_full_names_hold_their_keyword():
    """A gate must not hide what the rule would find: every plain reading of a name holds the keyword."""
    for line in licenses.NAMES.strip().splitlines():
        _, keyword, full, _ = licenses.table_row(line)
        tree = re._parser.parse(full)
        for plain in readings(tree):
            assert keyword in plain, (keyword, plain)


def readings(tree) -> list[str]:
    """Texts that an expression matches: each branch, and optional parts both left out and taken once."""
    found = [""]
    for op, value in tree:
        op = str(op)
        if op == "LITERAL":
            parts = [chr(value)]
        elif op == "IN":
            parts = ["s" if ("LITERAL", ord("s")) in [(str(o), v) for o, v in value] else "0"]
        elif op == "SUBPATTERN":
            parts = readings(value[-1])
        elif op == "BRANCH":
            parts = [text for branch in value[1] for text in readings(branch)]
        elif op == "MAX_REPEAT":
            low, _, inner = value
            parts = ([""] if low == 0 else []) + readings(inner)
        else:
            raise AssertionError(op)
        found = [a + b for a in found for b in parts]
    return found


def test_pieces_do_not_change_the_words(monkeypatch):
    text = ("Apache-License, Version 2. É Öl_x " * 40).encode()
    want = licenses.joined_words(text)
    monkeypatch.setattr(licenses, "PIECE_BYTES", 7)
    assert licenses.joined_words(text) == want
    assert want.decode().split(" ") == [w for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text.decode()))]


def plain_places(text: str):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licenses.FIXED.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), places


def test_fixed_phrases_match_a_plain_search(spark, tmp_path):
    rows = odd_documents()
    planted = "Under THE MIT-License? 1 cc by-nc cc BY nc; Apache License Version 2.0 x under the mit licensed "
    rows += [(900 + i, planted * i + (rows[i][1] or ""), "en", "a", 0) for i in range(1, 6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(queries.license_mentions(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id, r.n_words))
    want = sorted(((d, *plain_places(t)) for d, t, *_ in rows), key=lambda r: r[:2])
    for r, (doc_id, n_words, places) in zip(got, want, strict=True):
        starts = [i for i, _ in places]
        assert (r.doc_id, r.n_words, r.n_base) == (doc_id, n_words, len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert licenses.find_licenses(docs.limit(0)).count() == 0
