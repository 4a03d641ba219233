"""Small made-up corpora for the tests: ordinary and odd texts, none of them real."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["stone", "river", "Öl", "map", "tree", "x1", "under", "glass", "été", "seven"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_documents(seed: int = 3, n: int = 60) -> list[tuple]:
    """Documents with nulls, empty and repeated texts, one long text, ties and a repeated row."""
    rng = random.Random(seed)
    rows = [(i, sentence(rng, rng.randint(1, 60)), rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None]), 0)
            for i in range(n)]
    rows += [(n, None, None, None, None), (n + 1, "", "en", "a", 0), (n + 2, " \n\t ", "en", "b", 0),
             (n + 3, rows[5][1], "en", "a", 0), (n + 4, rows[5][1], "de", None, 0),
             (n + 5, sentence(rng, 20_000), "en", "b", 0), rows[7]]
    return rows
