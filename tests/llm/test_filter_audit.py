"""The tensor contraction against running every order of the filters one by one."""

import re
from collections import Counter
from itertools import permutations

from erario.llm import queries
from tests.llm.corpora import SCHEMA, odd_documents


def plain_failures(rows):
    """Filters each row fails. A repeated row is a copy of its first."""
    first, out = {}, []
    for n, (doc_id, text, *_) in enumerate(rows):
        first[text or ""] = min(first.get(text or "", (doc_id, n)), (doc_id, n))
    for n, (doc_id, text, *_) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first[text] != (doc_id, n)}
        out.append({f for f, failed in fails.items() if failed})
    return out


def plain_audit(rows, labels):
    failures, parts = plain_failures(rows), {}
    for row, failed in zip(rows, failures):
        parts.setdefault(row[3] or "", []).append((failed, *labels.get(row[0], (0, 0))))
    out = {}
    for part, docs in parts.items():
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, own in enumerate(order, 1):
                gone = [d for d in left if own in d[0]]
                left = [d for d in left if own not in d[0]]
                shapley[own] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(own in d[0] for d in docs) - len(gone), sum(d[0] == {own} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {key: tuple(counts) for key, counts in out.items()}


def test_audit_matches_plain_runs(spark, tmp_path):
    rows = odd_documents()
    rows += [(500 + i, f"# {t}" if i % 3 else (t or "").upper(), lang, source, 0) for i, (_, t, lang, source, _) in enumerate(rows[:40])]
    rows += [(600 + i, " ".join(f"w{j}" for j in range(150 + 30 * i)) + "$" * (i % 2), "en", "a", 0) for i in range(5)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 700, 3)] + [(3, 1, 0), (None, 1, 1), (6, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    marks = {}
    for i, good, toxic in labels:
        old = marks.get(i, (0, 0))
        marks[i] = (max(old[0], good or 0), max(old[1], toxic or 0))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_interactions(spark, str(tmp_path)).collect()}
    want = plain_audit(rows, marks)
    assert got == want and len(got) == 600 * len({r[3] or "" for r in rows})
