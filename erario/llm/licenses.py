"""License scan: ordered signature rules over whole texts.

A text becomes its lower-case words, joined by single spaces. A rule's regular
expression runs only where its keyword occurs. Detections that lie inside one
of a better priority, or inside a longer one of the same, are dropped, so that
a lesser license is not also reported as the general one whose name it holds.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import cache, lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.license_rules import NAMES, TEXTS

# Phrases that always count, wherever their words stand consecutively.
FIXED = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# How sure a detection of each priority is: fixed phrase, license tag, grant, passage of a license, mere name.
CONFIDENCE = (1.0, 1.0, 0.95, 0.9, 0.6)

TAG = r"spdx licen[cs]e identifier (?:{short})"
GRANT = (r"(?:licen[cs]ed|released|distributed|available|published|provided|offered|covered|governed|shared)(?: \S+)? (?:under|by) "
         r"(?:the |an? )?(?:terms (?:and conditions )?of (?:the )?)?(?:{full}|(?:{short})(?: licen[cs]e)?)")

# ASCII characters that separate words become spaces.
SEPARATORS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))
PIECE_BYTES = 1 << 20

MENTION = "struct<first_word: long, label: string, fixed: boolean, priority: int>"


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: bytes
    pattern: re.Pattern


def table_row(line: str) -> list[str]:
    """Label, keyword and regular expressions of a table line; a bar inside an expression has no spaces around it."""
    label, keyword, rest = line.split("|", 2)
    return [part.strip() for part in (label, keyword, *rest.split(" | "))]


@cache
def rules() -> tuple[Rule, ...]:
    """All rules in order of priority; the tables give about 300."""
    found = [(0, label, phrase, phrase) for phrase, label in FIXED.items()]
    for line in NAMES.strip().splitlines():
        label, keyword, full, short = table_row(line)
        short = label.replace("-", " ") if short == "=" else short
        found += [(1, label, "spdx", TAG.format(short=short)), (2, label, "licen", GRANT.format(full=full, short=short)), (4, label, keyword, full)]
    for line in TEXTS.strip().splitlines():
        label, keyword, text = table_row(line)
        found.append((3, label, keyword, text))
    found.sort(key=lambda rule: rule[0])
    return tuple(Rule(p, label, k.encode(), re.compile(rf"(?<!\S)(?:{text})(?!\S)".encode())) for p, label, k, text in found)


@lru_cache(1)
def _by_keyword() -> list[tuple[bytes, list[int]]]:
    numbers: dict[bytes, list[int]] = {}
    for number, rule in enumerate(rules()):
        numbers.setdefault(rule.keyword, []).append(number)
    return list(numbers.items())


def joined_words(text: bytes) -> bytes:
    """The lower-case words of a text, joined by single spaces; worked on piece by piece."""
    pieces, at = [], 0
    while at < len(text):
        end = at + PIECE_BYTES
        while end < len(text) and SEPARATORS[text[end]] != 0x20:
            end += 1
        words = text[at:end].lower().translate(SEPARATORS).split(b" ")
        pieces.append(b" ".join(filter(None, words)))
        at = end
    return b" ".join(filter(None, pieces))


def resolved(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Drop detections ``(priority, start, end, rule)`` inside one of a better priority or a longer one of the same.

    Those of priority 0 always stay.
    """
    kept, better, starts, reach = [], [], [], []
    for priority, group in groupby(sorted(found, key=lambda d: (d[0], d[1], -d[2], d[3])), key=lambda d: d[0]):
        level, furthest = list(group), -1
        for detection in level:
            _, start, end, _ = detection
            before = bisect_right(starts, start)
            if priority == 0 or (end > furthest and not (before and reach[before - 1] >= end)):
                kept.append(detection)
            furthest = max(furthest, end)
        better = sorted(better + [(start, end) for _, start, end, _ in level])
        starts, reach, furthest = [s for s, _ in better], [], -1
        for _, end in better:
            furthest = max(furthest, end)
            reach.append(furthest)
    return kept


def scan(text: bytes) -> tuple[int, list[tuple[int, str, bool, int]]]:
    """Number of words, and ``(first word, label, fixed, priority)`` of each license mention in order."""
    words = joined_words(text)
    found = []
    for keyword, numbers in _by_keyword():
        if keyword in words:
            for number in numbers:
                priority, _, _, pattern = rules()[number]
                found += [(priority, m.start(), m.end(), number) for m in pattern.finditer(words)]
    mentions, at, word = [], 0, 0
    for priority, start, _, number in sorted(resolved(found), key=lambda d: (d[1], d[0], d[3])):
        word += words.count(b" ", at, start)
        at = start
        mentions.append((word, rules()[number].label, priority == 0, priority))
    return words.count(b" ") + 1 if words else 0, mentions


def _scan_batches(batches):
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        results = [scan(text.as_py() or b"") for text in texts]
        mentions = pa.array([[dict(zip(("first_word", "label", "fixed", "priority"), m)) for m in found] for _, found in results],
                            pa.list_(pa.struct([("first_word", pa.int64()), ("label", pa.string()), ("fixed", pa.bool_()), ("priority", pa.int32())])))
        score = pa.array([max((CONFIDENCE[m[3]] for m in found), default=0.0) for _, found in results], pa.float64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([n for n, _ in results], pa.int64()), mentions, score], ["id", "n_words", "mentions", "score"])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License mentions of every whole text: the id, ``n_words``, ``mentions`` and ``score``.

    A mention has the number of its first word, the license's label, whether
    it is one of the fixed phrases, and its priority. ``score`` tells how sure
    the surest mention is, 0 without any. A null or empty text has no words
    and no mentions. Repeated rows are scanned each, and other columns ignored.
    """
    kind = dict(docs.dtypes)[id_col]
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan_batches, f"id {kind}, n_words long, mentions array<{MENTION}>, score double")
    return found.withColumnRenamed("id", id_col)


def label_list(mentions: Column) -> Column:
    """Distinct labels of mentions, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(mentions, lambda m: m["label"]))), ",")
