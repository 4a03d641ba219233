"""Remove benchmark passages from documents with a generalised suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.session import stage

# Lower-cases A-Z and turns every ASCII character that is neither a letter nor a digit into a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")

# Words of test items that one automaton may hold; further items go to further automata.
AUTOMATON_WORDS = 500_000


class ItemAutomaton:
    """Suffix automaton over the word sequences of test items.

    Each state stands for word sequences that end at the same places.
    ``windows`` names, for a state, the items whose window of ``width`` words
    (or whole text, if shorter) is a suffix of what that state has matched,
    with the match length from which it counts.
    """

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.width, self.vocabulary = width, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        texts = []
        for name, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in text.translate(_FOLD).split()]
            if words:
                texts.append((name, words))
                last = 0
                for w in words:
                    last = self._extend(last, w)
        found: dict[int, dict[int, set[str]]] = {}
        for name, words in texts:
            state = size = 0
            least = min(width, len(words))
            for w in words:
                state, size = self.step(state, size, w)
                while self.length[self.link[state]] >= least:
                    state = self.link[state]
                    size = self.length[state]
                if size >= least:
                    found.setdefault(state, {}).setdefault(least, set()).add(name)
        self.windows: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = tuple((n, frozenset(names)) for n, names in found.get(state, {}).items())
            self.windows[state] = own + self.windows[self.link[state]]

    def _extend(self, last: int, w: int) -> int:
        """Append a word to the item being read; ``last`` is the state of what came before."""
        known = self.next[last].get(w)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, w, known)
        new = self._state(self.length[last] + 1, {})
        at = last
        while at >= 0 and w not in self.next[at]:
            self.next[at][w] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            target = self.next[at][w]
            exact = self.length[target] == self.length[at] + 1
            self.link[new] = target if exact else self._split(at, w, target)
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, w: int, target: int) -> int:
        """Give the shorter sequences of ``target`` a state of their own."""
        copy = self._state(self.length[at] + 1, dict(self.next[target]))
        self.link[copy], self.link[target] = self.link[target], copy
        while at >= 0 and self.next[at].get(w) == target:
            self.next[at][w] = copy
            at = self.link[at]
        return copy

    def step(self, state: int, size: int, w: int) -> tuple[int, int]:
        """Longest match that ends with the next word."""
        while state and w not in self.next[state]:
            state = self.link[state]
            size = self.length[state]
        following = self.next[state].get(w)
        return (0, 0) if following is None else (following, size + 1)

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by item windows, merged and in order, and the items found."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        following, link, length, windows = self.next, self.link, self.length, self.windows
        state = size = 0
        for i, w in enumerate(map(self.vocabulary.get, words), 1):
            to = following[state].get(w)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = following[state].get(w)
            if to is None:
                continue
            state = to
            size += 1
            if windows[state]:
                hits = [(least, names) for least, names in windows[state] if size >= least]
                if hits:
                    items.update(*(names for _, names in hits))
                    start = i - max(least for least, _ in hits)
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i))
        return spans, items


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given word ranges; what stands around them stays."""
    words = [m.span() for m in _WORD.finditer(text.translate(_FOLD))]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : words[first][0]])
        at = words[last - 1][1]
    return b"".join([*kept, text[at:]])


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """Test items in blocks of at most ``AUTOMATON_WORDS`` words (or one longer item)."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    for name, text in rows.toLocalIterator():  # a partition at a time
        data = text.encode()
        n = len(data.translate(_FOLD).split())
        if block and size + n > AUTOMATON_WORDS:
            yield block
            block, size = [], 0
        block.append((name or "", data))
        size += n
    yield block


def contamination(
    docs: DataFrame, items: DataFrame, text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", width: int = 10,
) -> DataFrame:
    """Find the words of each document that lie in a passage of a test item.

    Returns one row per document: ``row`` (the input row, whatever its
    columns), ``n_words``, ``spans`` (word ranges ``start, end``, the end
    exclusive, in order and apart), ``items`` (sorted ids) and ``cleaned``
    (the text without those ranges; null where nothing was found). A passage
    is ``width`` consecutive words of an item, or all words of a shorter one.
    Null texts have no words, items without words match nothing, and items
    that share an id count as one.

    Documents stream through the automaton where they lie, without a shuffle.
    Items beyond one automaton's bound are matched in further passes over the
    documents, each of which adds to what the last has found.
    """
    found = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"), F.lit(None).cast("string").alias("cleaned"))
    for n, block in enumerate(item_blocks(items, item_id_col, item_text_col)):
        if n:
            found, _ = stage(found, "contamination")
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, width))
        found = found.mapInArrow(_scanner(automaton), found.schema)
    return found.drop("_text")


def _scanner(automaton):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_automaton = automaton.value
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            out = {"n_words": [], "spans": [], "items": [], "cleaned": []}
            before = zip(*(columns[c] for c in ("_text", "spans", "items", "cleaned")), strict=True)
            for text, old_spans, old_items, cleaned in before:
                data = text.as_py().encode()
                words = data.translate(_FOLD).split()
                spans, names = item_automaton.matches(words)
                if spans and len(old_spans):
                    spans = merged([*((s["start"], s["end"]) for s in old_spans.as_py()), *spans])
                    names |= set(old_items.as_py())
                out["n_words"].append(len(words))
                out["spans"].append([{"start": a, "end": b} for a, b in spans] if spans else old_spans.as_py())
                out["items"].append(sorted(names) if spans else old_items.as_py())
                out["cleaned"].append(without_spans(data, spans).decode() if spans else cleaned.as_py())
            columns |= {c: pa.array(v, batch.schema.field(c).type) for c, v in out.items()}
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)
    return scan


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def span_words(spans: str) -> Column:
    """Number of words that the ranges cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def decontaminate(docs: DataFrame, items: DataFrame, text_col: str = "text", width: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Remove test passages from the texts; drop documents that mostly consist of them.

    A document goes when more than ``max_coverage`` of its words are covered.
    Returns the columns of ``docs``. Clean documents stay as they are.
    """
    found = contamination(docs, items, text_col, width=width)
    stays = found.where(span_words("spans") <= F.col("n_words") * max_coverage)
    return stays.select(*(
        F.coalesce("cleaned", f"row.`{c}`").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))
