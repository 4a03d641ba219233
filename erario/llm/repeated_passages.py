"""Remove passages that earlier documents already hold, by merging Burrows-Wheeler transforms."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.shared import mix64, text_blocks
from erario.session import bounded_broadcast, stage

# A repeat is at least 50 bytes; its anchor is the 16-byte string in it with the smallest hash.
LENGTH, ANCHOR = 50, 16
SPAN = LENGTH - ANCHOR + 1
# Bytes by which a round of the merge refines the order; they divide the length.
STEP = 5
# Bytes of snippets that are merged at once, and of each shard that is sorted on its own.
MERGE_BYTES, SHARD_BYTES = 500_000, 16_000
# Documents that may share an anchor before its strings are counted one by one.
COMMON_ANCHOR = 20_000
# Copies of whole texts that may be sent to every task, as ids.
BROADCAST_COPIES = 1_000_000
# Ranges (and documents, counted twice) that may be sent to every task: 16 MB or less.
BROADCAST_RANGES = 1_000_000
RANGE = "id long, key long, start int, end int"
_VALUE = mix64(np.arange(1, 257, dtype=np.uint64))


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with one anchor: text number, first start in the text, number of starts, anchor."""
    empty = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty, empty
    hashes, step, power = _VALUE[data], 1, 0xD1342543DE82EF95
    while step < ANCHOR:
        hashes = hashes[:-step] * np.uint64(power) + hashes[step:]
        step, power = 2 * step, power * power % (1 << 64)
    hashes = mix64(hashes)
    least = (hashes >> np.uint64(30) << np.uint64(30)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (SPAN - width)], least[SPAN - width :])
    place = (least & np.uint64((1 << 30) - 1)).astype(np.int64)
    inside = np.zeros(len(place) + 1, np.int32)  # starts whose string ends within their text
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    ends = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]])) + 1
    text = np.searchsorted(offsets, first, "right") - 1
    return text, first - offsets[text], ends - first, hashes[place[first]].view(np.int64)


def shard_order(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sort the rotations of a shard's strings by at least 50 bytes.

    ``start`` and ``size`` give for each byte where its string begins and how long it is.
    """
    inside = np.arange(len(data)) - start
    rank = np.zeros(len(data), np.uint64)
    for k in range(7):
        rank = rank << np.uint64(8) | data[start + (inside + k) % size]
    known = 7
    while known < LENGTH:
        _, rank = np.unique(rank, return_inverse=True)
        rank = rank.astype(np.uint64) << np.uint64(32) | rank[start + (inside + known) % size].astype(np.uint64)
        known *= 2
    return np.argsort(rank, kind="stable")


def _stable_order(values: np.ndarray) -> np.ndarray:
    """Like a stable ``argsort``, 16 bits at a time, which numpy sorts much faster than 32."""
    if values.dtype == np.uint16:
        return np.argsort(values, kind="stable")
    low = np.argsort(values.astype(np.uint16), kind="stable")
    return low[np.argsort((values >> np.uint32(16)).astype(np.uint16)[low], kind="stable")]


def first_owners(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For the 50-byte string at each byte of each snippet, the smallest owner of an equal one.

    Every shard of snippets is sorted and transformed on its own. The
    transforms are then merged without comparing strings again: an interleave
    says from which shard each rotation in the common order comes, and each of
    10 rounds refines it by five more bytes, which the transforms supply (they
    hold the rank of the five bytes before each rotation, not one byte). The
    rounds also mark where the common prefix ends, so that in the end each
    interval between marks holds the equal strings. Places without 50 bytes
    left in their snippet get no owner (the largest integer).
    """
    starts = np.cumsum(sizes) - sizes
    start, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    shard = starts // max(SHARD_BYTES, -(-len(data) // 250))
    bounds = np.append(starts[np.flatnonzero(np.diff(shard, prepend=-1))], len(data))
    order = np.concatenate([a + shard_order(data[a:b], start[a:b] - a, size[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)])
    inside, before = np.arange(len(data)) - start, np.zeros(len(data), np.uint64)
    for k in range(STEP, 0, -1):
        before = before << np.uint64(8) | data[start + np.where(inside < k, inside - k + size, inside - k)]
    ranks, before = np.unique(before, return_inverse=True)
    before = before.astype(np.uint16 if len(ranks) <= 1 << 16 else np.uint32)[order]
    interleave = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint8), np.diff(bounds))
    interval = np.zeros(len(data), np.int32)
    symbols = np.empty_like(before)
    for _ in range(LENGTH // STEP):
        symbols[np.argsort(interleave, kind="stable")] = before
        refined = _stable_order(symbols)
        interleave, found, last = interleave[refined], symbols[refined], interval[refined]
        interval = np.zeros(len(data), np.int32)
        np.cumsum((found[1:] != found[:-1]) | (last[1:] != last[:-1]), out=interval[1:])
    merged = np.empty_like(order)
    merged[np.argsort(interleave, kind="stable")] = order
    whole = merged - start[merged] + LENGTH <= size[merged]
    owner = np.where(whole, np.repeat(owners, sizes)[merged], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(owner, np.flatnonzero(np.diff(interval, prepend=-1)))
    out = np.full(len(data), np.iinfo(np.int64).max)
    out[merged[whole]] = least[interval[whole]]
    return out


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        for first, data, offsets in text_blocks(batch.column(2), 500_000):
            text, _, _, anchor = anchor_runs(data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(ids[first + text]), pa.array(keys[first + text]), pa.array(anchor)], ["id", "key", "anchor"])


def _snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs whose anchor other documents share, each with the bytes that its strings cover, and whether it is common."""

    def listed(lists: pa.Array, row: int, texts: int, text: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Which runs have an anchor that the list of their text holds."""
        ends = lists.offsets.to_numpy()[row : row + texts + 1]
        wanted = lists.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
        owner = np.repeat(np.arange(texts), np.diff(ends))
        return np.isin(mix64(anchor.view(np.uint64)) + text.astype(np.uint64), mix64(wanted.view(np.uint64)) + owner.astype(np.uint64))

    for batch in batches:
        ids, keys = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        for row, data, offsets in text_blocks(batch.column(2), 500_000):
            text, at, count, anchor = anchor_runs(data, offsets)
            keep = listed(batch.column(3), row, len(offsets) - 1, text, anchor)
            text, at, count, anchor = text[keep], at[keep], count[keep], anchor[keep]
            common = listed(batch.column(4), row, len(offsets) - 1, text, anchor)
            size = count + LENGTH - 1
            ends = np.concatenate([[0], np.cumsum(size)])
            content = data[np.arange(ends[-1]) + np.repeat(offsets[text] + at - ends[:-1], size)]
            snippets = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(ids[row + text]), pa.array(keys[row + text]), pa.array(at.astype(np.int32)), snippets, pa.array(common)],
                ["anchor", "id", "key", "at", "snippet", "common"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges that repeat a smaller id; rows come sorted by anchor, and equal strings have equal anchors."""
    held, size = [], 0

    def find() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        codes = table["snippet"].combine_chunks().dictionary_encode()
        code, distinct = codes.indices.to_numpy(), codes.dictionary
        ids, at = table["id"].to_numpy(), table["at"].to_numpy()
        owner = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(owner, code, ids)
        ends = np.frombuffer(distinct.buffers()[1], np.int32)[: len(distinct) + 1].astype(np.int64)
        data, sizes = np.frombuffer(distinct.buffers()[2], np.uint8)[: ends[-1]], np.diff(ends)
        first = np.repeat(owner, sizes)
        # A snippet that no other one shares its anchor with can only repeat as a whole.
        anchor = np.zeros(len(distinct), np.int64)
        anchor[code] = table["anchor"].to_numpy()
        _, place, kinds = np.unique(anchor, return_inverse=True, return_counts=True)
        mixed = kinds[place] > 1
        if mixed.any():
            chosen = np.repeat(mixed, sizes)
            first[chosen] = first_owners(data[chosen], sizes[mixed], owner[mixed])
        count = sizes[code] - LENGTH + 1
        row = np.repeat(np.arange(len(code)), count)
        start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        old = first[ends[code][row] + start] < ids[row]
        breaks = row[1:] != row[:-1]
        edge = np.flatnonzero(old & np.concatenate([[True], ~old[:-1] | breaks]))
        stop = np.flatnonzero(old & np.concatenate([~old[1:] | breaks, [True]]))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[row[edge]]), pa.array(table["key"].to_numpy()[row[edge]]), pa.array((at[row[edge]] + start[edge]).astype(np.int32)),
             pa.array((at[row[stop]] + start[stop] + LENGTH).astype(np.int32))], ["id", "key", "start", "end"])

    for batch in filter(len, batches):
        anchor = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(anchor)) + 1
        if held and held[-1].column(0)[-1].as_py() != anchor[0]:
            cuts = np.concatenate([[0], cuts])
        ends, done = np.frombuffer(batch.column(4).buffers()[1], np.int32), 0
        for cut in cuts:
            if size + ends[cut] - ends[done] > MERGE_BYTES:
                held.append(batch.slice(done, cut - done))
                held[:] = [h for h in held if len(h)]
                if held:
                    yield find()
                held, size, done = [], 0, cut
        held.append(batch.slice(done))
        size += int(ends[len(batch)] - ends[done])
    if held:
        yield find()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a document's ranges where they touch or overlap."""
    for batch in batches:
        merged = []
        for ranges in batch.column(2).to_pylist():
            out: list[dict] = []
            for r in sorted(ranges, key=lambda r: r["start"]):
                if out and r["start"] <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], r["end"])
                else:
                    out.append(r)
            merged.append(out)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(merged, batch.schema.field(2).type)], batch.schema.names)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated ranges."""
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
            data, at, kept = (text.as_py() or "").encode(), 0, []
            spans = ranges.as_py() or []
            for r in spans:
                kept.append(data[at : r["start"]])
                at = r["end"]
            rest = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(rest), len(spans), hashlib.sha256(rest).hexdigest(), rest))
        types = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "kept": pa.binary()}
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types.values(), strict=True))], ["doc_id", *types])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 50-byte string that a document with a smaller id also holds.

    Works on UTF-8 bytes, judges the input as it is, and never joins
    documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` and ``kept`` (the remaining bytes,
    which may end inside a character). Null texts are empty. Rows that share
    an id do not repeat each other; a document without an id stays whole and
    counts for no other. Other columns are ignored.

    A copy of a whole text goes as a whole, and takes no part in the rest.
    Equal 50-byte strings contain the same anchor. Only strings whose anchor
    several documents hold are compared, in tasks by anchor. An anchor that
    occurs very often is not gathered: equal snippets around it are grouped,
    with minima taken before the shuffle, and only the first of each has its
    strings compared.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Rows that share an id are told apart by a hash of their text; others need none, which spares the shuffles of anchors a third.
    again, _ = stage(rows.groupBy("id").count().where("count > 1 and id is not null").select("id", F.lit(True).alias("_again")), "ids")
    key = F.lit(0).cast("long")
    if not again.isEmpty():
        rows = rows.join(bounded_broadcast(again), "id", "left")
        key = F.when(F.col("_again"), F.xxhash64("text")).otherwise(key)
    rows = rows.select("id", key.alias("key"), "text")
    named = rows.where("id is not null and octet_length(text) >= 50")
    copies, _ = stage(_whole_copies(named), "copies")
    found = copies
    first = named.join(bounded_broadcast(copies.select("id", "key"), BROADCAST_COPIES), ["id", "key"], "left_anti")
    anchors = first.mapInArrow(_anchors, "id long, key long, anchor long").repartition("anchor")
    several = anchors.groupBy("anchor").agg(F.min("id").alias("_lo"), F.max("id").alias("_hi"), F.count("key").alias("_n"))  # all columns, so that both readers share a shuffle
    several = several.where("_lo < _hi").select("anchor", F.when(F.col("_n") > COMMON_ANCHOR, F.col("anchor")).alias("common"))
    lists = anchors.join(several, "anchor").groupBy("id", "key").agg(
        F.collect_set("anchor").alias("shared"), F.collect_set("common").alias("common"))
    lists, _ = stage(lists, "anchors")

    def snippets(lists: DataFrame) -> DataFrame:
        return named.join(lists, ["id", "key"]).select("id", "key", "text", "shared", "common").mapInArrow(
            _snippets, "anchor long, id long, key long, at int, snippet binary, common boolean")

    rare = snippets(lists).where("not common").drop("common")
    found = found.unionByName(rare.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats, RANGE))
    often = lists.where("size(common) > 0").select("id", "key", F.col("common").alias("shared"), "common")
    if not often.isEmpty():
        found = found.unionByName(_by_snippet(snippets(bounded_broadcast(often))))
    ranges = found.groupBy("id", "key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    ranges, _ = stage(ranges.mapInArrow(_merge, ranges.schema), "ranges")
    if (ranges.agg(F.sum(F.size("ranges") + 2)).first()[0] or 0) <= BROADCAST_RANGES:
        ranges = F.broadcast(ranges)
    return rows.join(ranges, ["id", "key"], "left").select("id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _whole_copies(named: DataFrame) -> DataFrame:
    """Ranges that cover the whole texts of documents whose text a smaller id also has."""
    texts, _ = stage(named.select("id", "key", F.octet_length("text").alias("end"), F.sha2("text", 256).alias("digest")), "digests")
    first = texts.groupBy("digest").agg(F.min("id").alias("_first"), F.max("id").alias("_last")).where("_first < _last")
    return texts.join(first, "digest").where("_first < id").select("id", "key", F.lit(0).alias("start"), "end")


def _by_snippet(snippets: DataFrame) -> DataFrame:
    """Repeated ranges of snippets whose anchor occurs too often to gather.

    A snippet that a smaller id also holds repeats as a whole. Of each
    snippet's first document, every 50-byte string is looked up among those
    of the others' first documents.
    """
    held, _ = stage(snippets.groupBy("id", "key", "snippet").agg(F.collect_list("at").alias("places")), "held")
    owned = held.join(held.groupBy("snippet").agg(F.min("id").alias("_first")), "snippet")
    starts = F.explode(F.sequence(F.lit(0), F.octet_length("snippet") - LENGTH))
    strings = owned.where("_first = id").select("id", "key", "snippet", "places", starts.alias("k")).withColumn(
        "string", F.substring("snippet", F.col("k") + 1, F.lit(LENGTH))).drop("snippet")
    older = strings.join(strings.groupBy("string").agg(F.min("id").alias("_first")), "string").where("_first < id")
    whole = owned.where("_first < id").select("id", "key", "places", F.lit(0).alias("k"), F.octet_length("snippet").alias("size"))
    found = whole.unionByName(older.select("id", "key", "places", "k", F.lit(LENGTH).alias("size")))
    ranges = found.select("id", "key", F.transform("places", lambda at: F.struct(
        (at + F.col("k")).alias("start"), (at + F.col("k") + F.col("size")).alias("end"))).alias("ranges"))
    # Places in a text of one repeated phrase overlap, so few ranges are left of many.
    return ranges.mapInArrow(_merge, ranges.schema).select("id", "key", F.inline("ranges"))
