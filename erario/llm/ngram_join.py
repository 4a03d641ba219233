"""Join texts whose sets of word n-grams overlap strongly, with signature trees."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.components import connected_components
from erario.llm.shared import mix64, text_blocks
from erario.llm.shingles import shingle_sets
from erario.session import bounded_broadcast, drop_staged, stage

# Shingles of the texts that one signature tree holds; a larger family of texts gets several trees.
# A text takes as much memory as 80 shingles besides its own.
TREE_SHINGLES, TEXT_SHINGLES = 4_000_000, 80
# Bytes of text whose shingles are computed at once, and shingles of a tree that are worked on at once.
TEXT_BYTES, SWEEP_SHINGLES = 400_000, 300_000
# 64-bit words of a node's bitmap, and texts in a leaf.
BITMAP, LEAF = 64, 48
SEEDS = 8
# Parts in which signatures are shuffled, one after another, so that only one part lies on disk.
SIGNATURE_PARTS = 4
# Common shingles that every task knows, at most.
COMMON = 100_000


def size_classes(percent: int) -> list[tuple[int, int, int, int]]:
    """Classes of set sizes: first size, first size of the next class, groups, groups that may be empty.

    Two sets that reach ``percent`` differ in at most d shingles, where d
    follows from the smaller size. If shingles are dealt into more than d
    groups by their hash, some group is the same in both.
    """
    classes, first = [], 1
    while first < 1 << 40:
        following = max(first + 1, first * 3 // 2)
        differ = (following - 1) * (100 - percent) // percent
        spare = max(1, int(np.ceil(1.1 * (differ + 2) * np.exp(-first / (differ + 2)))))
        classes.append((first, following, differ + 1 + spare if differ else 0, spare))
        first = following
    return classes


def common_shingles(docs: DataFrame, words: int, sample: int = 4000, least: int = 3) -> np.ndarray:
    """Shingles that many texts hold, judged by ``sample`` texts: at least ``least`` of them.

    They only steer which texts are compared, never what counts as similar.
    """
    rows = docs.where("text is not null").select("text", F.struct(F.xxhash64("doc_id"), F.xxhash64("text")).alias("_place"))
    # Only hashes are sorted; the texts up to the last place are then read where they lie.
    last = rows.select("_place").distinct().orderBy("_place").limit(sample).agg(F.max("_place").alias("_last"))
    rows = rows.join(F.broadcast(last), F.col("_place") <= F.col("_last")).dropDuplicates(["_place"])

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(data, offsets, words)[0].view(np.int64))], ["shingle"])

    found = rows.select("text").mapInArrow(shingles, "shingle long").groupBy("shingle").count().where(F.col("count") >= least)
    return np.sort(np.array([r.shingle for r in found.orderBy(F.desc("count"), "shingle").limit(COMMON).collect()], np.uint64))


def group_signatures(tokens: np.ndarray, begins: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of groups of shingles; linked texts that differ share at least one.

    A group that is empty in both texts proves nothing. A text with more
    empty groups than its class allows for is therefore dealt again with
    another seed, and in the end gets a signature that all such texts share.
    The first seeds leave out ``common`` shingles, which makes no two sets
    differ in more places, so that a shared line alone brings no texts
    together; texts with little else are then dealt with all their shingles.
    """
    own_tokens = np.ones(len(tokens), bool)
    if len(common):
        own_tokens = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] != tokens
    table = np.array(size_classes(percent))
    size = np.diff(begins)
    text = np.flatnonzero(size)
    own = np.searchsorted(table[:, 0], size[text], "right") - 1
    # A text at the lower end of its class may be linked to one of the class below.
    reach = (own > 0) & (100 * (table[own, 0] - 1) >= percent * size[text])
    text, group = np.concatenate([text, text[reach]]), np.concatenate([own, own[reach] - 1])
    text, group = text[table[group, 2] > 0], group[table[group, 2] > 0]
    texts, found = [], []
    for seed in range(SEEDS):
        if not len(text):
            break
        count, n = table[group, 2], size[text]
        base = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(n.sum()) + np.repeat(begins[text] - (np.cumsum(n) - n), n)
        token, counts = tokens[at], own_tokens[at] | (seed >= SEEDS // 2)
        place = mix64(token + np.uint64(seed + 1)) >> np.uint64(32)
        place = (place * np.repeat(count, n).astype(np.uint64)) >> np.uint64(32)
        sums = np.zeros(base[-1], np.uint64)
        np.add.at(sums, np.repeat(base[:-1], n) + place.astype(np.int64), np.where(counts, mix64(token ^ np.uint64(0xABCDEF)), np.uint64(0)))
        unit = np.repeat(np.arange(len(text)), count)
        name = (group[unit] * SEEDS + seed).astype(np.uint64) << np.uint64(40) | (np.arange(base[-1]) - base[unit]).astype(np.uint64)
        full = sums != 0
        texts.append(text[unit[full]])
        found.append(mix64(sums[full] ^ mix64(name[full])))
        again = np.add.reduceat((~full).astype(np.int64), base[:-1]) > table[group, 3]
        text, group = text[again], group[again]
    texts.append(text)
    found.append(mix64(group.astype(np.uint64) + np.uint64(1 << 60)))
    return np.concatenate(texts), np.concatenate(found)


def _describe(words: int, percent: int, common: np.ndarray) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1), TEXT_BYTES):
                tokens, begins = shingle_sets(data, offsets, words)
                text, found = group_signatures(tokens, begins, percent, common)
                order = np.argsort(text, kind="stable")
                ends = np.searchsorted(text[order], np.arange(len(begins))).astype(np.int32)
                content = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(
                    np.stack([mix64(tokens), mix64(~tokens)], 1), 0, dtype=np.uint64)])
                content = content[begins[1:]] - content[begins[:-1]]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(begins) - 1), pa.array(np.diff(begins)),
                    pa.array(content[:, 0].view(np.int64)), pa.array(content[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(found[order].view(np.int64)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signatures"])
    return describe


class SignatureTree:
    """Texts in a binary tree by set size.

    Each node holds the range of its sizes, the OR of its texts' bitmaps, and
    the most shingles of one text that fell on a bit already set.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        self.sets = [sets[i] for i in self.order]
        self.size = np.array([len(s) for s in self.sets])
        self.bitmap = np.zeros((len(sets), BITMAP), np.uint64)
        self.excess = self.size.copy()
        for first, last in self._sweep():
            self._set_bits(first, last)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int]] = {}

    def _sweep(self) -> Iterator[tuple[int, int]]:
        """Ranges of texts that hold ``SWEEP_SHINGLES`` at most, or a single text."""
        before = np.concatenate([[0], np.cumsum(self.size)])
        first = 0
        while first < len(self.size):
            last = max(first + 1, int(np.searchsorted(before, before[first] + SWEEP_SHINGLES, "right")) - 1)
            yield first, last
            first = last

    def _set_bits(self, first: int, last: int) -> None:
        """Fill the bitmaps of some texts: every distinct bit once, gathered by 64-bit word."""
        row = np.repeat(np.arange(first, last), self.size[first:last])
        tokens = np.concatenate(self.sets[first:last])
        bits = np.unique(row * (BITMAP * 64) + (tokens % np.uint64(BITMAP * 64)).astype(np.int64))
        if len(bits):
            word, start = np.unique(bits // 64, return_index=True)
            self.bitmap.reshape(-1)[word] = np.bitwise_or.reduceat(np.uint64(1) << (bits % 64).astype(np.uint64), start)
        self.excess[first:last] -= np.bincount(bits // (BITMAP * 64) - first, minlength=last - first)

    def node(self, lo: int, hi: int) -> tuple[np.ndarray, int]:
        if (lo, hi) not in self.nodes:
            self.nodes[lo, hi] = np.bitwise_or.reduce(self.bitmap[lo:hi]), int(self.excess[lo:hi].max())
        return self.nodes[lo, hi]

    def may_link(self, a: tuple[int, int], b: tuple[int, int], percent: int) -> bool:
        """Whether the largest overlap that two nodes allow can reach the similarity."""
        (bits_a, extra_a), (bits_b, extra_b) = self.node(*a), self.node(*b)
        small, large = self.size[a[0]] + self.size[b[0]], min(self.size[a[1] - 1], self.size[b[1] - 1])
        most = min(int(np.bitwise_count(bits_a & bits_b).sum()) + min(extra_a, extra_b), large)
        return (100 + percent) * most >= percent * small

    def components(self, percent: int) -> np.ndarray:
        """Name for each text, in the given order, one text of its component.

        Two nodes are compared only if some of their texts are not yet
        connected, so a group of near copies costs about one comparison a text.
        """
        root = np.arange(len(self.sets))
        self._link_all(root, len(root) // 2, percent)
        pairs = [((0, len(root)), (0, len(root)))]
        while pairs:
            a, b = pairs.pop()
            labels = root[a[0] : a[1]], root[b[0] : b[1]]
            if (labels[0] == labels[1][0]).all() and (labels[1] == labels[0][0]).all() or not self.may_link(a, b, percent):
                continue
            if max(a[1] - a[0], b[1] - b[0]) > LEAF:
                halves = [[(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)] if hi - lo > LEAF else [(lo, hi)] for lo, hi in (a, b)]
                pairs += [(x, y) for x in halves[0] for y in halves[1] if x <= y]
                continue
            for i, j in self._near(a, b, root, percent):
                if root[i] != root[j] and linked(self.sets[i], self.sets[j], percent):
                    root[root == root[j]] = root[i]
        out = np.empty_like(root)
        out[self.order] = self.order[root]
        return out

    def _near(self, a: tuple[int, int], b: tuple[int, int], root: np.ndarray, percent: int) -> list[list[int]]:
        """Unconnected pairs of two leaves whose bitmaps allow the similarity."""
        (rows, columns), size = (slice(*a), slice(*b)), self.size
        most = np.bitwise_count(self.bitmap[rows, None] & self.bitmap[columns]).sum(2, np.int64)
        most += np.minimum(self.excess[rows, None], self.excess[columns])
        most = np.minimum(most, np.minimum(size[rows, None], size[columns]))
        near = (100 + percent) * most >= percent * (size[rows, None] + size[columns])
        near &= (root[rows, None] != root[columns]) & (np.arange(*a)[:, None] < np.arange(*b))
        return (np.argwhere(near) + (a[0], b[0])).tolist()

    def _link_all(self, root: np.ndarray, hub: int, percent: int) -> None:
        """Compare one text with all others in one sweep."""
        for first, last in self._sweep():
            tokens, size = np.concatenate(self.sets[first:last]), self.size[first:last]
            at = np.minimum(np.searchsorted(self.sets[hub], tokens), self.size[hub] - 1)
            both = np.add.reduceat((self.sets[hub][at] == tokens).astype(np.int64), np.cumsum(size) - size)
            root[first:last][100 * both >= percent * (size + self.size[hub] - both)] = hub


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity."""
    if len(a) > len(b):
        a, b = b, a
    both = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return 100 * both >= percent * (len(a) + len(b) - both)


def _join_families(words: int, percent: int) -> Callable:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        sets: list[np.ndarray] = []
        family = None

        def links() -> pa.RecordBatch:
            root = SignatureTree(sets).components(percent) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([ids[r] for r in root], pa.int64())], ["a", "b"])

        for batch in batches:
            block, doc = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, data, offsets in text_blocks(batch.column(2), TEXT_BYTES):
                tokens, begins = shingle_sets(data, offsets, words)
                for k in range(len(begins) - 1):
                    if block[first + k] != family:
                        if len(ids) > 1:
                            yield links()
                        ids, sets, family = [], [], block[first + k]
                    ids.append(doc[first + k])
                    sets.append(tokens[begins[k] : begins[k + 1]])
        if len(ids) > 1:
            yield links()
    return join


def similar_texts(docs: DataFrame, words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put texts in one component that a chain of similar texts connects.

    Two texts are linked if their sets of distinct ``words``-word shingles
    overlap by at least ``percent`` of their union. Returns one row per
    document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id that links reach. Shingles are compared by 48-bit hashes, so two
    texts of 1,000 shingles each agree in a further one by chance with a
    probability below 1 in 10^8. A text of fewer words is one shingle; a text without
    words, or null, is linked with nothing. Ids are integers; rows that
    repeat an id stay, and a null id stands alone. Other columns are ignored.

    Equal sets are merged first. Then texts that share a group of shingles
    form families, a superset of the components, and a signature tree finds
    the links in each. Large families are dealt over several trees, each with
    the same first text; whatever that leaves unconnected is then compared
    with all texts of its family whose size allows a link.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed, signed_path = stage(rows.mapInArrow(
        _describe(words, percent, common_shingles(rows, words)), "doc_id long, n_shingles long, set_a long, set_b long, signatures array<long>"), "shingles")
    described, _ = stage(signed.drop("signatures"), "sizes")
    filled = "n_shingles > 0 and doc_id is not null"
    known = described.where(filled)
    firsts, _ = stage(known.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first")), "sets")
    # The copies are left out, not the firsts picked, as few or no copies spare the signatures a shuffle.
    copies, _ = stage(known.select("doc_id").distinct().join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_anti"), "copies")
    copies = bounded_broadcast(copies, 500_000)
    signatures = signed.where(filled).join(copies, "doc_id", "left_anti").select("doc_id", F.explode("signatures").alias("signature"))
    near = [stage(_near(signatures.where(F.pmod("signature", F.lit(SIGNATURE_PARTS)) == part)), "near") for part in range(SIGNATURE_PARTS)]
    drop_staged(docs.sparkSession, signed_path)
    distinct = known.join(copies, "doc_id", "left_anti")
    family, _ = stage(connected_components(reduce(DataFrame.unionByName, [pairs for pairs, _ in near])).join(
        distinct.select(F.col("doc_id").alias("node"), "n_shingles").dropDuplicates(["node"]), "node"), "families")
    drop_staged(docs.sparkSession, *[path for _, path in near])
    links = _links(rows, family, words, percent)
    joined = connected_components(links).select(F.col("node").alias("first"), "component")
    members = firsts.join(joined, "first", "left").select("set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    return described.join(members, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def _near(signatures: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each text and the first one that shares a signature with it."""
    shared = signatures.repartition("signature")
    hubs = shared.groupBy("signature").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("_last")).where("hub < _last").drop("_last")
    return shared.join(hubs, "signature").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()


def _links(rows: DataFrame, family: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect the texts of each family as their links do."""
    sizes = family.groupBy("component").agg(F.sum(F.col("n_shingles") + TEXT_SHINGLES).alias("_total"))
    trees = F.ceil(F.col("_total") / TREE_SHINGLES).cast("int")
    dealt = family.join(bounded_broadcast(sizes), "component").withColumn("trees", trees)
    dealt, _ = stage(dealt.withColumn("tree", F.pmod(F.xxhash64("node"), F.col("trees")).cast("int")), "trees")
    hub = dealt.where("trees > 1 and node = component").select("component", "node", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
    first = dealt.select("component", "node", "tree").unionByName(hub).distinct()
    links, _ = stage(_run_trees(rows, first.select("node", F.struct("component", "tree", F.lit(0).alias("part")).alias("block")), words, percent), "edges")
    large = dealt.where("trees > 1")
    if large.isEmpty():
        return links
    # In a large family, all that its largest component leaves out is compared with every text of a similar size.
    found = connected_components(links).withColumnRenamed("component", "root")
    size_range = F.floor(F.log("n_shingles") / math.log(100.1 / percent))  # links reach no further than the next range
    large, _ = stage(large.join(found, "node", "left").select(
        "component", "node", F.coalesce("root", "node").alias("root"), size_range.alias("range"), (F.col("n_shingles") + TEXT_SHINGLES).alias("weight")), "large")
    main = large.groupBy("component", "root").agg(F.count("*").alias("n")).groupBy("component").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    marked = large.join(bounded_broadcast(main), "component").withColumn("left", F.col("root") != F.col("main"))
    # Two texts that were left out meet in the lower of their ranges.
    others = F.when(F.col("left"), F.array(F.col("range") - 1, "range")).otherwise(F.array(F.col("range") - 1, "range", F.col("range") + 1))
    pools = marked.withColumn("range", F.explode(others))
    rest, blocks_of = marked.where("left"), F.ceil(F.sum("weight") / TREE_SHINGLES).cast("int")
    keys = ["component", "range"]
    plan, _ = stage(pools.groupBy(*keys).agg(blocks_of.alias("trees")).join(rest.groupBy(*keys).agg(blocks_of.alias("parts")), keys), "ranges")
    plan = bounded_broadcast(plan)
    dealt_to = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    blocks = pools.join(plan, keys).select(*keys, "node", dealt_to("trees").alias("tree"), every("parts").alias("part")).unionByName(
        rest.join(plan, keys).select(*keys, "node", every("trees").alias("tree"), dealt_to("parts").alias("part"))).distinct()
    blocks = blocks.select("node", F.struct(*keys, "tree", "part").alias("block"))
    return links.unionByName(_run_trees(rows, blocks, words, percent))


def _run_trees(rows: DataFrame, blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """Build a signature tree for each block of texts and list what it connects."""
    texts = rows.join(bounded_broadcast(blocks.withColumnRenamed("node", "doc_id"), 500_000), "doc_id")
    keyed = texts.select(F.xxhash64("block").alias("key"), "doc_id", "text")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_join_families(words, percent), "a long, b long")
