"""Helpers shared by the corpus operators: ordered running totals and Arrow text blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.session import stage

# Bytes of text that a task turns into numpy arrays at once; one longer text forms its own block.
BLOCK_BYTES = 2_000_000
BLOCK_ROWS = 50_000


def running_start(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows that come before this one in ``order``.

    A distributed prefix sum. Rows are dealt out by range, each partition is
    summed, and only those sums (one row a partition) meet in one task. Pass
    narrow rows. Rows that tie in ``order`` follow each other in any order.
    """
    names = [f"_o{i}" for i in range(len(order))]
    keyed = df.withColumns(dict(zip(names, order, strict=True)))
    ranged = keyed.repartitionByRange(*names).withColumn("_part", F.spark_partition_id())
    table, _ = stage(ranged, "running")
    sums = table.groupBy("_part").agg(F.sum(value).alias("_sum"))
    return start_in_parts(table, sums, names, value, out).drop("_part", *names)


def start_in_parts(table: DataFrame, sums: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Like ``running_start`` for a table whose ``_part`` numbers ordered parts; ``sums`` has each part's ``_sum``."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row a partition or file, so the broadcast side stays small at any input size.
    joined = table.join(F.broadcast(offsets), "_part")
    return joined.withColumn(out, F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("_offset")).drop("_offset")


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` blocks of an Arrow string column; a null text is empty.

    ``bytes`` holds the UTF-8 of the block's texts one after another and
    ``offsets`` (one more than the rows) where each begins.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = min(max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1), first + BLOCK_ROWS)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix64(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
