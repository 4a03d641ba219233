"""Mix the sources of a corpus to target weights, with a cap on repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.shared import running_start
from erario.session import bounded_broadcast, stage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total: float, max_epochs: float = 3.0) -> DataFrame:
    """Share ``total`` words over sources by weight, none above ``max_epochs`` times its size.

    ``sources`` has ``source_size`` and a positive ``weight``; ``target`` is
    added. Water-filling: at a water level L a source takes L x weight or its
    cap. What capped sources leave raises L for the others until no further
    source is capped. Each round is one small aggregation. If all caps
    together hold less than ``total``, every source gets its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, capped = 0.0, -1
    while True:
        over = cap <= F.col("weight") * F.lit(level)
        full, rest, n = sources.agg(
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0)).cast("double"),
            F.count(F.when(over, 1))).first()
        if n == capped or not rest:
            break
        level, capped = (total - full) / rest, n
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if rest else cap)


def mix_sources(
    docs: DataFrame, sources: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = 1,
) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` has an id, a source and ``size``; ``sources`` has one row per
    source with ``source_size`` and ``target``. Adds those two and ``copies``.
    A source with a target of 2.4 times its size gives every document twice
    and 40% of its words once more: documents in a seeded random order up to
    that many words, so a source misses its target by half a document at
    most. Documents without words are taken the whole number of times. Rows
    that share an id tie in that order. Null is a source like any other.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    placed = running_start(docs.withColumn("_key", key), [F.col("_key"), draw], "size", "_start")
    placed, _ = stage(placed, "mix")
    base = placed.groupBy("_key").agg(F.min("_start").alias("_base"))
    plan = sources.withColumn("_key", key).drop(source_col).join(base, "_key")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    extra = F.col("target") - whole * F.col("source_size")
    middle = F.col("_start") - F.col("_base") + F.col("size") / 2
    more = ((F.col("size") > 0) & (middle < extra)).cast("long")
    return placed.join(bounded_broadcast(plan), "_key").withColumn("copies", whole + more).drop("_key", "_start", "_base")


def repeat_documents(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
    smoothing: float = 0.9, max_epochs: float = 3.0, seed: int = 1,
) -> DataFrame:
    """Return the mix itself: each document as many times as it is taken, with its columns as they were.

    A source weighs its size to the power ``smoothing``, so small sources gain
    a little. The mix is as long as it must be for every document to stay: the
    source that gains least is taken once.
    """
    slim = docs.select(id_col, source_col, word_count(F.col(text_col)).alias("size"))
    slim, _ = stage(slim, "sizes")
    sources = slim.groupBy(source_col).agg(F.sum("size").alias("source_size"))
    weighed, _ = stage(sources.withColumn("weight", F.pow(F.greatest("source_size", F.lit(1)), F.lit(smoothing))), "sources")
    total = weighed.agg(F.max(F.col("source_size") / F.col("weight")) * F.sum("weight")).first()[0] or 0
    # Rounding must not take a source below the one time it is due.
    plan = source_targets(weighed, total, max_epochs).withColumn("target", F.greatest("target", "source_size"))
    mix = mix_sources(slim, plan.select(source_col, "source_size", "target"), id_col, source_col, seed)
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    # Documents are taken once more in the order of their draw, so one number a source tells which.
    cuts = mix.withColumn("_whole", whole).groupBy(F.col(source_col).alias("_source")).agg(
        F.first("_whole").alias("_whole"), F.max(F.when(F.col("copies") > F.col("_whole"), draw)).alias("_cut"))
    cuts, _ = stage(cuts, "cuts")
    # Whole rows are kept apart from the columns added here, whatever their names.
    rows = docs.select(F.struct("*").alias("row"), draw.alias("_draw"), (word_count(F.col(text_col)) > 0).alias("_words"))
    more = F.coalesce((F.col("_draw") <= F.col("_cut")) & F.col("_words"), F.lit(False)).cast("long")
    taken = rows.join(bounded_broadcast(cuts), F.col("row")[source_col].eqNullSafe(F.col("_source")))
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_whole") + more))).select("row.*")
