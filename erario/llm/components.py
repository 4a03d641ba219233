"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import drop_staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Name the smallest node that each node can reach.

    ``edges`` has ``a`` and ``b``, never null. Returns ``node`` and
    ``component`` for every node with an edge to another. Alternates two
    steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, over to its smallest neighbour. The number of rounds
    grows with the logarithm of the graph. Minima are aggregated before the
    shuffle, and no node's neighbours are ever gathered.
    """
    spark = edges.sparkSession
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, path = stage(links, "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new, new_path = stage(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        drop_staged(spark, path)
        links, path = new, new_path
        last, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
