"""Exact k-means rounds over whole-number vectors, by progressive search in the Walsh-Hadamard domain.

The transform only adds and subtracts, so it is exact on whole numbers, and it
multiplies every squared distance by the number of dimensions. Sorted from few
to many sign changes, its first coefficients hold the coarse shape of a
vector. Differences are summed coefficient by coefficient in that order. A
centroid leaves the search once its partial sum exceeds the whole distance of
another; what stays is summed over all coefficients, so no result is estimated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.session import stage

# Coefficients after which centroids are dropped: twice as many each time.
FIRST_STEP = 4
# Vectors searched at once, and the largest component whose sums of squares fit 64 bits.
BLOCK_VECTORS = 8_192
SAFE_COMPONENT = 1 << 20


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, from few to many sign changes; a power of two of them."""
    rows, dims = vectors.shape
    out = vectors
    half = 1
    while half < dims:
        pairs = out.reshape(rows, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, dims)
        half *= 2
    if dims == 1:
        return out
    index = np.arange(dims)
    signs = np.array([[bin(i & j).count("1") & 1 for j in index] for i in index])
    return out[:, np.argsort(np.abs(np.diff(signs, axis=1)).sum(1), kind="stable")]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller) and the squared distance."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) > SAFE_COMPONENT:
        vectors, centroids = vectors.astype(object), centroids.astype(object)  # whole numbers of any length
    (rows, dims), k = vectors.shape, len(centroids)
    x, c = transform(vectors), transform(centroids)
    row, which = np.repeat(np.arange(rows), k), np.tile(np.arange(k), rows)
    partial = np.zeros(rows * k, x.dtype)
    done, step = 0, FIRST_STEP
    while done < dims:
        upto = min(dims, done + step)
        partial = partial + ((x[row, done:upto] - c[which, done:upto]) ** 2).sum(1)
        done, step = upto, step * 2
        if done == dims:
            break
        # The leader so far is finished at once; whatever already exceeds it is strictly worse.
        order = np.lexsort((partial, row))
        leader = order[np.r_[True, np.diff(row[order]) > 0]]
        whole = partial[leader] + ((x[:, done:] - c[which[leader], done:]) ** 2).sum(1)
        stays = partial <= whole[row]
        row, which, partial = row[stays], which[stays], partial[stays]
    order = np.lexsort((which, partial, row))
    best = order[np.r_[True, np.diff(row[order]) > 0]] if rows else order
    return which[best], partial[best] // dims


def whole_numbers(vector: Column, dims: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL unless there are ``dims`` finite ones."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.when((F.size(vector) == dims) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(batches, dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_VECTORS):
            part = batch.slice(at, BLOCK_VECTORS)
            yield part.column(0), part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Size and componentwise sum of each cluster; every task sends one row a cluster."""
    k, dims = centroids.shape

    def assign(batches):
        sizes, totals = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, block in _blocks(batches, dims):
            cluster, _ = nearest(block, centroids)
            sizes += np.bincount(cluster, minlength=k)
            for number in np.unique(cluster):
                totals[number] += block[cluster == number].sum(0)
        used = np.flatnonzero(sizes)
        columns = [pa.array(used, pa.int32()), pa.array(sizes[used]), *(pa.array(totals[used, d]) for d in range(dims))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", *(f"s{d}" for d in range(dims))])

    names = ["n", *(f"s{d}" for d in range(dims))]
    parts = vectors.mapInArrow(assign, "cluster int, " + ", ".join(f"{name} long" for name in names))
    found = parts.groupBy("cluster").agg(*(F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in names))
    return {r["cluster"]: (int(r["n"]), [int(r[name]) for name in names[1:]]) for r in found.collect()}


def centroid_clusters(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 16, rounds: int = 3,
    dims: int = 64, scale: int = 64, seed: int = 1,
) -> DataFrame:
    """Cluster vectors around ``k`` centroids: ``id``, ``cluster``, ``distance``, inertias and ``centroid_sha256``.

    Components become ``floor(scale * x)``; rows without exactly ``dims``
    finite components are left out. The vectors with the smallest SHA-256 of
    ``seed:id`` start as centroids (all, if there are fewer than ``k``). Each
    round assigns every vector to the nearest centroid and moves the centroid
    to the floored mean; one without vectors stays. ``distance`` is squared;
    ``cluster_inertia`` and ``inertia`` sum it up. Repeated rows count each
    time, a null id stays null, and other columns are ignored. A distance
    beyond 64 bits is an error.

    Only centroids and one sum a cluster leave the tasks, so a cluster may
    hold any share of the vectors.
    """
    kept = vectors.select(F.col(id_col).alias("_id"), whole_numbers(F.col(vector_col), dims, scale).alias("_v")).where("_v IS NOT NULL")
    kept, _ = stage(kept, "vectors")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    first = kept.select(start.alias("h"), "_v").orderBy("h", "_v").limit(k).collect()
    schema = f"{id_col} {dict(vectors.dtypes)[id_col]}, cluster int, distance long"
    if not first:
        empty = vectors.sparkSession.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
        return empty
    centroids = np.array([r["_v"] for r in first], np.int64)
    for _ in range(rounds):
        for cluster, (n, sums) in _sums(kept, centroids).items():
            centroids[cluster] = [s // n for s in sums]

    def assign(batches):
        for ids, block in _blocks(batches, dims):
            cluster, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], [id_col, "cluster", "distance"])

    found, _ = stage(kept.mapInArrow(assign, schema), "clusters")
    inertia = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    facts = [(c, d, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, d in inertia.items()]
    clusters = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most k rows.
    return found.join(F.broadcast(clusters), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
