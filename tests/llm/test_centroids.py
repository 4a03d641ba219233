"""Progressive search against plain distances, and whole runs against plain k-means."""

import hashlib
import math

import numpy as np
import pytest

from erario.llm import centroids


@pytest.mark.parametrize("dims", [1, 2, 8, 64])
def test_transform_keeps_scaled_distances(dims):
    rng = np.random.default_rng(dims)
    a, b = rng.integers(-99, 99, (2, 30, dims))
    coefficients = centroids.transform(a) - centroids.transform(b)
    assert ((coefficients**2).sum(1) == dims * ((a - b) ** 2).sum(1)).all()
    assert (centroids.transform(a)[:, 0] == a.sum(1)).all()


@pytest.mark.parametrize("largest", [2, 60, 1 << 26])
def test_nearest_matches_plain_search(largest):
    rng = np.random.default_rng(1)
    x, c = rng.integers(-largest, largest, (500, 64)), rng.integers(-largest, largest, (16, 64))
    c[5], x[3], x[4] = c[2], c[2], (c[0] + c[1]) // 2  # ties
    plain = [[sum((int(p) - int(q)) ** 2 for p, q in zip(v, w)) for w in c] for v in x]
    which, distance = centroids.nearest(x, c)
    assert list(map(int, distance)) == [min(row) for row in plain]
    assert list(map(int, which)) == [row.index(min(row)) for row in plain]


def plain_clusters(rows, k, rounds, dims=64):
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
               if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    middle = [v for _, v in sorted(vectors, key=lambda r: (digest(r[0]), r[1]))[:k]]
    for last in range(rounds + 1):
        found = []
        for _, v in vectors:
            d = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in middle]
            found.append((d.index(min(d)), min(d)))
        if last < rounds:
            for j in range(len(middle)):
                own = [v for (_, v), (c, _) in zip(vectors, found) if c == j]
                middle[j] = [sum(x) // len(own) for x in zip(*own)] if own else middle[j]
    inertia = {j: sum(d for c, d in found if c == j) for j in range(len(middle))}
    return sorted((i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest())
                  for (i, _), (c, d) in zip(vectors, found))


@pytest.mark.parametrize("n", [3, 400])
def test_clusters_match_plain_rounds(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, rng.normal(0, 0.2, 64).round(3).tolist()) for i in range(n)]
    rows += [(n, rows[0][1]), rows[1], (n + 1, None), (n + 2, [0.0] * 63), (n + 3, [None] + [0.0] * 63),
             (n + 4, [math.nan] + [0.0] * 63), (n + 5, [-math.inf] + [0.0] * 63), (n + 6, [])]
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, _v string")
    assert sorted(map(tuple, centroids.centroid_clusters(df).collect())) == plain_clusters(rows, 16, 3)


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert centroids.centroid_clusters(empty).count() == 0
