"""Clusters equal those found by measuring every distance."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from corpuskit.llm.centroid_clusters import PivotPairs, cluster_vectors, nearest, squared, vector_clusters

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def slow_clusters(rows: list[tuple], clusters: int, rounds: int, dimensions: int) -> tuple[list[tuple], list[list[int]]]:
    good = [(i, v) for i, v, *_ in rows if v and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    cells = [[int(np.floor(1024 * float(np.float32(x)))) for x in v] for _, v in good]
    first = sorted(range(len(good)), key=lambda k: (good[k][0] is None, sha256(f"3:{good[k][0]}".encode()).hexdigest(), good[k][1]))
    centres = [cells[k] for k in first[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda: [min((apart(c, m), k) for k, m in enumerate(centres)) for c in cells]
    for _ in range(rounds):
        found = place()
        for k in range(len(centres)):
            if own := [c for c, (_, j) in zip(cells, found) if j == k]:
                centres[k] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, k, d) for (i, _), (d, k) in zip(good, place())], centres


def made_up_vectors(dimensions: int) -> list[tuple]:
    """Clumps, many copies of one vector, ties, and rows that can't be used."""
    r = np.random.default_rng(6)
    clumps = r.normal(size=(5, dimensions))
    rows = [(k, (clumps[k % 5] + 0.3 * r.normal(size=dimensions)).tolist(), "x") for k in range(300)]
    rows += [(k, clumps[0].tolist(), None) for k in range(300, 500)] + rows[:5]
    bad = [None, [], [0.5], [None] * dimensions, [float("nan")] * dimensions, [float("inf")] + [0.0] * (dimensions - 1)]
    return rows + [(600 + k, v, "") for k, v in enumerate(bad)] + [(None, clumps[1].tolist(), "")]


@pytest.mark.parametrize("dimensions", [1, 4])
def test_clusters_equal_brute_force(spark, dimensions):
    rows = made_up_vectors(dimensions)
    found, centres = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), 6, 5, dimensions)
    expected, means = slow_clusters(rows, 6, 5, dimensions)
    assert centres.tolist() == means
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_bounds_never_exceed_distances_and_spare_most():
    r = np.random.default_rng(1)
    clumps = r.integers(-2000, 2000, (8, 64))
    cells = clumps[r.integers(0, 8, 4000)] + r.integers(-100, 100, (4000, 64))
    pairs = PivotPairs(clumps)
    reach = pairs.reach(cells)
    below = np.stack([pairs.below(reach, c) for c in clumps], axis=1)
    exact = np.stack([squared(cells, c) for c in clumps], axis=1)
    assert (below <= exact).all()
    assert (below <= exact.min(axis=1, keepdims=True)).mean() < 0.5
    cluster, distance = nearest(cells, reach, clumps, pairs)
    assert np.array_equal(cluster, exact.argmin(axis=1)) and np.array_equal(distance, exact.min(axis=1))


def test_few_huge_or_no_vectors(spark):
    rows = [(1, [0.0, 1.0], ""), (2, [0.0, 2.0], ""), (3, [1e30, 0.0], "")]
    found, centres = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=2)
    assert len(centres) == 2 and {r.vec_id: r.distance for r in found.collect()} == {1: 0, 2: 0}
    found, centres = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and len(centres) == 0


def test_sums_and_digests(spark, scratch):
    rows = made_up_vectors(64)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    expected, means = slow_clusters(rows, 8, 10, 64)
    digest = [sha256(",".join(map(str, m)).encode()).hexdigest() for m in means]
    inertia = lambda k: sum(d for _, j, d in expected if k in (None, j))
    got = sorted(map(tuple, vector_clusters(spark, scratch).collect()), key=str)
    assert got == sorted([(i, k, d, inertia(k), inertia(None), digest[k]) for i, k, d in expected], key=str)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert vector_clusters(spark, f"{scratch}/none").count() == 0
