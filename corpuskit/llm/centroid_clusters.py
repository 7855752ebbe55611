"""Exact k-means over whole-number vectors, with Ptolemaic bounds in place of most distances.

For any points x, c, p and q, Ptolemy's inequality gives
``|x c| * |p q| >= abs(|x p| * |c q| - |x q| * |c p|)``. The distances of every vector to
a few fixed pivots are computed once and stored with it. In each round they bound its
distance to each centroid from below, and only centroids that the bounds can't rule
out are measured, in whole numbers. The result is that of measuring all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.llm.storage import saved
from corpuskit.sources.tables import read_table

CLUSTERS, ROUNDS, DIMENSIONS, STEPS, SEED = 8, 10, 64, 1024, 3
#: Grid coordinates stay below this size, so squared distances fit into 64 bits.
MAX_CELL = 1 << 26
#: Relative error, far above that of the arithmetic, by which bounds are lowered.
SLACK = 1e-9
GRID = "vec_id bigint, cells array<int>, reach array<double>"


def usable(vector: Column, dimensions: int, steps: int) -> Column:
    """Whether a vector has the right length and only numbers that fit the grid."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < MAX_CELL / steps, F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


def to_grid(flat: pa.Array, dimensions: int, steps: int) -> np.ndarray:
    cells = np.floor(steps * flat.cast(pa.float64()).to_numpy(zero_copy_only=False))
    return cells.astype(np.int64).reshape(-1, dimensions)


def squared(cells: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = cells - centre
    return np.einsum("ij,ij->i", apart, apart)


class PivotPairs:
    """Lower bounds on distances by way of fixed pairs of pivots."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        first, second = pivots[0 : len(pivots) - 1 : 2], pivots[1::2]
        self.width = np.sqrt(squared(first, second))

    def reach(self, cells: np.ndarray) -> np.ndarray:
        """Distance of each vector to each pivot."""
        return np.sqrt(np.stack([squared(cells, p) for p in self.pivots], axis=1))

    def below(self, reach: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """A number not above the squared distance of each vector to ``centre``."""
        own, best = self.reach(centre[None])[0], np.zeros(len(reach))
        for k, width in enumerate(self.width):
            if width:
                left, right = reach[:, 2 * k] * own[2 * k + 1], reach[:, 2 * k + 1] * own[2 * k]
                np.maximum(best, (np.abs(left - right) - SLACK * (left + right)) / width, out=best)
        return best * best * (1 - SLACK)


def nearest(cells: np.ndarray, reach: np.ndarray, centres: np.ndarray, pairs: PivotPairs) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    below = np.stack([pairs.below(reach, c) for c in centres], axis=1)
    cluster = below.argmin(axis=1)
    distance, start = squared(cells, centres[cluster]), cluster.copy()
    for k, centre in enumerate(centres):
        left = np.flatnonzero((below[:, k] <= distance) & (start != k))
        apart = squared(cells[left], centre)
        closer = (apart < distance[left]) | ((apart == distance[left]) & (k < cluster[left]))
        cluster[left[closer]], distance[left[closer]] = k, apart[closer]
    return cluster, distance


def first_centres(vectors: DataFrame, clusters: int, dimensions: int, steps: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash lowest, in that order; those without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    chosen = vectors.orderBy(order, "embedding").limit(clusters).select("embedding").toArrow()["embedding"].combine_chunks()
    return to_grid(chosen.flatten(), dimensions, steps)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    steps: int = STEPS,
    seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) for each usable row of ``vectors`` (vec_id, embedding),
    and the final centroids.

    Each component x becomes ``floor(steps * x)``. Vectors of another length, or with a
    null, non-finite or huge component, are left out. A centroid moves to the floored
    mean of its vectors, or stays if it has none. ``distance`` is squared. Equal vectors
    may start several clusters; the first then gets them all. With fewer vectors than
    clusters each starts one, and an empty table gives no rows and no centroids.

    Rounds read the stored vectors and send back one row for each cluster and dimension,
    so neither a large cluster nor a large table gathers anywhere.
    """
    given = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    kept = given.where(usable(F.col("embedding"), dimensions, steps))
    centres = first_centres(kept, clusters, dimensions, steps, seed)
    pairs = PivotPairs(centres)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cells = to_grid(b["embedding"].flatten(), dimensions, steps)
            lists = [as_lists(cells.astype(np.int32)), as_lists(pairs.reach(cells))]
            yield pa.RecordBatch.from_arrays([b["vec_id"], *lists], ["vec_id", "cells", "reach"])

    if not len(centres):
        return given.limit(0).select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centres
    stored = saved(kept.mapInArrow(measure, GRID), "vectors")
    for _ in range(rounds):
        centres = moved(stored, centres, pairs)
    return stored.mapInArrow(assigned(centres, pairs), "vec_id bigint, cluster int, distance bigint"), centres


def as_lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def as_rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(batch.num_rows, -1)


def placed(batches: Iterator[pa.RecordBatch], centres: np.ndarray, pairs: PivotPairs) -> Iterator[tuple]:
    """Each batch with its vectors' grid cells, clusters and squared distances."""
    for b in batches:
        if b.num_rows:
            cells = as_rows(b, "cells").astype(np.int64)
            yield b, cells, *nearest(cells, as_rows(b, "reach"), centres, pairs)


def assigned(centres: np.ndarray, pairs: PivotPairs):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, _, cluster, distance in placed(batches, centres, pairs):
            yield pa.RecordBatch.from_arrays(
                [b["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return assign


def moved(stored: DataFrame, centres: np.ndarray, pairs: PivotPairs) -> np.ndarray:
    """The centroids after one more round."""
    dimensions = centres.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums by cluster and place; place 0 counts the vectors."""
        totals = np.zeros((len(centres), dimensions + 1), np.int64)
        for _, cells, cluster, _ in placed(batches, centres, pairs):
            for k in np.unique(cluster):
                own = cells[cluster == k]
                totals[k] += np.concatenate([[len(own)], own.sum(axis=0)])
        k, place = np.divmod(np.arange(totals.size), dimensions + 1)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(place), pa.array(totals.ravel())], ["cluster", "place", "total"])

    rows = stored.mapInArrow(add_up, "cluster bigint, place bigint, total bigint").groupBy("cluster", "place").agg(F.sum("total").alias("total"))
    totals = np.zeros((len(centres), dimensions + 1), np.int64)
    for k, place, total in rows.collect():
        totals[k, place] = total
    filled = totals[:, :1] > 0
    return np.where(filled, totals[:, 1:] // np.maximum(totals[:, :1], 1), centres)


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of ``embeddings``: one row for each usable vector with vec_id, cluster,
    distance (squared), the distances summed over its cluster and over all vectors, and
    the digest of its centroid."""
    found, centres = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    found = saved(found, "clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    by_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        by_cluster([sums.get(k, 0) for k in range(len(centres))], "bigint").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("bigint").alias("inertia"),
        by_cluster(digests, "string").alias("centroid_sha256"),
    )
