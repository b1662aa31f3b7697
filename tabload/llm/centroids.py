"""Clusters of vectors around centroids, with exact distances and few of them computed.

Vectors are rotated onto their principal axes. A few leading coordinates and the length
of the rest bound the distance to each centroid from below, so that only the centroids
that may be nearest are compared in full, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.llm.storage import SharedTables
from tabload.llm.whole_vectors import matrix_of, moved_centres, principal_axes, square_sums, whole_vectors, with_vectors

#: Rows compared at once with all centroids.
ROWS = 1000

#: Share of both squared lengths that rounding may take from or add to a bound.
ROUNDING = 1e-9


class Centroids:
    """Centroids ready to be searched for the nearest one, by their number."""

    def __init__(self, whole: np.ndarray, axes: np.ndarray):
        self.whole = whole
        self.lead = whole @ axes
        self.squares = square_sums(whole)
        self.rest = np.sqrt(np.maximum(self.squares - (self.lead**2).sum(axis=1), 0))

    def nearest(self, vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the first of equally near ones, and its squared distance."""
        numbers, distances = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        for at in range(0, len(vectors), ROWS):
            part = slice(at, at + ROWS)
            x = vectors[part].astype(np.int64)
            squares = (lead[part] ** 2).sum(axis=1) + rest[part] ** 2
            bound = squares[:, None] + self.squares - 2 * (lead[part] @ self.lead.T + np.outer(rest[part], self.rest))
            bound -= ROUNDING * (squares[:, None] + self.squares)
            guess = square_sums(x - self.whole[bound.argmin(axis=1)])
            row, number = np.nonzero(bound <= guess[:, None])
            found = np.full(bound.shape, np.iinfo(np.int64).max)
            found[row, number] = square_sums(x[row] - self.whole[number])
            numbers[part] = found.argmin(axis=1)
            distances[part] = found.min(axis=1)
        return numbers, distances


def cluster_vectors(vectors: DataFrame, clusters: int = 40, turns: int = 5, seed: int = 2, scale: int = 256, dimensions: int = 64, leading: int = 16,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign each vector of ``dimensions`` components to the nearest of ``clusters`` centroids.

    Components are multiplied by ``scale`` and rounded down. The centroids start as the
    vectors whose ids come first in the order of SHA-256 over ``seed:id``; each turn
    moves every centroid to the mean of its vectors, rounded down, and leaves those
    without vectors. ``leading`` coordinates are kept for the bounds; their number
    changes speed, not results.

    Returns ``vec_id``; ``cluster``, the centroid's number from 0; ``distance``, squared;
    ``cluster_inertia`` and ``inertia``, its sums over the cluster and over all vectors;
    and ``centroid_sha256``, a fingerprint of the centroid.

    Vectors that are null, of another length, or hold a null or non-finite component
    are left out. Fewer vectors than ``clusters`` give fewer centroids. Rows that share
    an id are separate vectors; those without one come last. Other columns are ignored;
    an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    tables = SharedTables(spark)
    whole = tables.save(whole_vectors(vectors, scale, dimensions, id_column, vector_column))
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters)
    centres = matrix_of(first.select("vector").toArrow()["vector"]).astype(np.int64)
    if not len(centres):
        return whole.selectExpr("id AS vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    axes = principal_axes(whole, dimensions, centred=True)[:, :leading]

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch["vector"]).reshape(-1, dimensions)
            lead = x @ axes
            rest = np.sqrt(np.maximum(square_sums(x) - (lead**2).sum(axis=1), 0))
            yield with_vectors(batch.append_column("rest", pa.array(rest)), lead, "lead")

    rows = tables.save(whole.mapInArrow(rotate, "id long, vector array<int>, rest double, lead array<double>"))
    tables.free(whole)

    def nearest(batch: pa.RecordBatch, centroids: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix_of(batch["vector"]).reshape(-1, dimensions)
        return *centroids.nearest(x, matrix_of(batch["lead"]).reshape(len(x), -1), batch["rest"].to_numpy()), x

    for _ in range(turns):

        def assign(batch: pa.RecordBatch, centroids: Centroids = Centroids(centres, axes)) -> tuple[np.ndarray, np.ndarray]:
            numbers, _, x = nearest(batch, centroids)
            return numbers, x

        centres = moved_centres(rows, centres, assign)
    last = Centroids(centres, axes)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, distances, _ = nearest(batch, last)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(numbers.astype(np.int32)), pa.array(distances)], names=["vec_id", "cluster", "distance"])

    found = tables.save(rows.mapInArrow(label, "vec_id long, cluster int, distance long"))
    tables.free(rows)
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    prints = [(i, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centres[i].tolist())).encode()).hexdigest()) for i, total in sums.items()]
    table = spark.createDataFrame(prints, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
