"""Exact search for the vectors with the largest inner products.

Candidates are sorted by length, longest first, and cut into blocks. A query's product
with a vector is at most the product of their lengths, so blocks of short vectors need
not see queries that already have better results. Within a block, a few coordinates
along the strongest singular vectors give most of each product, and by Cauchy-Schwarz
the rest is at most the product of the remaining lengths. Only pairs that may still
count are multiplied in full, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabload.llm.storage import SharedTables
from tabload.llm.whole_vectors import exact_products, matrix_of, principal_axes, square_sums, whole_vectors, with_vectors

#: Candidates, and queries, that one task compares at a time.
BLOCK = 50_000

#: Queries whose products with a run of candidates are held in memory at once.
QUERIES = 1000

#: Longest such run. Runs start short, so that good results rule out most of the later ones.
RUN = 2048

#: Share of both lengths that rounding may take from a bound.
ROUNDING = 1e-9


def _none() -> dict[str, Column]:
    """The floor of a query without results: a score, and an id that loses every tie with it."""
    return {"floor": F.lit(-(1 << 63)), "tie": F.lit((1 << 63) - 1)}



class _Side:
    """Vectors of one side of a comparison, longest first."""

    def __init__(self, rows: pa.Table):
        norm = rows["norm"].to_numpy()
        order = np.argsort(-norm, kind="stable")
        self.norm = norm[order]
        self.id = rows["id"].to_numpy()[order]
        self.whole = matrix_of(rows["vector"])[order]
        self.lead = matrix_of(rows["lead"])[order]
        self.rest = rows["rest"].to_numpy()[order]
        if "floor" in rows.column_names:
            self.floor, self.tie = (rows[c].to_numpy()[order] for c in ("floor", "tie"))


def _best(query: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, ties to the smaller id, in order of queries."""
    order = np.lexsort((vec, -score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], score[order][kept], vec[order][kept]


def best_in_block(queries: _Side, block: _Side, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and product of the ``k`` best of the block for each query, of those that beat its floor."""
    found = []
    for at in range(0, len(queries.id), QUERIES):
        part = slice(at, at + QUERIES)
        floor, tie, norm, ids = queries.floor[part].copy(), queries.tie[part].copy(), queries.norm[part], queries.id[part]
        best = (np.zeros(0, np.int64),) * 3
        start, length = 0, max(64, k)
        while start < len(block.id):
            run = slice(start, start + length)
            start, length = run.stop, min(2 * length, RUN)
            rows = np.flatnonzero(norm * block.norm[run][0] * (1 + ROUNDING) >= floor)
            if not len(rows):
                break
            bound = queries.lead[part][rows] @ block.lead[run].T + np.outer(queries.rest[part][rows], block.rest[run])
            open_pairs = bound + ROUNDING * np.outer(norm[rows], block.norm[run]) >= floor[rows, None]
            rows, columns = rows[open_pairs.any(axis=1)], np.flatnonzero(open_pairs.any(axis=0))
            vec = block.id[run][columns]
            scores = exact_products(queries.whole[part][rows], block.whole[run][columns])
            better = (scores > floor[rows, None]) | (scores == floor[rows, None]) & (vec < tie[rows, None])
            i, j = np.nonzero(better & (vec != ids[rows, None]))
            best = _best(*(np.concatenate(x) for x in zip(best, (rows[i], scores[i, j], vec[j]), strict=True)), k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
            last = np.searchsorted(best[0], full, side="right") - 1
            floor[full], tie[full] = best[1][last], best[2][last]
        found.append((ids[best[0]], best[2], best[1]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024, dimensions: int = 64, leading: int = 16,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query, the ``k`` vectors with the largest inner products, or all if there are fewer.

    Both tables have the same columns; components are multiplied by ``scale`` and
    rounded down. Vectors with the query's own id are passed over. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the product of the integer
    vectors; of equal scores the smaller ``vec_id`` ranks first. ``leading`` coordinates
    are kept for the bounds; their number changes speed, not results.

    Vectors that are null, of another length than ``dimensions``, hold a null or
    non-finite component, or lack an id take no part. Of queries that share an id,
    the one with the smallest vector is asked; vectors that share an id are ranked
    separately. Other columns are ignored; an empty table gives an empty result.
    """
    tables = SharedTables(vectors.sparkSession)
    whole = tables.save(whole_vectors(vectors.where(F.col(id_column).isNotNull()), scale, dimensions, id_column, vector_column))
    asked = whole_vectors(queries.where(F.col(id_column).isNotNull()), scale, dimensions, id_column, vector_column)
    axes = principal_axes(whole, dimensions, centred=False)[:, :leading]

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch["vector"]).reshape(-1, dimensions)
            lead, squares = x @ axes, square_sums(x)
            rest = np.sqrt(np.maximum(squares - (lead**2).sum(axis=1), 0))
            batch = pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(np.sqrt(squares)), pa.array(rest)], names=["id", "vector", "norm", "rest"])
            yield with_vectors(batch, lead, "lead")

    rotated = "id long, vector array<int>, norm double, rest double, lead array<double>"
    n_blocks = -(-whole.count() // BLOCK) or 1
    # Blocks are numbered from the longest vectors to the shortest.
    blocks = whole.mapInArrow(rotate, rotated).repartitionByRange(n_blocks, F.col("norm").desc(), "id")
    blocks = tables.save(blocks.withColumn("block", F.spark_partition_id()))
    longest = {r["block"]: r["norm"] for r in blocks.groupBy("block").agg(F.max("norm").alias("norm")).collect()}
    if not longest:
        return whole.selectExpr("id AS query_id", "1 AS rank", "id AS vec_id", "id AS score")
    first, reach = min(longest), np.array([longest.get(b, 0.0) for b in range(max(longest) + 1)])
    reach = np.maximum.accumulate(reach[::-1])[::-1]
    asked = tables.save(asked.groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(rotate, rotated))
    n_parts = -(-asked.count() // BLOCK) or 1
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = best_in_block(_Side(left), _Side(right), k) if len(left) and len(right) else ([],) * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["query_id", "vec_id", "score"])

    def search(asked: DataFrame, blocks: DataFrame) -> DataFrame:
        """What each query finds in each of its blocks."""
        every = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
        pairs = asked.groupBy("part", "block").cogroup(every.groupBy("part", "block"))
        return pairs.applyInArrow(compare, "query_id long, vec_id long, score long")

    # The block of the longest vectors sets a floor for the others.
    ahead = tables.save(search(asked.withColumns(_none() | {"block": F.lit(first)}), blocks.where(F.col("block") == first)))
    last = F.min(F.struct("score", (-F.col("vec_id")).alias("back")))
    floors = ahead.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, last).alias("last"))
    asked = asked.join(floors, "id", "left").withColumns({"floor": F.coalesce("last.score", _none()["floor"]), "tie": F.coalesce(-F.col("last.back"), _none()["tie"])})

    @F.pandas_udf("int")
    def last_block(norm, floor):
        """The last block with a vector long enough for the query."""
        return norm.combine(floor, lambda n, f: int(np.searchsorted(-reach * n * (1 + ROUNDING), -float(f), side="right")) - 1)

    further = asked.withColumn("to", last_block("norm", "floor")).where(F.col("to") > first)
    further = further.withColumn("block", F.explode(F.sequence(F.lit(first + 1), F.col("to")))).drop("to", "last")
    found = ahead.unionByName(search(further, blocks.where(F.col("block") != first)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
