"""Near-duplicate embeddings: sign hashing proposes pairs, exact cosines decide.

Vectors are hashed by the signs of their products with random hyperplanes. Two
vectors at a small angle agree on all signs of one table with a known chance, so
the number of tables follows from the recall that is asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.llm.components import connected_components
from tabload.llm.storage import SharedTables


def table_shape(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Signs per table and number of tables.

    One more sign for every doubling of the rows keeps the unrelated vectors that
    meet in proportion to the rows. Pairs at exactly ``cosine`` are then found
    with probability ``recall``, closer ones with a higher one.
    """
    signs = min(max(6, math.ceil(math.log2(max(rows, 2))) - 1), 56)
    alike = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(1 - recall) / math.log(1 - alike))


def _codes(vectors: DataFrame, signs: int, tables: int, seed: int) -> DataFrame:
    """One row per vector and table, with the table's number hidden in the top of the code."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(signs, dtype=np.int64)
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                if length not in planes:
                    planes[length] = np.random.default_rng([seed, int(length)]).standard_normal((int(length), tables * signs))
                matrix = part["vector"].flatten().to_numpy().reshape(len(part), length).astype(np.float64)
                bits = (matrix @ planes[length] > 0).reshape(len(part), tables, signs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part["id"].to_numpy(), tables)), pa.array(np.tile(np.arange(tables, dtype=np.int32), len(part))), pa.array((bits @ weights).ravel())],
                    names=["id", "table", "code"],
                )

    return vectors.select("id", "vector").mapInArrow(code, "id long, table int, code long")


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.995, seed: int = 7, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Group vectors linked by a cosine of at least ``cosine``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    with it directly), ``component_id`` (smallest id reachable over links) and
    ``kept`` (whether that is its own id). No link below the threshold is made.
    Equal vectors are compared once.

    Vectors that are null, empty or zero, hold a null or non-finite component,
    or lack an id link with nothing, nor do vectors of different lengths. Rows
    that share an id count as different vectors. Other columns are ignored.
    """
    spark = vectors.sparkSession
    tables = SharedTables(spark)
    raw = F.col(vector_column)
    sound = raw.isNotNull() & F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)) & F.exists(raw, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(sound & F.col(id_column).isNotNull(), raw).alias("vector"))
    classes = tables.save(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    signs, n_tables = table_shape(classes.count(), cosine, recall)
    codes = tables.save(_codes(classes, signs, n_tables, seed))
    a, b = codes.alias("a"), codes.alias("b")
    met = a.join(b, F.expr("a.table = b.table AND a.code = b.code AND a.id < b.id")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    pairs = tables.save(met.distinct())

    def dot(x: str, y: str) -> F.Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)

    norms = classes.select("id", "copies", "vector", F.sqrt(dot("vector", "vector")).alias("norm"))
    side = {x: norms.select(F.col("id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("copies", "vector", "norm"))) for x in "ab"}
    near = pairs.join(side["a"], "a").join(side["b"], "b").where(dot("vector_a", "vector_b") >= cosine * F.col("norm_a") * F.col("norm_b"))
    links = tables.save(near.select("a", "b", "copies_a", "copies_b"))
    tables.free(codes, pairs)

    both = links.select(F.col("a").alias("id"), F.col("copies_b").alias("n")).union(links.select("b", "copies_a"))
    direct = both.groupBy("id").agg(F.sum("n").alias("others"))
    joined = connected_components(links, tables).withColumnRenamed("node", "id")
    found = classes.join(direct, "id", "left").join(joined, "id", "left")
    found = tables.save(found.select(F.col("vector").alias("same"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")))
    out = rows.join(found, F.expr("vector = same"), "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
