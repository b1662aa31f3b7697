"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.llm.storage import SharedTables


def connected_components(links: DataFrame, tables: SharedTables) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``; order, repeats and self-links do
    not matter. Each pass hangs every node under its smallest neighbour, follows
    one more step, and merges the nodes so joined, so that the links left over
    shrink quickly; a star or a clique is done in one or two passes.
    """
    edges = tables.save(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        near = tables.save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("up")))
        step = tables.save(near.join(near.select(F.col("node").alias("up"), F.col("up").alias("top")), "up").select("node", "top"))
        old = labels
        if old is None:
            labels = tables.save(step.select("node", F.col("top").alias("component")))
        else:
            moved = old.join(step.select(F.col("node").alias("component"), "top"), "component", "left")
            labels = tables.save(moved.select("node", F.coalesce("top", "component").alias("component")))
            tables.free(old)
        left = edges.join(step.select(F.col("node").alias("a"), F.col("top").alias("x")), "a").join(step.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
        rest = tables.save(left.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        tables.free(edges, near, step)
        edges = rest
        if edges.isEmpty():
            tables.free(edges)
            return labels
