"""Literal substring matching of a column against a list of needles.

Matching is exact on code points: case-sensitive, ``.``, ``_`` and ``%``
literal, white space significant and no Unicode normalization.  Spark's
``contains`` on UTF-8 strings has exactly these semantics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Up to this many needles are broadcast and tested against every row; beyond
# it rows and needles are joined on shared character n-grams instead.
MAX_BROADCAST_NEEDLES = 64

# Length of the n-grams used to pair rows with candidate needles.
GRAM = 3


def contains_any(rows: DataFrame, needles: DataFrame, column: str,
                 needle: str = "needle", needle_id: str = "watch_id",
                 max_broadcast: int = MAX_BROADCAST_NEEDLES) -> DataFrame:
    """One row per (needle, row) where ``rows[column]`` contains the needle.

    Output: the needle id followed by the columns of ``rows``; a null value
    never matches.  A needle list within ``max_broadcast`` entries is
    broadcast and each task tests its rows against every needle in the JVM.
    A longer list is matched by :func:`contains_by_grams`, which never pairs
    every row with every needle.
    """
    nd = needles.select(needle_id, needle)
    n = nd.limit(max_broadcast + 1).count()
    if n > max_broadcast:
        return contains_by_grams(rows, nd, column, needle, needle_id)
    nd = F.broadcast(nd)
    cond = rows[column].contains(nd[needle])
    return rows.join(nd, cond, "inner").select(nd[needle_id], *[rows[c] for c in rows.columns])


def _grams(value: Column, size: int | Column) -> Column:
    """Distinct substrings of ``size`` code points of ``value`` (empty if shorter)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(value) - F.lit(size - 1), F.lit(1)))
    grams = F.transform(starts, lambda i: F.substring(value, i, size))
    return F.array_distinct(F.filter(grams, lambda g: F.length(g) == F.lit(size)))


def _sized_grams(value: Column, size: int) -> Column:
    """The distinct n-grams of ``value`` as structs (size, gram)."""

    def tag(g: Column) -> Column:
        return F.struct(F.lit(size).alias("size"), g.alias("gram"))

    return F.transform(_grams(value, size), tag)


def contains_by_grams(rows: DataFrame, needles: DataFrame, column: str,
                      needle: str = "needle", needle_id: str = "watch_id", gram: int = GRAM) -> DataFrame:
    """Substring matching for needle lists too long to broadcast.

    A row can only contain a needle if it contains all of the needle's n-grams of
    ``min(len(needle), gram)`` characters.  Each row is expanded into its
    distinct n-grams of lengths 1 to ``gram`` and equi-joined with the needles on
    the n-gram that the fewest needles share, so needles with a common beginning
    such as ``www`` are told apart.  Every candidate pair is then checked with
    ``contains``.  The join is a shuffle on the n-gram, which Spark's adaptive
    skew handling splits when one n-gram is very common.  Empty needles match
    every non-null row.
    """
    cols = rows.columns
    value = F.col(column)
    tagged = needles.select(
        F.col(needle_id).alias("_nid"),
        F.col(needle).alias("_needle"),
        F.least(F.length(needle), F.lit(gram)).alias("_size"),
    )
    texts = tagged.where("_size > 0").select("_needle", "_size").distinct()
    grams = texts.select("_needle", "_size", F.explode(_grams(F.col("_needle"), F.col("_size"))).alias("_gram"))
    shared = grams.groupBy("_size", "_gram").agg(F.count("*").alias("_n"))
    rarest = grams.join(shared, ["_size", "_gram"]).groupBy("_needle").agg(F.min(F.struct("_n", "_gram")).alias("_rarest"))
    keyed = tagged.where(F.col("_size").isNotNull()).join(rarest, "_needle", "left").select(
        "_nid", "_needle", "_size", F.coalesce("_rarest._gram", F.lit("")).alias("_gram")
    )
    sized = [_sized_grams(value, g) for g in range(1, gram + 1)]
    if not tagged.where(F.col("_size") == 0).isEmpty():
        sized.append(F.array(F.struct(F.lit(0).alias("size"), F.lit("").alias("gram"))))
    exploded = rows.where(value.isNotNull()).select(
        *cols,
        F.explode(F.concat(*sized)).alias("_g"),
    ).select(*cols, F.col("_g.size").alias("_size"), F.col("_g.gram").alias("_gram"))
    matched = exploded.join(keyed, ["_size", "_gram"], "inner").where(value.contains(F.col("_needle")))
    return matched.select(F.col("_nid").alias(needle_id), *cols)


def filter_contains(rows: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` contains ``needle``; the predicate reaches the Parquet scan."""
    return rows.where(F.col(column).contains(needle))
