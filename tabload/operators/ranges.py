"""Row-key range operators: scans over key ranges and region split points.

Keys are opaque strings compared by unsigned UTF-8 bytes, Spark's default
string ordering; nothing is parsed as a time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabload.operators.bounded import collect_if_small
from tabload.operators.keyed import KEY
from tabload.operators.materialize import materialize

# Up to this many ranges are applied as literal predicates, which reach the
# Parquet reader and skip row groups of a key-ordered table; beyond it rows and
# ranges meet in an equi-join on key buckets.
MAX_LITERAL_RANGES = 64

# Buckets of the table's key space used by that join.
KEY_BUCKETS = 1024


def _range_condition(key: Column, start: Column, stop: Column) -> Column:
    """``start <= key < stop``; equal bounds select that single key; null bounds are open."""
    lower = start.isNull() | (key >= start)
    upper = stop.isNull() | (key < stop)
    single = start.isNotNull() & stop.isNotNull() & (start == stop)
    return F.when(single, key == start).otherwise(lower & upper)


def _literal_condition(key: Column, start, stop) -> Column | None:
    if start is not None and stop is not None:
        if start == stop:
            return key == F.lit(start)
        if stop < start:
            return None
    cond = F.lit(True)
    if start is not None:
        cond = cond & (key >= F.lit(start))
    if stop is not None:
        cond = cond & (key < F.lit(stop))
    return cond


def scan_key_ranges(table: DataFrame, ranges: DataFrame, max_literal: int = MAX_LITERAL_RANGES) -> DataFrame:
    """Rows of ``table`` in each range of ``ranges`` (range_id, start_key, stop_key).

    Output: ``range_id`` then the table's columns, one row per (range, row),
    sorted by range and row key.  Few ranges become literal predicates that
    Spark pushes into the scan; more are matched by :func:`_bucketed_range_join`.
    """
    key = F.col(KEY)
    rows = collect_if_small(ranges.select("range_id", "start_key", "stop_key"), max_literal)
    if rows is not None:
        conds = [(r["range_id"], _literal_condition(key, r["start_key"], r["stop_key"])) for r in rows]
        conds = [(rid, c) for rid, c in conds if c is not None]
        if not conds:
            return table.limit(0).select(F.lit(None).cast("bigint").alias("range_id"), *table.columns)
        anywhere = conds[0][1]
        for _, c in conds[1:]:
            anywhere = anywhere | c
        ids = F.array(*[F.when(c, F.lit(rid).cast("bigint")) for rid, c in conds])
        tagged = table.where(anywhere).select(
            F.explode(F.filter(ids, lambda x: x.isNotNull())).alias("range_id"), *table.columns
        )
        return tagged.orderBy("range_id", KEY)
    return _bucketed_range_join(table, ranges).orderBy("range_id", KEY)


def bucket_of(key: Column, bounds: list[str]) -> Column:
    """The number of ``bounds`` (sorted, distinct) that are <= ``key``.

    Built as a balanced tree of comparisons, so a row needs about
    log2(len(bounds)) comparisons.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key < F.lit(bounds[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(bounds))


def _bucketed_range_join(table: DataFrame, ranges: DataFrame, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Range membership as an equi-join on key buckets.

    The table's keys are cut into ``buckets`` parts of equal size by exact
    split points; each row is tagged with its bucket, each range is expanded
    to the buckets it overlaps, and the exact condition is checked after the
    equi-join.  Work grows with rows plus range-bucket pairs, never with rows
    times ranges.
    """
    bounds = [r["split_key"] for r in split_points(table.select(KEY), buckets).collect()]
    last = len(bounds)
    start, stop = F.col("start_key"), F.col("stop_key")
    lo = F.when(start.isNull(), F.lit(0)).otherwise(bucket_of(start, bounds))
    hi = F.when(stop.isNull(), F.lit(last)).otherwise(bucket_of(stop, bounds))
    single = start.isNotNull() & stop.isNotNull() & (start == stop)
    hi = F.when(single, lo).otherwise(hi)
    usable = ranges.where(~(start.isNotNull() & stop.isNotNull() & (stop < start)))
    spans = usable.select(
        F.col("range_id").cast("bigint").alias("range_id"),
        F.col("start_key").alias("_start"),
        F.col("stop_key").alias("_stop"),
        F.explode(F.sequence(lo, hi)).alias("_bucket"),
    )
    rows = table.withColumn("_bucket", bucket_of(F.col(KEY), bounds))
    joined = rows.join(spans, "_bucket").where(_range_condition(F.col(KEY), F.col("_start"), F.col("_stop")))
    return joined.select("range_id", *table.columns)


def ranked_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    """Keys with ``rank``, their 0-based position in byte order, and the key count.

    ``keys`` must hold distinct row keys.

    A distributed index: keys are range partitioned and sorted, each row gets
    its position inside its partition from ``monotonically_increasing_id``,
    and a per-partition count (one row per partition) gives the offsets.  The
    sorted keys are materialized first so both passes see identical
    partitions even if tasks are retried.
    """
    sorted_keys = keys.select(KEY).repartitionByRange(F.col(KEY)).sortWithinPartitions(KEY)
    sorted_keys = sorted_keys.select(
        KEY,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    )
    sorted_keys = materialize(sorted_keys)
    first = sorted_keys.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    # One row per partition, so a window over all of them stays small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(first.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    total = offsets.agg(F.sum("_n")).first()[0] or 0
    return sorted_keys.join(offsets, "_part").select(
        KEY, (F.col("_offset") + F.col("_id") - F.col("_first")).alias("rank")
    ), total


def split_points(table: DataFrame, regions: int = 16) -> DataFrame:
    """Boundaries cutting the table's keys into ``regions`` equal parts by byte order.

    Region ``i + 1`` starts at the key of rank ``floor(i * N / regions)``, so
    exactly that many keys lie below split key ``i``.  Split keys are keys of
    the table and strictly increase.  Fewer than ``regions`` keys give fewer
    boundaries, never repeated ones.
    """
    ranked, n = ranked_keys(table.select(KEY))
    spark = table.sparkSession
    wanted: dict[int, int] = {}
    for i in range(1, regions):
        r = math.floor(i * n / regions)
        if 0 < r < n and r not in wanted:
            wanted[r] = i
    targets = spark.createDataFrame(
        [(r, i) for r, i in wanted.items()] or [(-1, 0)], "rank long, region_no int"
    )
    return (
        ranked.join(F.broadcast(targets), "rank")
        .select(F.col("region_no").cast("int").alias("region_no"), F.col(KEY).alias("split_key"))
        .orderBy("region_no")
    )
