"""Grouping large inputs so that no task has to sort or hold more than a bounded share."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stored input per task; grouping text columns takes about 13 times as much memory.
TASK_BYTES = 16 << 20

#: Up to this many such shares, Spark's own grouping of a scan needs little memory.
FEW_TASKS = 16


def input_tasks(rows: DataFrame) -> int:
    """Number of tasks that give each at most ``TASK_BYTES`` of the stored files under ``rows``."""
    spark = rows.sparkSession
    settings, size = spark._jsc.hadoopConfiguration(), 0
    for name in rows.inputFiles():
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
        size += path.getFileSystem(settings).getFileStatus(path).getLen()
    return math.ceil(size / TASK_BYTES)


def merge_groups(rows: DataFrame, keys: Sequence[str], unique: Sequence[str], **values: tuple[Callable, Column]) -> DataFrame:
    """One row per ``keys``, with each value merged by its function, ``F.max`` or ``F.sum``.

    A scan task holds as many rows as its file has in one piece, and sorts them all to
    group text. Large inputs are therefore first dealt in small shares, by key and by the
    columns ``unique`` that tell rows apart, so that a key held by many rows is merged in
    many tasks before its results meet.
    """
    def merged(part: DataFrame, *by: str) -> DataFrame:
        return part.groupBy(*by).agg(*[f(name).alias(name) for name, (f, _) in values.items()]) if values else part.select(*by).distinct()

    shares = rows.select(*keys, *[c.alias(name) for name, (_, c) in values.items()])
    tasks = input_tasks(rows)
    if tasks <= FEW_TASKS:
        return merged(shares, *keys)
    share = F.pmod(F.xxhash64(*unique), F.lit(tasks)).alias("_share")
    shares = rows.select(*keys, share, *[c.alias(name) for name, (_, c) in values.items()])
    return merged(merged(shares.repartition(tasks, *keys, "_share"), *keys, "_share").repartition(tasks, *keys), *keys)
