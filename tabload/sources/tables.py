"""Parquet input tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def input_pattern(root: str, name: str) -> str:
    """The path of a table for a file stream, which takes a single file only by a pattern."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(input_path(root, name))


def spread(df: DataFrame, by: tuple[str, ...], min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks when the scan yields fewer.

    Parquet cannot split a row group, so a small input written as one row
    group is read by a single task.  Line parsing is CPU-bound, so such an
    input is hash partitioned on ``by`` (columns unique per row) before
    parsing; unlike a round-robin split this needs no sort to stay
    deterministic when a task is retried.  Large inputs already
    have at least as many splits as the cluster has cores, and pass through
    untouched.  Filters and column pruning still reach the scan below.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, *by)


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The log lines (load_no, file_path, line_no, line), spread for parallel parsing."""
    return spread(read_input(spark, root, "log_lines"), by=("file_path", "line_no"))


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw log file rows (file_path, arrived_at, compression, content), spread by file."""
    return spread(read_input(spark, root, "log_files"), by=("file_path",))
