"""Streaming loads over the input folder, run until all available input is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabload.operators import keyed
from tabload.plans.catalog import run_folder
from tabload.queries.common import keyed_table
from tabload.sources.tables import input_pattern
from tabload.streaming import ingest, totals

#: Micro-batches whose updates share one rewrite of the table.
MERGE_EVERY = 20


def _flat(spark: SparkSession, name: str) -> DataFrame:
    spark.catalog.refreshTable(name)
    stored = spark.table(name)
    return keyed.flatten_table(stored, keyed.families_of(stored))


def stream_ingest_traffic_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log lines into the keyed table, quarantining malformed lines."""
    name, folder = keyed_table(spark, root, "stream_lines")
    source = ingest.line_stream(spark, input_pattern(root, "log_lines"), glob="*")
    query = ingest.start_line_ingest(
        spark, source, name, f"{folder}/checkpoint", f"{folder}/quarantine", available_now=True, merge_every=MERGE_EVERY
    )
    query.awaitTermination()
    ingest.merge_updates(spark, name)
    return _flat(spark, name)


def stream_ingest_traffic_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed log files into the keyed table, each file applied exactly once."""
    name, folder = keyed_table(spark, root, "stream_files")
    source = ingest.file_row_stream(spark, input_pattern(root, "log_files"), glob="*")
    query = ingest.start_file_ingest(
        spark, source, name, f"{folder}/checkpoint", f"{folder}/quarantine", available_now=True, merge_every=MERGE_EVERY
    )
    query.awaitTermination()
    ingest.merge_updates(spark, name)
    return _flat(spark, name)


def stream_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's daily totals as they stood after every load that added to them."""
    folder = run_folder(spark, "stream_totals")
    source = ingest.line_stream(spark, input_pattern(root, "log_lines"), glob="*")
    totals.start_daily_totals(source, folder, f"{folder}/checkpoint", available_now=True).awaitTermination()
    return totals.published_totals(spark, folder)
