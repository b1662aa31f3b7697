"""Jobs over the raw log: reading, splitting, checking and profiling lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabload.functions.fields import CELL_QUALIFIERS
from tabload.operators import contains, keyed, loads, records, usage
from tabload.sources.files import file_lines
from tabload.sources.tables import read_input, read_log_files, read_log_lines


def scan_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw log files (one row per file, gzip or plain) to one row per text line."""
    return file_lines(read_log_files(spark, root))


def split_tab_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every log line as one row per tab-separated field, trailing empty fields dropped."""
    return records.split_fields(read_log_lines(spark, root))


def extract_field_at(spark: SparkSession, root: str, index: int = 1) -> DataFrame:
    """The field at ``index`` of every log line; a line lacking it fails the query."""
    return records.extract_field(read_log_lines(spark, root), index)


def report_short_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines with fewer than seven fields: the lines that make a load fail."""
    return records.short_lines(read_log_lines(spark, root))


def daily_user_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Upload and download totals of each subscriber per day, repeated deliveries counted once."""
    return usage.daily_usage(read_log_lines(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each subscriber, separated by pauses of more than half an hour."""
    return usage.user_sessions(read_log_lines(spark, root))


def top_hosts_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """The ten hosts that reach the most subscribers of each service provider."""
    return usage.top_hosts(read_log_lines(spark, root))


def hot_row_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per load and field, the values that at least 1% of the records share and that would make a poor row key."""
    return loads.hot_keys(read_log_lines(spark, root))


def parse_traffic_records(spark: SparkSession, root: str) -> DataFrame:
    """Every line with seven or more fields as a named traffic record, overwritten ones included."""
    return records.traffic_records(read_log_lines(spark, root))


def validate_traffic_log(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: line count and counts of the defects that would fail its load."""
    return records.validate_files(read_log_lines(spark, root))


def key_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Row keys claimed by several records: how many compete and which one a load keeps."""
    return loads.key_collisions(read_log_lines(spark, root))


def latest_record_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The last written record of each subscriber, keyed by user id instead of time."""
    return loads.latest_per_user(read_log_lines(spark, root))


def approx_distinct_row_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per load: valid record count and estimated distinct row keys, for sizing regions."""
    return loads.approx_keys_per_load(read_log_lines(spark, root))


def filter_records_contains(spark: SparkSession, root: str) -> DataFrame:
    """Records whose host name contains a watched substring, per watchlist entry."""
    recs = records.traffic_records(read_log_lines(spark, root), keep=("file_path", "line_no"))
    rows = recs.select("file_path", "line_no", "hostName")
    return contains.contains_any(rows, read_input(spark, root, "host_watchlist"), "hostName")


def assign_row_key(spark: SparkSession, root: str) -> DataFrame:
    """Every loadable record with its row key (field 0, unchanged)."""
    recs = records.loadable_records(read_log_lines(spark, root))
    return keyed.assign_row_key(recs).select("load_no", "file_path", "line_no", keyed.KEY)


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per row key, the six cells of the last loadable record over all loads."""
    recs = records.loadable_records(read_log_lines(spark, root))
    last = keyed.last_written(recs, "time", loads.WRITE_ORDER, CELL_QUALIFIERS)
    return last.select(F.col("time").alias(keyed.KEY), *CELL_QUALIFIERS)
