"""What subscribers did: traffic per day, sessions, and the hosts of each provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabload.functions.fields import RECORD_FIELDS
from tabload.operators.grouping import merge_groups
from tabload.operators.loads import WRITE_ORDER
from tabload.operators.records import named_records, record_texts, traffic_records

DAY_MS = 86_400_000
UTC_PLUS_8_MS = 8 * 3_600_000

USER_DAY = ("day", "userID")


def record_day(time: str) -> Column:
    """The day of a record's time: a leading date, or 13 digits as milliseconds, read in UTC+8; else null."""
    date = F.regexp_extract(time, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]", 1).try_cast("date")
    days = F.floor((F.col(time).try_cast("long") + UTC_PLUS_8_MS) / DAY_MS).cast("int")
    return F.when(F.col(time).rlike(r"\A[0-9]{13}\z"), F.date_add(F.lit("1970-01-01").cast("date"), days)).otherwise(date)


def record_time(time: str) -> Column:
    """A record's time in whole seconds: a leading date and time, or 13 digits as milliseconds, read in UTC+8; else null."""
    clock = F.regexp_extract(time, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})", 1).try_cast("timestamp_ntz")
    seconds = F.floor((F.col(time).try_cast("long") + UTC_PLUS_8_MS) / 1000)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.when(F.col(time).rlike(r"\A[0-9]{13}\z"), epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).otherwise(clock)


def _volume(column: str) -> Column:
    return F.when(F.col(column).rlike(r"\A[0-9]{1,20}\z"), F.col(column)).cast("decimal(20,0)")


def user_sessions(lines: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Sessions of each ``userID``: runs of records without a longer pause than ``pause_seconds`` between them.

    Returns ``userID``, ``session_start``, ``session_end``, ``n_records``,
    ``upload_total`` and ``download_total``. Records equal in all seven fields count once;
    those without a readable time are left out. Records of one second are added up
    before sessions are formed, so a busy user costs at most a row per second.
    """
    records = named_records(merge_groups(record_texts(lines), ["record"], WRITE_ORDER))
    records = records.select("userID", record_time("time").alias("at"), _volume("uploadTraffic").alias("up"), _volume("downloadTraffic").alias("down")).where("at IS NOT NULL")
    seconds = records.groupBy("userID", "at").agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)").alias(c) for c in ("up", "down")])
    # Session windows that touch are one, so a pause of just that length parts nothing.
    sessions = seconds.groupBy("userID", F.session_window("at", f"{pause_seconds} seconds")).agg(
        F.sum("n").alias("n_records"),
        F.sum("up").cast("decimal(38,0)").alias("upload_total"),
        F.sum("down").cast("decimal(38,0)").alias("download_total"),
    )
    # A window ends one pause after its last record.
    end = F.col("session_window.end") - F.make_dt_interval(secs=F.lit(pause_seconds))
    return sessions.select("userID", F.col("session_window.start").alias("session_start"), end.alias("session_end"), "n_records", "upload_total", "download_total")


def top_hosts(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per ``spName`` without outer spaces, the ``k`` hosts with the most distinct users: ``host_rank``, ``hostName``, ``n_users``.

    Hosts are compared in lower case; ties go to the smaller name. An empty user id is no user.
    """
    seen = traffic_records(lines).select(F.trim("spName").alias("spName"), F.lower("hostName").alias("hostName"), "userID").distinct()
    hosts = seen.groupBy("spName", "hostName").agg(F.count_if(F.col("userID") != "").alias("n_users"))
    rank = F.row_number().over(Window.partitionBy("spName").orderBy(F.col("n_users").desc(), "hostName"))
    return hosts.withColumn("host_rank", rank).where(F.col("host_rank") <= k).select("spName", "host_rank", "hostName", "n_users")


def daily_usage(lines: DataFrame) -> DataFrame:
    """Per day and ``userID``: records, upload and download totals, and records with an unreadable volume.

    Records that are equal in all seven fields are repeated deliveries and count
    once. A volume is one to 20 digits; any other text adds nothing to the total.
    Both steps combine rows before the shuffle, so a busy user is no hot task.
    """
    return daily_volumes(merge_groups(traffic_records(lines), RECORD_FIELDS, WRITE_ORDER))


def daily_volumes(records: DataFrame, *by: str) -> DataFrame:
    """Totals of distinct traffic records per day and ``userID``, and per ``by`` columns before these."""
    days = records.select(*by, record_day("time").alias("day"), "userID", _volume("uploadTraffic").alias("up"), _volume("downloadTraffic").alias("down"))
    return days.groupBy(*by, *USER_DAY).agg(
        F.count("*").alias("n_records"),
        F.coalesce(F.sum("up"), F.lit(0)).cast("decimal(38,0)").alias("upload_total"),
        F.coalesce(F.sum("down"), F.lit(0)).cast("decimal(38,0)").alias("download_total"),
        F.count_if(F.col("up").isNull() | F.col("down").isNull()).alias("n_unreadable"),
    )
