"""Removing users from the raw log and from a keyed table loaded from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabload.functions.fields import tab_fields
from tabload.operators.bounded import broadcast_if_small
from tabload.operators.keyed import WRITE_FAMILY, in_key_order
from tabload.operators.materialize import materialize
from tabload.plans.catalog import remove_old_versions, write_version
from tabload.streaming.ingest import merge_updates


def erase_users(spark: SparkSession, lines: DataFrame, table: str, requests: DataFrame, lines_path: str) -> DataFrame:
    """Erase the users named in ``requests`` (request_no, user_id).

    Lines with the user's id in field 1 are left out of the log written to
    ``lines_path``; rows whose current ``userID`` is theirs are left out of the
    table's new version, and records that these had overwritten do not return.
    Spaces around an id do not count, and a blank id matches nobody. Updates of
    streams that wait to be merged are merged first, so that nobody returns with
    them. Older versions and merged updates that this process wrote are deleted;
    those of others, which :func:`tabload.plans.catalog.other_folders` lists, and the
    log that was read are for their owner to delete.

    Returns per request ``n_lines`` and ``n_rows``, counted before anything is erased.
    """
    merge_updates(spark, table)
    asked = requests.select("request_no", F.trim("user_id").alias("_user"))
    users = materialize(asked.where("_user <> ''").select("_user").distinct())
    small = broadcast_if_small(users)
    lines = lines.withColumn("_user", F.trim(F.get(tab_fields("line"), 1)))
    rows = spark.table(table)
    columns = rows.columns
    rows = rows.withColumn("_user", F.trim(f"{WRITE_FAMILY}.userID"))

    def count(found: DataFrame, name: str) -> DataFrame:
        return found.join(small, "_user", "left_semi").groupBy("_user").agg(F.count("*").alias(name))

    counts = asked.join(count(lines, "n_lines"), "_user", "left").join(count(rows, "n_rows"), "_user", "left")
    zero = F.lit(0).cast("long")
    report = materialize(counts.select("request_no", *[F.coalesce(c, zero).alias(c) for c in ("n_lines", "n_rows")]))

    lines.join(small, "_user", "left_anti").drop("_user").write.parquet(lines_path)
    write_version(spark, table, in_key_order(rows.join(small, "_user", "left_anti").select(columns)))
    remove_old_versions(spark, table)
    return report
