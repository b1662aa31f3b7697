"""Run-scoped catalog setup shared by the jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tabload.plans.catalog import register_table, run_folder
from tabload.sources.tables import input_path


def run_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A new database in its own folder under the shared folder; returns (name, folder)."""
    folder = run_folder(spark, purpose)
    db = f"tabload_{purpose}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{folder}/db'")
    return db, folder


def keyed_table(spark: SparkSession, root: str, purpose: str) -> tuple[str, str]:
    """Register ``keyed_rows`` of ``root`` as a table of a new run database.

    New versions of the table are written under the run folder; the input
    data itself is never written.  Returns (qualified table name, run folder).
    """
    db, folder = run_database(spark, purpose)
    name = f"{db}.keyed_rows"
    register_table(spark, name, input_path(root, "keyed_rows"), home=f"{folder}/keyed_rows")
    return name, folder
