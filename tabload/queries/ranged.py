"""Jobs over a table that is stored in key ranges and keeps a journal of its loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabload.functions.fields import CELL_QUALIFIERS
from tabload.operators.keyed import KEY, families_of, table_cells
from tabload.plans.catalog import run_folder
from tabload.plans.ranged import RangedTable, create_ranged_table
from tabload.sources.tables import read_input, read_log_lines


def _loaded(spark: SparkSession, root: str, n_ranges: int = 64) -> RangedTable:
    table = create_ranged_table(spark, run_folder(spark, "ranged"), read_input(spark, root, "keyed_rows"), n_ranges)
    table.load(read_log_lines(spark, root))
    return table


def load_into_key_ranges(spark: SparkSession, root: str, n_ranges: int = 64) -> DataFrame:
    """Per load and key range that it wrote to: keys written, new keys, and the range's rows after it."""
    written = _loaded(spark, root, n_ranges).log().where("event = 'load'")
    return written.select("load_no", "range_no", "n_written", "n_new", "n_rows")


def load_journal(spark: SparkSession, root: str) -> DataFrame:
    """The loads that the table holds, each with the version it produced and its number of rows."""
    return _loaded(spark, root).journal()


def undo_load(spark: SparkSession, root: str, load_no: int = 12) -> DataFrame:
    """What became of each key of a load that was taken back out of the table."""
    return _loaded(spark, root).undo(load_no)


def table_version_changes(spark: SparkSession, root: str, from_load: int = 10, to_load: int = 30) -> DataFrame:
    """Keys added, removed or changed between the table after one load and after another."""
    table = _loaded(spark, root)
    return table.changes(table.version_after(from_load), table.version_after(to_load))


def expire_table_versions(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """Every version of the table, with the rows and cells of those still kept after removing the others."""
    table = _loaded(spark, root)
    table.expire(keep)
    out = spark.range(table.oldest).select(F.col("id").alias("table_version"), F.lit(False).alias("kept"), *[F.lit(None).cast("long").alias(c) for c in ("n_rows", "n_cells")])
    for version in range(table.oldest, table.version + 1):
        rows = table.read(version)
        cells = [F.when(F.col(f"{f}.{q}").isNotNull(), 1).otherwise(0) for f, names in families_of(rows).items() for q in names]
        counts = rows.agg(F.count("*").alias("n_rows"), F.coalesce(F.sum(sum(cells, F.lit(0))), F.lit(0)).alias("n_cells"))
        out = out.unionByName(counts.withColumns({"table_version": F.lit(version).cast("long"), "kept": F.lit(True)}))
    return out
