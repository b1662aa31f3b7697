"""Jobs over the stored keyed table: views, scans, layout and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabload.operators import keyed, ranges, spread
from tabload.plans import catalog
from tabload.queries.common import keyed_table, run_database
from tabload.sources.tables import input_path, read_input


def unpivot_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table as one row per stored cell: row key, family, qualifier, value."""
    stored = read_input(spark, root, "keyed_rows")
    return keyed.table_cells(stored, keyed.families_of(stored))


def encode_cells_utf8(spark: SparkSession, root: str) -> DataFrame:
    """Every stored cell as the UTF-8 bytes a key-value store receives."""
    return keyed.encode_cells(unpivot_to_cells(spark, root))


def scan_row_key_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose key falls in each requested range, in key order per range."""
    stored = read_input(spark, root, "keyed_rows")
    flat = keyed.flatten_table(stored, keyed.families_of(stored))
    return ranges.scan_key_ranges(flat, read_input(spark, root, "scan_ranges"))


def row_key_split_points(spark: SparkSession, root: str, regions: int = 16) -> DataFrame:
    """Region boundaries cutting the stored keys into equal parts by byte order."""
    return ranges.split_points(read_input(spark, root, "keyed_rows"), regions)


def rewrite_table_in_key_order(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the stored table into key-ordered files with disjoint ranges; rows unchanged."""
    name, _ = keyed_table(spark, root, "rewrite")
    catalog.rewrite_in_key_order(spark, name)
    stored = spark.table(name)
    return keyed.flatten_table(stored, keyed.families_of(stored))


def create_table_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Ensure two tables exist: ``keyed_rows`` (over the stored data) and a fresh ``traffic_new``.

    Reports per call whether the table was created and its row count.
    """
    db, folder = run_database(spark, "create")
    results = []
    existing = f"{db}.keyed_rows"
    catalog.register_table(spark, existing, input_path(root, "keyed_rows"), home=f"{folder}/keyed_rows")
    for short in ("keyed_rows", "traffic_new"):
        name = f"{db}.{short}"
        created = catalog.create_table_if_absent(spark, name, f"{folder}/{short}", keyed.DEFAULT_FAMILIES)
        results.append((short, created, spark.table(name).count()))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("created", T.BooleanType()),
            T.StructField("n_rows", T.LongType()),
        ]
    )
    return spark.createDataFrame(results, schema).select(
        "table_name", "created", F.col("n_rows").cast("bigint")
    )


def order_by_row_key(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row key with its 0-based position in unsigned byte order."""
    ranked, _ = ranges.ranked_keys(read_input(spark, root, "keyed_rows").select(keyed.KEY))
    return ranked.select(keyed.KEY, F.col("rank").alias("key_rank"))


def spread_row_keys(spark: SparkSession, root: str) -> DataFrame:
    """The stored table under keys with a hash prefix, written in the order of those keys."""
    stored = read_input(spark, root, "keyed_rows")
    path = f"{catalog.run_folder(spark, 'spread')}/rows"
    spread.spread_rows(keyed.flatten_table(stored, keyed.families_of(stored))).write.parquet(path)
    return spark.read.parquet(path)
