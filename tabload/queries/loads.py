"""Jobs that load the log into the keyed table, and audits of those loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabload.functions.fields import RECORD_FIELDS
from tabload.operators import contains, keyed, loads
from tabload.operators.materialize import materialize
from tabload.plans import catalog, erasure, ingest
from tabload.queries.common import keyed_table, run_database
from tabload.sources.files import file_lines
from tabload.sources.tables import read_input, read_log_lines, spread

log = logging.getLogger(__name__)


def _loaded_table(spark: SparkSession, root: str, purpose: str) -> tuple[str, str]:
    name, folder = keyed_table(spark, root, purpose)
    ingest.ingest_log(spark, read_log_lines(spark, root), name)
    return name, folder


def _flat(spark: SparkSession, name: str) -> DataFrame:
    stored = spark.table(name)
    return keyed.flatten_table(stored, keyed.families_of(stored))


def ingest_traffic_log(spark: SparkSession, root: str) -> DataFrame:
    """Apply every load of the log to the keyed table; a load with a malformed line changes nothing."""
    name, _ = _loaded_table(spark, root, "ingest")
    return _flat(spark, name)


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Apply the loads in two successive upserts (first half, then the rest).

    Upserts compose: the table equals the one a single load of all batches
    gives.
    """
    name, _ = keyed_table(spark, root, "upsert")
    lines = read_log_lines(spark, root)
    bounds = lines.agg(F.min("load_no").alias("lo"), F.max("load_no").alias("hi")).first()
    if bounds["lo"] is not None:
        middle = (bounds["lo"] + bounds["hi"]) // 2
        ingest.ingest_log(spark, lines.where(F.col("load_no") <= F.lit(middle)), name)
        ingest.ingest_log(spark, lines.where(F.col("load_no") > F.lit(middle)), name)
    return _flat(spark, name)


def ingest_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load every well-formed line; return the malformed lines set aside with a reason."""
    name, _ = keyed_table(spark, root, "quarantine")
    return ingest.ingest_with_quarantine(spark, read_log_lines(spark, root), name)


def export_cells_for_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """After all loads, the table's cells as UTF-8 bytes in key-ordered files for bulk import."""
    rows = ingest.merged_with_loads(read_input(spark, root, "keyed_rows"), read_log_lines(spark, root))
    return ingest.export_cells(spark, rows, f"{catalog.run_folder(spark, 'export')}/cells")


def filter_table_contains(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the loaded table whose current host name contains a watched substring."""
    good, _ = loads.good_load_lines(read_log_lines(spark, root))
    hosts = keyed.last_written(loads.accepted_records(good), "time", loads.WRITE_ORDER, ["hostName"])
    written = hosts.select(F.col("time").alias(keyed.KEY), F.struct("hostName").alias("new"))
    stored = read_input(spark, root, "keyed_rows").select(keyed.KEY, F.col("colfamily.hostName").alias("old"))
    host = F.when(F.col("new").isNotNull(), F.col("new.hostName")).otherwise(F.col("old"))
    rows = stored.join(written, keyed.KEY, "full").select(keyed.KEY, host.alias("hostName"))
    return contains.contains_any(rows, read_input(spark, root, "host_watchlist"), "hostName")


def load_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load in order: failed or loaded, and keys added, changed or rewritten unchanged."""
    return loads.load_changes(read_log_lines(spark, root), read_input(spark, root, "keyed_rows"))


def cell_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Older values of each cell that later loads replaced, newest first per cell."""
    return loads.cell_versions(read_log_lines(spark, root), read_input(spark, root, "keyed_rows"))


def failed_load_gaps(spark: SparkSession, root: str) -> DataFrame:
    """For each key that a failed load carried: whether the loaded table lacks it, or holds the same or other cells."""
    lines = read_log_lines(spark, root)
    # Both the table and the gaps depend on which loads fail, so that is found once.
    status = materialize(loads.load_status(lines))
    table = ingest.merged_with_loads(read_input(spark, root, "keyed_rows"), lines, status, ordered=False)
    return loads.failed_load_gaps(lines, table, status=status)


def load_log_folders(spark: SparkSession, root: str) -> DataFrame:
    """Load folders of raw log files into the tables that ``load_runs`` names; a refused run changes nothing."""
    db, folder = run_database(spark, "folders")
    files = spread(read_input(spark, root, "batch_files"), by=("file_path",))
    targets = {}
    for run in read_input(spark, root, "load_runs").orderBy("run_no").toLocalIterator():
        name = targets.setdefault(run["target_table"], f"{db}.target_{len(targets)}")
        inside = F.col("file_path").startswith(run["input_path"] + "/") & ~F.substring("file_path", len(run["input_path"]) + 2, 1 << 20).contains("/")
        lines = file_lines(files.where(inside)).withColumn("load_no", F.lit(1))
        try:
            ingest.ingest_log(spark, lines, name, f"{folder}/{name}", ingest.RECORD_FAMILIES, raise_on_failure=True, key=run["key_field"])
        except ingest.LoadFailed as refused:
            log.warning("run %s: %s", run["run_no"], refused)
    out = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("target_table", keyed.KEY, *RECORD_FIELDS)))
    for target, name in targets.items():
        if catalog.table_exists(spark, name):
            out = out.unionByName(_flat(spark, name).withColumn("target_table", F.lit(target)))
    return out


def erase_users(spark: SparkSession, root: str) -> DataFrame:
    """Erase users from the raw log and the loaded table; return what each request removed."""
    name, folder = _loaded_table(spark, root, "erase")
    return erasure.erase_users(spark, read_log_lines(spark, root), name, read_input(spark, root, "erasure_requests"), f"{folder}/log_lines")
