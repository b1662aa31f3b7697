"""Keyed tables in the Spark catalog, replaced atomically by switching location.

A table's data lives in version folders under its *home* folder, recorded as
the table property ``tabload.home``.  A load writes the complete new table to
a fresh version folder and then points the catalog table at it with one
``ALTER TABLE ... SET LOCATION``.  Readers therefore see the old files or the
new ones, never a mix; a job stopped before the switch leaves the table as it
was, and running it again completes it.  Older version folders are left in
place for readers that still use them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tabload.operators.keyed import DEFAULT_FAMILIES, Families, in_key_order, table_schema

HOME_PROPERTY = "tabload.home"

#: Version folders that this process wrote, oldest first, by the table's home.
_written: dict[str, list[str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder shared by the cluster for intermediate and run-scoped tables.

    ``spark.checkpoint.dir`` when the session names one, else the warehouse.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/tabload/{purpose}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"


def new_version_path(home: str) -> str:
    return f"{home.rstrip('/')}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly in ``path``; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listStatus(folder) if files.exists(folder) else []
    return sorted(f.getPath().toString() for f in found if f.isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl(families: Families) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table_schema(families).fields)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_details(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    return {r["col_name"]: r["data_type"] for r in rows}


def table_location(spark: SparkSession, name: str) -> str:
    return table_details(spark, name)["Location"]


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}


def set_table_properties(spark: SparkSession, name: str, values: dict[str, str]) -> None:
    pairs = ", ".join(f"'{k}' = '{v}'" for k, v in values.items())
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({pairs})")


def table_home(spark: SparkSession, name: str) -> str:
    props = table_properties(spark, name)
    if HOME_PROPERTY not in props:
        raise ValueError(f"table {name} has no {HOME_PROPERTY} property; register it with a home folder")
    return props[HOME_PROPERTY]


def create_table_if_absent(spark: SparkSession, name: str, home: str,
                           families: Families = DEFAULT_FAMILIES) -> bool:
    """Create an empty keyed table unless a table of that name exists.

    Returns True when the table was created.  An existing table is neither
    changed nor checked, even if its families differ from ``families``.
    """
    if table_exists(spark, name):
        return False
    path = new_version_path(home)
    spark.createDataFrame([], table_schema(families)).write.parquet(path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({_ddl(families)}) USING parquet "
        f"LOCATION '{path}' TBLPROPERTIES ('{HOME_PROPERTY}' = '{home}')"
    )
    return True


def register_table(spark: SparkSession, name: str, data_path: str, home: str) -> bool:
    """Register existing keyed data as a table whose new versions go under ``home``.

    The data at ``data_path`` is only read, never rewritten.  Returns False,
    changing nothing, when the name is already taken.
    """
    if table_exists(spark, name):
        return False
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING parquet LOCATION '{data_path}' "
        f"TBLPROPERTIES ('{HOME_PROPERTY}' = '{home}')"
    )
    return True


def ensure_column(spark: SparkSession, name: str, column: str, ddl_type: str) -> None:
    """Add a nullable column to the table definition if it lacks one of that name.

    Versions written before the column existed read it as null.
    """
    if column not in spark.table(name).columns:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS (`{column}` {ddl_type})")
        spark.catalog.refreshTable(name)


def switch_location(spark: SparkSession, name: str, path: str) -> None:
    """Point the table at a complete new version folder in one catalog update."""
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def write_version(spark: SparkSession, name: str, rows: DataFrame) -> str:
    """Write ``rows`` as the table's next version and switch the table to it.

    ``rows`` must already be in key order (see :func:`in_key_order`).
    """
    home = table_home(spark, name)
    path = new_version_path(home)
    rows.write.parquet(path)
    _written.setdefault(home, []).append(path)
    switch_location(spark, name, path)
    return path


def remove_old_versions(spark: SparkSession, name: str, keep: int = 1) -> list[str]:
    """Delete all but the newest ``keep`` of the versions that this process wrote; returns their folders.

    Data that the table was registered over and versions of other processes stay.
    Readers of a deleted version fail, so call this when none is left.
    """
    if keep < 1:
        raise ValueError("the current version cannot be removed")
    versions = _written.get(table_home(spark, name), [])
    old = versions[:-keep]
    for path in old:
        delete_folder(spark, path)
        versions.remove(path)
    return old


def other_folders(spark: SparkSession, name: str) -> list[str]:
    """Folders under the table's home that its current version does not need.

    They hold older versions, updates of streams and quarantined lines. Whoever
    wrote them can delete them once no reader or stream uses them.
    """
    current = table_location(spark, name).rpartition("/")[2]
    return [f for f in subfolders(spark, table_home(spark, name)) if f.rpartition("/")[2] != current]


def rewrite_in_key_order(spark: SparkSession, name: str) -> str:
    """Rewrite a table unchanged into files sorted by row key with disjoint key ranges."""
    return write_version(spark, name, in_key_order(spark.table(name)))
