"""Loading traffic logs into a keyed table.

``ingest_log`` applies any number of loads in one job.  Every load whose lines
are all well formed is applied; a load with a malformed line is skipped whole.
Because each applied record replaces all six cells of its key, applying the
loads in ``load_no`` order one after another gives the same table as taking,
per key, the last record of all good loads; so the log is scanned for load
status once (a tiny aggregate), then scanned again, deduplicated per key with
map-side combining, merged with the stored table in a single range shuffle,
and written in key order as a new table version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabload.functions.fields import RECORD_FIELDS
from tabload.operators.keyed import (
    DEFAULT_FAMILIES,
    POSITION_COLUMN,
    WRITE_FAMILY,
    Families,
    encode_cells,
    families_of,
    merge_family,
    table_cells,
)
from tabload.operators.loads import WRITE_ORDER, accepted_records, good_load_lines, latest_cells, load_status
from tabload.operators.materialize import materialize
from tabload.operators.records import loadable_records, quarantined_lines
from tabload.sources.files import text_lines
from tabload.plans.catalog import create_table_if_absent, new_version_path, table_home, table_location, write_version


#: Families of a table that can be keyed by any field of a record.
RECORD_FAMILIES = {WRITE_FAMILY: RECORD_FIELDS}


class LoadFailed(ValueError):
    """A load was refused; the table is as it was."""


@dataclass
class LoadOutcome:
    """What one call to :func:`ingest_log` did."""

    version_path: str
    #: One row per load: ``load_no``, ``n_lines``, ``n_bad_lines`` and ``status``.
    status: DataFrame

    @property
    def loaded(self) -> list[int]:
        return self._numbers("loaded")

    @property
    def failed(self) -> list[int]:
        return self._numbers("failed")

    def _numbers(self, status: str) -> list[int]:
        return [r[0] for r in self.status.where(F.col("status") == status).select("load_no").orderBy("load_no").collect()]


def ingest_log(spark: SparkSession, lines: DataFrame, table: str, home: str | None = None,
               families: Families = DEFAULT_FAMILIES, family: str = WRITE_FAMILY,
               raise_on_failure: bool = False, key: str = "time") -> LoadOutcome:
    """Apply each load of ``lines`` (load_no, file_path, line_no, line) to ``table``.

    The table is created with ``families`` if absent (``home`` is then
    required).  The field ``key`` of each record is its row key, the other six
    are its cells.  Loads holding a line with fewer than seven fields, an empty
    key or a key over 32,767 UTF-8 bytes change nothing.  With
    ``raise_on_failure`` a single such load raises :class:`LoadFailed` and no
    load is applied.
    """
    if key not in RECORD_FIELDS:
        raise LoadFailed(f"{key!r} is not a field of a traffic record; nothing was written to {table}")
    if home is not None:
        create_table_if_absent(spark, table, home, families)
    status = materialize(load_status(lines, key))
    if raise_on_failure and not status.where("status = 'failed'").isEmpty():
        raise LoadFailed(f"a load holds malformed lines; nothing was written to {table}")
    if status.where("status = 'loaded'").isEmpty():
        return LoadOutcome(table_location(spark, table), status)
    path = write_version(spark, table, merged_with_loads(spark.table(table), lines, status, family, key))
    return LoadOutcome(path, status)


def merged_with_loads(stored: DataFrame, lines: DataFrame, status: DataFrame | None = None,
                      family: str = WRITE_FAMILY, key: str = "time", ordered: bool = True) -> DataFrame:
    """The rows of ``stored`` after every good load of ``lines``, in key order if ``ordered``; nothing is written."""
    good, _ = good_load_lines(lines, status if status is not None else load_status(lines, key))
    return merge_family(stored, _updates(stored, accepted_records(good, key), family, key), family, ordered=ordered)


def _updates(stored: DataFrame, records: DataFrame, family: str, key: str = "time") -> DataFrame:
    """What ``records`` write, with write positions if lines are also streamed into the table."""
    streamed = POSITION_COLUMN in stored.columns and stored.schema[POSITION_COLUMN].dataType.names == list(WRITE_ORDER)
    updates = latest_cells(records, key, family=family, with_position=streamed)
    if streamed and isinstance(records.schema["line_no"].dataType, StructType):
        # Lines of split files are known by their split; the table keeps where it begins.
        at = F.col(POSITION_COLUMN)
        updates = updates.withColumn(POSITION_COLUMN, F.struct(at["load_no"], at["file_path"], at["line_no"]["split"].alias("line_no")))
    return updates


def load_folder(spark: SparkSession, folder: str, table: str, home: str | None = None, key: str = "time") -> LoadOutcome:
    """Load the text logs directly in ``folder`` into ``table`` as one load, or raise :class:`LoadFailed`.

    Of records that share a key, the last one by file name and place in the file wins.
    """
    lines = text_lines(spark, folder).withColumn("load_no", F.lit(1))
    return ingest_log(spark, lines, table, home, RECORD_FAMILIES, raise_on_failure=True, key=key)


def ingest_with_quarantine(spark: SparkSession, lines: DataFrame, table: str, home: str | None = None,
                           families: Families = DEFAULT_FAMILIES, family: str = WRITE_FAMILY) -> DataFrame:
    """Load every well-formed line and set malformed ones aside; no load fails.

    Quarantined lines (load_no, file_path, line_no, line, n_fields, reason)
    are written to ``_quarantine`` under the table's home before the table
    switches to its new version; the written side table is returned.
    """
    if home is not None:
        create_table_if_absent(spark, table, home, families)
    side_path = new_version_path(f"{table_home(spark, table)}/_quarantine")
    quarantined_lines(lines).write.parquet(side_path)
    stored = spark.table(table)
    write_version(spark, table, merge_family(stored, _updates(stored, loadable_records(lines, WRITE_ORDER), family), family))
    return spark.read.parquet(side_path)


def export_cells(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write the cells of keyed rows as UTF-8 bytes for bulk import.

    ``rows`` must be in key order, as :func:`merged_with_loads` returns them; each
    row is split in place.  Files then hold disjoint row-key ranges and are sorted
    by row key, family and qualifier bytes.  Returns the written cells.
    """
    encode_cells(table_cells(rows, families_of(rows))).write.parquet(path)
    return spark.read.parquet(path)
