"""Operators over a sequence of loads.

Each ``load_no`` of the log is one load, applied in ascending order.  A load
with any malformed line fails whole and changes nothing.  Within a load, and
across loads, the record last in write order ``(load_no, file_path, line_no)``
sets all six cells of its row key.

Applying the good loads one after another is the same as applying, per key,
the last record among all good loads; the operators below compute that in one
pass instead of one pass per load.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabload.functions.fields import (
    CELL_QUALIFIERS,
    RECORD_FIELDS,
    line_defect_reason,
    has_record_fields,
    record_columns,
    tab_fields,
)
from tabload.operators.bounded import broadcast_if_small, collect_if_small
from tabload.operators.grouping import merge_groups
from tabload.operators.keyed import KEY, POSITION_COLUMN, WRITE_FAMILY, last_written, pack_family
from tabload.operators.materialize import materialize
from tabload.operators.records import loadable_records, traffic_records

WRITE_ORDER = ("load_no", "file_path", "line_no")


def load_status(lines: DataFrame, key: str = "time") -> DataFrame:
    """Per load keyed by ``key``: ``n_lines``, ``n_bad_lines`` and ``status`` (``'loaded'`` or ``'failed'``)."""
    bad = F.when(line_defect_reason("line", key).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return (
        lines.select("load_no", bad.alias("bad"))
        .groupBy("load_no")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("bad").cast("bigint").alias("n_bad_lines"))
        .withColumn(
            "status",
            F.when(F.col("n_bad_lines") == F.lit(0), F.lit("loaded")).otherwise(F.lit("failed")),
        )
    )


def good_load_lines(lines: DataFrame, status: DataFrame | None = None):
    """Lines of the loads that succeed, and the per-load status rows if collected.

    The per-load status is a tiny aggregate (one row per load).  When it fits
    the collection bound, failed loads are excluded with a literal ``NOT IN``
    that Spark pushes into the scan (and prunes on a partitioned layout);
    otherwise a broadcast or shuffled semi join does the same, and the status
    rows are returned as ``None``.
    """
    status = status if status is not None else load_status(lines)
    rows = collect_if_small(status)
    if rows is not None:
        failed = [r["load_no"] for r in rows if r["status"] == "failed"]
        return (lines.where(~F.col("load_no").isin(failed)) if failed else lines), rows
    good = status.where(F.col("status") == F.lit("loaded")).select("load_no")
    return lines.join(broadcast_if_small(good), "load_no", "left_semi"), None


def failed_load_lines(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Lines of the loads that fail, selected in the same ways as in :func:`good_load_lines`."""
    failed = status.where("status = 'failed'").select("load_no")
    rows = collect_if_small(failed)
    if rows is not None:
        return lines.where(F.col("load_no").isin([r["load_no"] for r in rows]))
    return lines.join(broadcast_if_small(failed), "load_no", "left_semi")


def accepted_records(lines: DataFrame, key: str = "time") -> DataFrame:
    """Records of lines that would load on their own: seven fields and a valid key."""
    return loadable_records(lines, WRITE_ORDER, key)


def latest_cells(records: DataFrame, key: str = "time", order=WRITE_ORDER,
                 family: str = WRITE_FAMILY, with_position: bool = False) -> DataFrame:
    """Per row key, the six other fields of the last record as cells, packed as ``family``.

    ``with_position`` adds the record's write position.
    """
    cells = [f for f in RECORD_FIELDS if f != key]
    if not with_position:
        return pack_family(last_written(records, key, order, cells), family, cells, key)
    last = last_written(records, key, order, [*cells, *order]).withColumn(POSITION_COLUMN, F.struct(*order))
    return pack_family(last, family, cells, key, keep=[POSITION_COLUMN])


def key_collisions(lines: DataFrame) -> DataFrame:
    """Row keys claimed by two or more valid records, from every load.

    Two grouped steps, each combined on the map side: first per (key, cell
    tuple), which spreads a hot key over many tasks by its distinct values,
    then per key.
    """
    recs = accepted_records(lines)
    per_value = merge_groups(recs, RECORD_FIELDS, WRITE_ORDER, n=(F.sum, F.lit(1)), last=(F.max, F.struct(*WRITE_ORDER)))
    per_key = per_value.groupBy("time").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.max("last").alias("winner"),
    )
    return per_key.where(F.col("n_records") >= F.lit(2)).select(
        F.col("time").alias(KEY),
        "n_records",
        "n_distinct",
        F.col("winner.file_path").alias("winner_file_path"),
        F.col("winner.line_no").alias("winner_line_no"),
    )


def latest_per_user(lines: DataFrame) -> DataFrame:
    """The last record of each user id (field 1) over all loads, failing ones included."""
    kept = lines.where(has_record_fields("line"))
    recs = kept.select(*WRITE_ORDER, *record_columns(tab_fields("line")))
    rest = ["time", "serverIP", "hostName", "spName", "uploadTraffic", "downloadTraffic", "file_path", "line_no"]
    packed = F.struct(*[F.col(c) for c in WRITE_ORDER], *[F.col(c).alias(f"v_{c}") for c in rest])
    last = merge_groups(recs, ["userID"], WRITE_ORDER, _last=(F.max, packed))
    return last.select("userID", *[F.col(f"_last.v_{c}").alias(c) for c in rest])


def approx_keys_per_load(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per load: exact count of valid records and an HLL sketch estimate of distinct keys.

    A load without a valid record has zero of both.

    ``lg_config_k = 14`` gives a relative standard error of about 0.8%.  The
    sketches merge on the map side and hold exact sets while small, so the
    cost does not depend on how keys are distributed, and per-load sketches
    could be unioned to size the whole table.
    """
    key = F.when(line_defect_reason("line").isNull(), F.split("line", "\t", 2)[0])
    return lines.select("load_no", key.alias("key")).groupBy("load_no").agg(
        F.count("key").alias("n_records"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_config_k)).cast("double"), F.lit(0.0)).alias("est_keys"),
    )


def writes_per_load(lines: DataFrame, good: DataFrame | None = None) -> DataFrame:
    """For the good loads, the last record of each key within each load.

    One row per (row_key, load_no), so a key appears at most once per load
    however many lines repeat it.  ``good`` may pass the good loads' lines
    when the caller has already selected them.
    """
    if good is None:
        good, _ = good_load_lines(lines)
    recs = good.select(*WRITE_ORDER, *record_columns(tab_fields("line")))
    return last_written(recs, ["time", "load_no"], ["file_path", "line_no"], CELL_QUALIFIERS).select(
        F.col("time").alias(KEY), "load_no", F.struct(*CELL_QUALIFIERS).alias("cells")
    )


def all_writes(good: DataFrame, frequent: list[str]) -> DataFrame:
    """Every record of the good loads' lines as a write: ``row_key``, ``load_no``, ``cells``, ``file_path`` and ``line_no``.

    Records of the ``frequent`` keys are merged to one per load at once, without a
    position, so that whoever brings the writes of a key together gets few of each.
    """
    fields = tab_fields("line")
    often = F.substring_index("line", "\t", 1).isin(frequent)
    rest = good.where(~often) if frequent else good
    cells = F.struct(*record_columns(fields)[1:]).alias("cells")
    writes = rest.select(F.get(fields, 0).alias(KEY), "load_no", cells, "file_path", "line_no")
    return writes.unionByName(writes_per_load(good, good.where(often)), allowMissingColumns=True) if frequent else writes


def load_changes(lines: DataFrame, table: DataFrame, family: str = WRITE_FAMILY) -> DataFrame:
    """Audit of each load: status, line counts, and keys added, changed or rewritten unchanged.

    The state of a key before a load is its cells from the previous good load
    that wrote it, else the stored table.  Per key there is at most one write
    per load, so the per-key window holds at most as many rows as there are
    loads, whatever the skew of the log.
    """
    status = load_status(lines)
    good, rows = good_load_lines(lines, status)
    if rows is not None:
        # The per-load status was already computed and collected; reuse it
        # instead of scanning the log again.
        status = lines.sparkSession.createDataFrame(
            [(r["load_no"], r["n_lines"], r["n_bad_lines"], r["status"]) for r in rows],
            "load_no int, n_lines long, n_bad_lines long, status string",
        )
    writes = writes_per_load(lines, good)
    before = Window.partitionBy(KEY).orderBy("load_no")
    stored = table.select(KEY, F.col(family).alias("stored"), F.lit(True).alias("had_row"))
    w = (
        writes.withColumn("prev", F.lag("cells").over(before))
        .withColumn("first", F.row_number().over(before) == F.lit(1))
        .join(stored, KEY, "left")
    )
    prior = F.when(F.col("first"), F.col("stored")).otherwise(F.col("prev"))
    existed = F.when(F.col("first"), F.coalesce(F.col("had_row"), F.lit(False))).otherwise(F.lit(True))
    same = F.lit(True)
    for q in CELL_QUALIFIERS:
        same = same & F.col(f"cells.{q}").eqNullSafe(prior.getField(q))
    kinds = w.select(
        "load_no",
        F.when(~existed, 1).otherwise(0).alias("is_new"),
        F.when(existed & ~same, 1).otherwise(0).alias("is_changed"),
        F.when(existed & same, 1).otherwise(0).alias("is_same"),
    )
    per_load = kinds.groupBy("load_no").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("is_new").cast("bigint").alias("n_new"),
        F.sum("is_changed").cast("bigint").alias("n_changed"),
        F.sum("is_same").cast("bigint").alias("n_same"),
    )
    zero = F.lit(0).cast("bigint")
    return status.join(per_load, "load_no", "left").select(
        F.col("load_no").cast("int").alias("load_no"),
        "status",
        "n_lines",
        "n_bad_lines",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_keys", "n_new", "n_changed", "n_same")],
    )


def cell_versions(lines: DataFrame, table: DataFrame, family: str = WRITE_FAMILY) -> DataFrame:
    """Older values of each cell, replaced by a later load, newest first.

    Versions are kept per load, as a store keeps one version per write batch:
    the stored table is version ``load_no = 0`` and each good load that writes
    a key adds one version of all six cells.  One row per replaced version:
    row_key, family, qualifier, value, written_by_load (0 for the stored
    table), replaced_by_load, replaced_with, changed (whether the new value
    differs, null and '' being different) and versions_back (1 for the value
    just before the current one).  Absent stored cells are not versions.
    """
    base = table.select(KEY, F.lit(0).alias("load_no"), F.col(family).alias("cells")).where(F.col("cells").isNotNull())
    newest_first = Window.partitionBy(KEY).orderBy(F.col("load_no").desc())
    replaced = (
        base.unionByName(writes_per_load(lines))
        .withColumn("replaced_by_load", F.lag("load_no").over(newest_first))
        .withColumn("newer", F.lag("cells").over(newest_first))
        .withColumn("versions_back", F.row_number().over(newest_first) - F.lit(1))
        .where(F.col("versions_back") >= F.lit(1))
    )
    entries = [
        F.struct(F.lit(q).alias("qualifier"), F.col(f"cells.{q}").alias("value"), F.col(f"newer.{q}").alias("replaced_with"))
        for q in CELL_QUALIFIERS
    ]
    cells = replaced.select(KEY, "load_no", "replaced_by_load", "versions_back", F.inline(F.array(*entries)))
    return cells.where(F.col("value").isNotNull()).select(
        KEY,
        F.lit(family).alias("family"),
        "qualifier",
        "value",
        F.col("load_no").cast("int").alias("written_by_load"),
        F.col("replaced_by_load").cast("int").alias("replaced_by_load"),
        "replaced_with",
        (~F.col("value").eqNullSafe(F.col("replaced_with"))).alias("changed"),
        F.col("versions_back").cast("int").alias("versions_back"),
    )


def failed_load_gaps(lines: DataFrame, table: DataFrame, family: str = WRITE_FAMILY, status: DataFrame | None = None) -> DataFrame:
    """What ``table`` holds for each key that a failed load of ``lines`` carried.

    One row per failed load and key among its well-formed lines: ``load_no``,
    ``row_key``, ``state`` and the table's cells. The state compares them with the load's
    last record for the key: ``missing`` (no row), ``same`` or ``different``. ``status``
    may pass the :func:`load_status` of the lines when the caller has it already.
    """
    records = accepted_records(failed_load_lines(lines, status if status is not None else load_status(lines)))
    lost = last_written(records, ["time", "load_no"], ["file_path", "line_no"], CELL_QUALIFIERS)
    lost = lost.select(F.col("time").alias(KEY), "load_no", F.struct(*CELL_QUALIFIERS).alias("_lost"))
    found = lost.join(table.select(KEY, family, F.lit(True).alias("_found")), KEY, "left")
    same = F.lit(True)
    for q in CELL_QUALIFIERS:
        same = same & F.col(f"_lost.{q}").eqNullSafe(F.col(f"{family}.{q}"))
    state = F.when(F.col("_found").isNull(), "missing").when(same, "same").otherwise("different")
    return found.select("load_no", KEY, state.alias("state"), *[F.col(f"{family}.{q}") for q in CELL_QUALIFIERS])


def hot_keys(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Per load and record field, the values held by at least ``share`` of the load's records.

    Returns ``load_no``, ``key_field``, ``row_key``, ``n_records`` and ``share``. A sketch
    of bounded size per load and field names the candidates, far more than can reach the
    share, so none is missed; only they are then counted, exactly. Neither step moves a
    row per record.
    """
    records = traffic_records(lines, keep=("load_no",))
    candidates = math.ceil(2 / share)
    sketches = [F.expr(f"approx_top_k({f}, {candidates}, {64 * candidates})").alias(f) for f in RECORD_FIELDS]
    tops = materialize(records.groupBy("load_no").agg(F.count("*").alias("n"), *sketches))
    likely = [tops.select("load_no", "n", F.lit(f).alias("key_field"), F.explode(F.transform(f, lambda x: x["item"])).alias(KEY)) for f in RECORD_FIELDS]
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("key_field"), F.col(f).alias(KEY)) for f in RECORD_FIELDS])).alias("f")
    met = records.select("load_no", fields).select("load_no", "f.*").join(broadcast_if_small(reduce(DataFrame.unionByName, likely)), ["load_no", "key_field", KEY])
    counts = met.groupBy("load_no", "key_field", KEY).agg(F.count("*").alias("n_records"), F.first("n").alias("n"))
    return counts.where(F.col("n_records") >= F.col("n") * share).select("load_no", "key_field", KEY, "n_records", (F.col("n_records") / F.col("n")).alias("share"))
