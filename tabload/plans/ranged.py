"""Keyed tables stored in key ranges, so that a load rewrites only the ranges it writes to.

The rows of each range lie in a folder of their own. A version of the table is a set of
such folders, listed in a small log under the table's home, which gets one file per
write. A load writes new folders for its ranges and then adds that file, which holds
the load's number too. Readers therefore see all of a load or nothing of it, and a load
stopped midway leaves neither a version nor a journal entry. Only one process at a time
may write a table.

Loads that are given together each make a version, but share files: every state of a row
is written once, with the version that wrote it, and apart from the rest if a later load
of them replaces it. Time and storage so grow with the rows written, not with loads
times table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabload.functions.fields import line_defect_reason
from tabload.operators.keyed import KEY, WRITE_FAMILY, families_of, merge_versions
from tabload.operators.loads import all_writes
from tabload.operators.ranges import bucket_of, ranked_keys
from tabload.plans.catalog import delete_folder, folder_exists, run_folder

#: The version that last wrote a row's cells; 0 for rows that the table began with.
VERSION_COLUMN = "_version"

LOG_SCHEMA = (
    "table_version long, event string, load_no int, range_no int, start_key string, folder string, "
    "n_written long, n_new long, n_rows long, table_rows long, replaced array<string>"
)

#: A new table has ranges but no rows yet.
EMPTY_VERSION = -1

#: Keys that at least one in so many lines has are merged before the others.
FREQUENT = 100

#: Lines that one task merges with the table, up to so many tasks; beyond that each takes more.
TASK_LINES = 500_000
MAX_TASKS = 256

#: Folders that this process wrote, and so may delete.
_made: set[str] = set()


@dataclass(frozen=True)
class KeyRange:
    """One key range as ``version`` wrote it; ``folder`` is None if it has no rows.

    ``replaced`` are folders with more of its rows, which later versions do not have.
    """

    range_no: int
    start_key: str | None
    folder: str | None
    n_rows: int
    version: int
    replaced: tuple[str, ...] = ()

    @property
    def folders(self) -> set[str]:
        return {f for f in (self.folder, *self.replaced) if f}


class RangedTable:
    """A keyed table under ``home``; see :func:`create_ranged_table` for a new one."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.home = home.rstrip("/")
        self.schema = spark.read.parquet(f"{self.home}/empty").schema
        expired = F.col("event") == "expire"
        state = self.log().agg(F.max(F.when(~expired, F.col("table_version"))), F.max(F.when(expired, F.col("table_version")))).first()
        self.version, self.oldest = state[0], EMPTY_VERSION if state[1] is None else state[1]
        self.ranges = self._ranges_at(self.version)

    # Reading

    def log(self) -> DataFrame:
        """What each version changed, one row per key range that it wrote."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.home}/versions")

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the newest."""
        ranges = self.ranges if version is None else self._ranges_at(version)
        return self._rows(ranges.values(), version).drop(VERSION_COLUMN)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows of the given ``row_key`` values; only the key ranges that hold any are read."""
        wanted = keys.select(KEY).distinct()
        numbers = [r[0] for r in wanted.select(self._range_of(F.col(KEY))).distinct().collect()]
        return self._rows(self.ranges[n] for n in numbers).drop(VERSION_COLUMN).join(wanted, KEY, "left_semi")

    def journal(self) -> DataFrame:
        """The loads that the table holds, with the version each produced and its number of rows."""
        log = self.log()
        undone = log.where("event = 'undo'").select("load_no")
        loads = log.where("event = 'load'").join(undone, "load_no", "left_anti")
        return loads.select("load_no", "table_version", F.col("table_rows").alias("n_rows")).distinct()

    def version_after(self, load_no: int) -> int:
        """The version after all loads numbered up to ``load_no``, as they first ran."""
        loads = self.log().where((F.col("event") == "load") & (F.col("load_no") <= load_no))
        return loads.agg(F.max("table_version")).first()[0] or 0

    def changes(self, old: int, new: int, family: str = WRITE_FAMILY) -> DataFrame:
        """Keys whose row differs between two versions: ``row_key``, ``change`` and the newer cells of ``family``.

        ``change`` is ``added``, ``removed`` or ``changed``. Ranges that both versions
        share are not read.
        """
        before, after = self._only_in(old, new), self._only_in(new, old)
        values = [c for c in before.columns if c not in (KEY, VERSION_COLUMN)]
        sides = [rows.select(KEY, F.struct(*values).alias(name)) for rows, name in ((before, "before"), (after, "after"))]
        both = sides[0].join(sides[1], KEY, "full").where(~F.col("before").eqNullSafe(F.col("after")))
        change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
        return both.select(KEY, change.alias("change"), f"after.{family}.*")

    def _ranges_at(self, version: int) -> dict[int, KeyRange]:
        if not self.oldest <= version <= self.version:
            raise ValueError(f"version {version} of {self.home} does not exist or was removed")
        newest = F.max_by(F.struct("range_no", "start_key", "folder", "n_rows", "table_version", "replaced"), "table_version").alias("r")
        rows = self.log().where((F.col("table_version") <= version) & F.col("range_no").isNotNull()).groupBy("range_no").agg(newest)
        return {r["range_no"]: KeyRange(*r["r"][:-1], tuple(r["r"]["replaced"])) for r in rows.collect()}

    def _rows(self, ranges: Iterable[KeyRange], version: int | None = None) -> DataFrame:
        """The rows that ``ranges`` hold in a version that has them, by default the newest."""
        folders = set().union(*(r.folders for r in ranges))
        rows = self.spark.read.schema(self.schema).parquet(*(sorted(folders) or [f"{self.home}/empty"]))
        return rows.where(F.col(VERSION_COLUMN) <= (self.version if version is None else version))

    def _only_in(self, version: int, other: int) -> DataFrame:
        """Rows of ``version`` in the key ranges that ``other`` has not as they are there."""
        ranges = [set(self._ranges_at(v).values()) for v in (version, other)]
        return self._rows(ranges[0] - ranges[1], version)

    def _range_of(self, key: Column, among: Iterable[int] | None = None) -> Column:
        """Number of the range of ``key``, which is known to be one of ``among`` if given."""
        ranges = self.ranges.values() if among is None else [self.ranges[n] for n in among]
        starts = sorted((r.start_key, r.range_no) for r in ranges if r.start_key is not None)
        numbers = [starts[0][1] if starts else 1, *(n for _, n in starts)]
        return F.get(F.lit(numbers), bucket_of(key, [s for s, _ in starts]))

    # Writing

    def load(self, lines: DataFrame, family: str = WRITE_FAMILY) -> None:
        """Apply each load of ``lines`` (load_no, file_path, line_no, line) that the journal lacks, in order.

        Every load makes a version of its own. One that holds a malformed line changes
        nothing and is tried again next time. A load that is repaired later is written
        last, over the loads that ran before it. A load that was undone does not return.
        """
        known = [r[0] for r in self.log().where("event = 'load'").select("load_no").distinct().collect()]
        lines = lines.where(~F.col("load_no").isin(known)) if known else lines
        keys = lines.select("load_no", F.substring_index("line", "\t", 1).alias(KEY), line_defect_reason("line").isNotNull().alias("bad"))
        found = keys.select("load_no", "bad", self._range_of(F.col(KEY)).alias("range_no")).groupBy("load_no", "range_no").agg(F.max("bad"), F.count("*")).collect()
        failed = {load_no for load_no, _, bad, _ in found if bad}
        good = sorted({r["load_no"] for r in found} - failed)
        if not good:
            return
        lines = lines.where(F.col("load_no").isin(good))
        written: dict[int, list[int]] = {version: [] for version in range(self.version + 1, self.version + 1 + len(good))}
        for load_no, range_no, _, _ in found:
            if load_no not in failed:
                written[self.version + 1 + good.index(load_no)].append(range_no)
        frequent, bounds = _spread_of(lines, sum(n for load_no, _, _, n in found if load_no not in failed))
        version = (F.array_position(F.lit(good), F.col("load_no")) + self.version).alias(VERSION_COLUMN)
        writes = all_writes(lines, frequent).select(KEY, F.col("cells").alias(family), version, "file_path", "line_no")
        self._write_versions(writes, family, dict(enumerate(good, self.version + 1)), written, bounds)

    def _write_versions(self, writes: DataFrame, family: str, loads: dict[int, int], written: dict[int, list[int]], bounds: set[str]) -> None:
        """Write the ranges in ``written`` with all their states from the first write on, and publish every version.

        Tasks take the keys between two ``bounds`` or starts of ranges.
        """
        first: dict[int, int] = {}
        for version in sorted(written, reverse=True):
            first |= dict.fromkeys(written[version], version)
        begins = F.get(F.lit([first.get(n, 0) for n in range(max(first) + 1)]), F.col("range_no"))
        cuts = sorted(bounds | {self.ranges[n].start_key for n in first} - {None})
        share = bucket_of(F.col(KEY), cuts)
        states = merge_versions(self._rows(self.ranges[n] for n in first), writes, VERSION_COLUMN, family, ("file_path", "line_no"), share, len(cuts) + 1)
        states = states.withColumn("range_no", self._range_of(F.col(KEY), first))
        # Versions before a range's first write read its older files.
        states = states.where((F.col("replaced_in") == 0) | (F.col("replaced_in") > begins))
        folder = f"{self.home}/data/{uuid.uuid4().hex}"
        states.sortWithinPartitions("replaced_in", "range_no", KEY).write.partitionBy("replaced_in", "range_no").parquet(folder)

        found = self.spark.read.schema(f"{VERSION_COLUMN} long, replaced_in long, range_no int").parquet(folder)
        added = found.select("range_no", F.greatest(VERSION_COLUMN, begins).alias("version"), F.lit(1).alias("n"), (F.col(VERSION_COLUMN) >= begins).cast("int").alias("new"))
        removed = found.where("replaced_in > 0").select("range_no", "replaced_in", F.lit(-1), F.lit(0))
        growth: dict[tuple[int, int], int] = {}
        n_written: dict[int, dict[int, int]] = {version: {} for version in loads}
        replaced: dict[int, list[int]] = {n: [] for n in first}
        for n, version, change, least, new in added.union(removed).groupBy("range_no", "version").agg(F.sum("n"), F.min("n"), F.sum("new")).collect():
            growth[n, version] = change
            n_written[version][n] = new
            if least < 0:
                replaced[n].append(version)

        entries, ranges = [], self.ranges
        for version, load_no in loads.items():
            new = {}
            for n in written[version]:
                held = 0 if version == first[n] else ranges[n].n_rows
                older = tuple(f"{folder}/replaced_in={v}/range_no={n}" for v in sorted(replaced[n]) if v > version)
                new[n] = KeyRange(n, ranges[n].start_key, f"{folder}/replaced_in=0/range_no={n}", held + growth[n, version], version, older)
                _made.update(new[n].folders)
            entries += _log_entries("load", load_no, ranges, new, n_written[version])
            ranges = ranges | new
        self._publish(entries)
        self.version, self.ranges = max(loads), ranges

    def undo(self, load_no: int, family: str = WRITE_FAMILY) -> DataFrame:
        """Take one load back out, as if it had never run; other families stay.

        Returns a row per key that the load wrote: ``row_key``, ``outcome`` and the cells
        of ``family`` after the undo. The outcome is ``kept`` where a later load wrote the
        key too, ``removed`` where the key has no row any more, else ``restored``. A load
        that the table does not hold has no rows. The version before the load must still
        be there.
        """
        versions = {r["load_no"]: r["table_version"] for r in self.journal().collect()}
        cells = f"{family}.*"
        if load_no not in versions:
            return self._rows([]).select(KEY, F.lit("").alias("outcome"), cells)
        at = versions[load_no]
        wrote = self._only_in(at, at - 1).where(F.col(VERSION_COLUMN) == at).select(KEY)
        before = self._only_in(at - 1, at)
        undone = self.log().where("event = 'undo'").select("load_no").distinct()
        earlier = self.log().where("event = 'load'").join(undone, "load_no").where(F.col("table_version") < at)
        for (version,) in earlier.select("table_version").distinct().orderBy(F.desc("table_version")).collect():
            # What a load wrote that has been undone since is no state to return to.
            gone = before.where(F.col(VERSION_COLUMN) == version).select(KEY)
            older = self._only_in(version - 1, version).join(gone, KEY, "left_semi")
            before = before.where(F.col(VERSION_COLUMN) != version).unionByName(older)
        before = before.join(wrote, KEY, "left_semi").select(KEY, F.struct(family, VERSION_COLUMN).alias("_before"))

        numbers = [r[0] for r in wrote.select(self._range_of(F.col(KEY))).distinct().collect()]
        current = self._rows(self.ranges[n] for n in numbers)
        last = F.col(VERSION_COLUMN) == at
        others = [f for f in families_of(current) if f != family]
        absent = F.col("_before").isNull()
        for other in others:
            absent = absent & F.col(other).isNull()
        state = current.join(before, KEY, "left").select(
            KEY,
            *others,
            F.when(last, F.col(f"_before.{family}")).otherwise(F.col(family)).alias(family),
            F.when(last, F.coalesce(f"_before.{VERSION_COLUMN}", F.lit(0))).otherwise(F.col(VERSION_COLUMN)).alias(VERSION_COLUMN),
            F.when(~last, "kept").when(absent, "removed").otherwise("restored").alias("outcome"),
        )
        folder = run_folder(self.spark, "undo")
        state.join(wrote, KEY, "left_semi").select(KEY, "outcome", cells).write.parquet(folder)
        kept = state.where("outcome <> 'removed'").select([f.name for f in self.schema])
        self._replace(kept.repartitionByRange(KEY), "undo", load_no, dict.fromkeys(numbers, 0))
        return self.spark.read.parquet(folder)

    def divide(self, max_rows: int) -> None:
        """Cut key ranges of more than ``max_rows`` rows into equal parts.

        Keys that are times all fall into the last range, so it grows with every load.
        """
        for large in [r for r in self.ranges.values() if r.n_rows > max_rows]:
            rows = self._rows([large])
            starts = _starts(rows, -(-large.n_rows // max_rows))
            next_no = max(self.ranges)
            parts = [KeyRange(next_no + i, start, None, 0, self.version) for i, start in enumerate(starts[1:], 1)]
            self.ranges |= {r.range_no: r for r in parts}
            self._replace(rows.repartitionByRange(KEY), "divide", None, dict.fromkeys([large.range_no, *(r.range_no for r in parts)], 0))

    def expire(self, keep: int) -> list[str]:
        """Remove all versions but the newest ``keep``, and the files that no kept version needs.

        Only files that this process wrote are deleted. Returns the folders that
        others wrote and that no version needs any more, for their owner to delete.
        """
        if keep < 1:
            raise ValueError("the current version cannot be removed")
        oldest = max(self.version - keep + 1, self.oldest)
        needed = {f for v in range(oldest, self.version + 1) for r in self._ranges_at(v).values() for f in r.folders}
        folders = F.array_append(F.coalesce("replaced", F.array()), F.col("folder"))
        every = {r[0] for r in self.log().select(F.explode(folders)).distinct().collect()}
        # Readers must know that a version is gone before its files are.
        self._publish([(oldest, "expire", *[None] * 9)])
        self.oldest = oldest
        unused = every - needed - {None}
        for folder in sorted(unused & _made):
            delete_folder(self.spark, folder)
            _made.discard(folder)
        return [f for f in sorted(unused) if folder_exists(self.spark, f)]

    def _replace(self, rows: DataFrame, event: str, load_no: int | None, written: dict[int, int]) -> None:
        """Write ``rows`` as the whole content of the ranges in ``written``, and publish them as the next version."""
        folder = f"{self.home}/data/{uuid.uuid4().hex}"
        rows = rows.withColumn("range_no", self._range_of(F.col(KEY), written)).sortWithinPartitions("range_no", KEY)
        rows.write.partitionBy("range_no").parquet(folder)
        found = self.spark.read.schema(f"{KEY} string, range_no int").parquet(folder)
        counts = {r["range_no"]: r["count"] for r in found.groupBy("range_no").count().collect()}
        version = self.version + 1
        new = {n: KeyRange(n, self.ranges[n].start_key, f"{folder}/range_no={n}" if n in counts else None, counts.get(n, 0), version) for n in written}
        _made.update(r.folder for r in new.values() if r.folder)
        self._publish(_log_entries(event, load_no, self.ranges, new, written))
        self.version, self.ranges = version, self.ranges | new

    def _publish(self, entries: list[tuple]) -> None:
        # One file, so that it appears whole or not at all.
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.home}/versions")


def _log_entries(event: str, load_no: int | None, before: dict[int, KeyRange], new: dict[int, KeyRange], written: dict[int, int]) -> list[tuple]:
    """The log's rows for one version, which turns the ranges ``before`` into ``new`` ones."""
    total = sum(r.n_rows for r in (before | new).values())
    return [
        (r.version, event, load_no, n, r.start_key, r.folder, written[n], r.n_rows - before[n].n_rows, r.n_rows, total, list(r.replaced)) for n, r in new.items()
    ]


def _spread_of(lines: DataFrame, n_lines: int) -> tuple[list[str], set[str]]:
    """The frequent keys of ``lines``, and keys that cut the lines into about equal parts.

    Both come from some of the lines, as they only decide which task merges what.
    """
    tasks = min(-(-n_lines // TASK_LINES), MAX_TASKS)
    some = lines.select("line").sample(min(max(100 * tasks, 10_000) / n_lines, 1.0), seed=1)
    counts = some.groupBy(F.substring_index("line", "\t", 1).alias(KEY)).count().orderBy(KEY).collect()
    total = sum(n for _, n in counts)
    frequent = [key for key, n in counts if n * FREQUENT >= total and n > 1]
    rest = [key for key, n in counts if n * FREQUENT < total or n == 1 for _ in range(n)]
    return frequent, {rest[i * len(rest) // tasks] for i in range(1, tasks)} if rest else set()


def _starts(rows: DataFrame, n_ranges: int) -> list[str | None]:
    """Where each of ``n_ranges`` equal parts of the keys starts; None for parts without a start of their own."""
    ranked, n = ranked_keys(rows)
    last = {math.floor(i * n / n_ranges): i for i in range(n_ranges)} if n else {}
    wanted = rows.sparkSession.createDataFrame(list(last.items()) or [(-1, 0)], "rank long, i int")
    found = {r["i"]: r[KEY] for r in ranked.join(F.broadcast(wanted), "rank").collect()}
    return [found.get(i) for i in range(n_ranges)]


def create_ranged_table(spark: SparkSession, home: str, rows: DataFrame, n_ranges: int = 64) -> RangedTable:
    """Store ``rows`` (``row_key`` and one struct per family) as version 0 of a new table under ``home``.

    The keys are cut into ``n_ranges`` ranges of equal size by byte order. A key belongs
    to the last range that starts at or below it, and those before all starts to the first.
    """
    rows = rows.withColumn(VERSION_COLUMN, F.lit(0).cast("long"))
    rows.limit(0).write.parquet(f"{home}/empty")
    starts = _starts(rows, n_ranges)
    first = [(EMPTY_VERSION, "create", None, i, start, None, 0, 0, 0, 0, []) for i, start in enumerate(starts, 1)]
    spark.createDataFrame(first, LOG_SCHEMA).coalesce(1).write.parquet(f"{home}/versions")
    table = RangedTable(spark, home)
    table._replace(rows.repartitionByRange(KEY), "create", None, dict.fromkeys(table.ranges, 0))
    return table
