"""Streaming ingest of log lines or raw log files into a keyed table.

Each micro-batch is handled by :class:`KeyedTableSink` through
``foreachBatch``:

1. Lines are split and classified; malformed ones are written to the
   quarantine folder as ``stream=<id>/batch=<id>``. A replayed batch overwrites
   its own folder only, so no line is lost or held twice.
2. The batch's valid records are reduced to the last record per row key by
   write position, with map-side combining, and stored under the table's home.
3. Every ``merge_every`` batches, :func:`merge_updates` merges what is stored
   into the table in one rewrite. The table keeps, in a ``_write_pos`` column,
   the position of the record that set each row's cells, and a record only
   replaces cells written at an earlier position.

Because the merge keeps the greatest position, the final table does not
depend on micro-batch boundaries, on the order files arrive in, or on a batch
being applied twice after a restart; the streaming checkpoint makes sure no
input is skipped.  Each table version is written in key order and switched in
atomically, as for batch loads.  Only one process at a time may write a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabload.functions.fields import CELL_QUALIFIERS
from tabload.operators.keyed import KEY, POSITION_COLUMN, WRITE_FAMILY, last_written, merge_family
from tabload.operators.records import loadable_records, quarantined_lines
from tabload.plans.catalog import delete_folder, ensure_column, set_table_properties, subfolders, table_home, table_properties, write_version
from tabload.sources.files import file_lines
from tabload.sources.tables import spread

# Write positions: records later in these columns win.
LINE_POSITION = ("load_no", "file_path", "line_no")
FILE_POSITION = ("arrived_at", "file_path", "line_no")
_POSITION_TYPES = {"load_no": "int", "arrived_at": "timestamp", "file_path": "string", "line_no": "bigint"}

#: Table property, followed by a stream's id, that holds its last merged batch.
MERGED_PROPERTY = "tabload.merged."

#: Update folders that this process wrote, by table home, stream and batch.
_own_updates: dict[tuple[str, str, int], str] = {}

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("load_no", T.IntegerType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("compression", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)


# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str,
                    max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Log lines (load_no, file_path, line_no, line) arriving as Parquet files in a folder."""
    return _parquet_stream(spark, folder, LOG_LINES_SCHEMA, glob, max_files_per_trigger)


def file_row_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log files as rows (file_path, arrived_at, compression, content) arriving in a folder."""
    return _parquet_stream(spark, folder, LOG_FILES_SCHEMA, glob, max_files_per_trigger)


def landing_file_stream(spark: SparkSession, folder: str, glob: str = "*",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw files landing in a folder, as file rows, read with Spark's binary file source.

    ``arrived_at`` is the file's modification time and ``compression`` follows
    the ``.gz`` suffix.  Spark's file listing already ignores names starting
    with ``_`` or ``.``; the sink drops them again for sources that do not.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(folder)
    return raw.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("arrived_at"),
        F.when(F.col("path").endswith(".gz"), F.lit("gzip")).otherwise(F.lit("none")).alias("compression"),
        "content",
    )


def _updates_folder(spark: SparkSession, table: str) -> str:
    return f"{table_home(spark, table)}/_updates"


def _merged_batches(spark: SparkSession, table: str) -> dict[str, int]:
    """The last merged batch of each stream that writes to ``table``."""
    found = table_properties(spark, table).items()
    return {k.removeprefix(MERGED_PROPERTY): int(v) for k, v in found if k.startswith(MERGED_PROPERTY)}


def merge_updates(spark: SparkSession, table: str, family: str = WRITE_FAMILY) -> None:
    """Merge all stored updates of streams into ``table``, in one rewrite of the table.

    Call it after a finite run that merges less often than every batch. Stopped
    half-way, it leaves the table readable and can be run again. Merged updates that
    this process wrote are deleted.
    """
    folder = _updates_folder(spark, table)
    if not any(subfolders(spark, stream) for stream in subfolders(spark, folder)):
        return  # no stream has written to this table, or all is merged
    waiting = spark.read.parquet(folder)
    for stream, batch in _merged_batches(spark, table).items():
        waiting = waiting.where((F.col("stream") != stream) | (F.col("batch") > batch))
    newest = {r["stream"]: r["batch"] for r in waiting.groupBy("stream").agg(F.max("batch").alias("batch")).collect()}
    if newest:
        updates = last_written(waiting, KEY, [POSITION_COLUMN], [family, POSITION_COLUMN])
        write_version(spark, table, merge_family(spark.table(table), updates, family, position=POSITION_COLUMN))
        set_table_properties(spark, table, {MERGED_PROPERTY + stream: str(batch) for stream, batch in newest.items()})
    home, merged = table_home(spark, table), _merged_batches(spark, table)
    for key in [k for k in _own_updates if k[0] == home and k[2] <= merged.get(k[1], -1)]:
        delete_folder(spark, _own_updates.pop(key))


class KeyedTableSink:
    """``foreachBatch`` function that quarantines and upserts one micro-batch.

    ``lines_of`` turns the batch into lines carrying the ``position`` columns
    and ``line``.  A table takes positions of one kind only.
    """

    def __init__(self, spark: SparkSession, table: str, quarantine_path: str,
                 position: Sequence[str], lines_of=None, family: str = WRITE_FAMILY,
                 source_key: Sequence[str] = ("file_path", "line_no"), merge_every: int = 1):
        self.spark = spark
        self.table = table
        self.quarantine_path = quarantine_path.rstrip("/")
        self.position = tuple(position)
        self.lines_of = lines_of or (lambda df: df)
        self.family = family
        self.source_key = tuple(source_key)
        self.merge_every = merge_every
        self._own_id = f"direct-{uuid.uuid4().hex}"
        ensure_column(spark, table, POSITION_COLUMN, "struct<" + ",".join(f"{c}:{_POSITION_TYPES[c]}" for c in self.position) + ">")
        held = spark.table(table).schema[POSITION_COLUMN].dataType.names
        if held != list(self.position):
            raise ValueError(f"{table} orders its records by {held}, so a stream ordered by {list(self.position)} cannot write to it")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The id that Spark keeps in the checkpoint, so it outlives restarts.
        stream = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or self._own_id
        part = f"stream={stream}/batch={batch_id}"
        lines = self.lines_of(spread(batch, by=self.source_key)).persist()
        quarantined_lines(lines, keep=self.position).write.mode("overwrite").parquet(f"{self.quarantine_path}/{part}")
        recs = loadable_records(lines, keep=self.position)
        last = last_written(recs, "time", self.position, CELL_QUALIFIERS + self.position)
        updates = last.select(
            F.col("time").alias(KEY),
            F.struct(*CELL_QUALIFIERS).alias(self.family),
            F.struct(*[F.col(c).cast(_POSITION_TYPES[c]).alias(c) for c in self.position]).alias(POSITION_COLUMN),
        )
        path = f"{_updates_folder(self.spark, self.table)}/{part}"
        updates.write.mode("overwrite").parquet(path)
        _own_updates[table_home(self.spark, self.table), stream, batch_id] = path
        lines.unpersist()
        if batch_id - _merged_batches(self.spark, self.table).get(stream, -1) >= self.merge_every:
            merge_updates(self.spark, self.table, self.family)


def _start(stream: DataFrame, sink: KeyedTableSink, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_line_ingest(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str,
                      quarantine_path: str, available_now: bool = False,
                      processing_time: str | None = None, merge_every: int = 1) -> StreamingQuery:
    """Continuously load a stream of log lines into ``table``.

    Records compete by (load_no, file_path, line_no); malformed lines go to
    ``quarantine_path``.  Restarting with the same ``checkpoint`` resumes
    without skipping or double-applying input.  The table is rewritten every
    ``merge_every`` micro-batches; after a finite run, :func:`merge_updates`
    merges the rest.
    """
    sink = KeyedTableSink(spark, table, quarantine_path, LINE_POSITION, merge_every=merge_every)
    return _start(stream, sink, checkpoint, available_now, processing_time)


def start_file_ingest(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str,
                      quarantine_path: str, available_now: bool = False,
                      processing_time: str | None = None, merge_every: int = 1) -> StreamingQuery:
    """Continuously load a stream of raw log files (one row per file) into ``table``.

    Marker and hidden files are skipped and gzip content is decompressed.
    Records compete by (arrived_at, file_path, line_no), so a file that lands
    late still loses to files that arrived after it.  ``merge_every`` works as in
    :func:`start_line_ingest`.
    """
    sink = KeyedTableSink(
        spark, table, quarantine_path, FILE_POSITION,
        lines_of=lambda files: file_lines(files, keep=("arrived_at",)),
        source_key=("file_path",), merge_every=merge_every,
    )
    return _start(stream, sink, checkpoint, available_now, processing_time)
