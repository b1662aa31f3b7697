"""Running traffic totals of each subscriber and day, from a stream of log lines.

Two steps keep them exact whatever is delivered twice, arrives late or stops:

1. A streaming aggregation holds every record seen so far and passes each on in the
   micro-batch that brings it first. Its state lies in RocksDB, so a batch costs
   what it brings, not what came before.
2. :class:`TotalsSink` adds the new records to the totals published before, and writes
   the new totals as a folder of its own. A replayed batch overwrites only that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tabload.operators.records import named_records, record_texts
from tabload.operators.usage import USER_DAY, daily_volumes
from tabload.plans.catalog import delete_folder, subfolders

TOTALS = ("n_records", "upload_total", "download_total")
TOTALS_SCHEMA = "load_no int, day date, userID string, n_records long, upload_total decimal(38,0), download_total decimal(38,0)"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Each traffic record of a stream once, in the batch that brings it first, with its smallest ``load_no`` there."""
    # All rows of a micro-batch have one time, so only a record new in this batch has a single time.
    seen = record_texts(lines, keep=("load_no",)).withColumn("seen_at", F.current_timestamp())
    records = seen.groupBy("record").agg(F.min("load_no").alias("load_no"), F.min("seen_at").alias("first"), F.max("seen_at").alias("last"))
    return named_records(records.where("first = last"), keep=("load_no",))


class TotalsSink:
    """``foreachBatch`` function that publishes the totals which a batch of new records changes.

    Each batch writes ``<folder>/published/batch=<id>``. Every ``summarise_every``
    batches the newest total of each user and day goes to ``<folder>/standing``, so
    that later batches read that and the few batches after it, not the whole history.
    """

    def __init__(self, spark: SparkSession, folder: str, summarise_every: int = 50):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.summarise_every = summarise_every

    def _standing(self, batch_id: int) -> DataFrame | None:
        """The newest total of each user and day before batch ``batch_id``, or ``None`` for the first batch."""
        summary = (batch_id - 1) // self.summarise_every * self.summarise_every if batch_id else 0
        paths = [f"{self.folder}/published/batch={i}" for i in range(summary, batch_id)]
        if summary:
            paths.append(f"{self.folder}/standing/before={summary}")
        if not paths:
            return None
        # Totals only grow in records, so the one with the most is the newest.
        newest = self.spark.read.schema(TOTALS_SCHEMA).parquet(*paths).groupBy(*USER_DAY).agg(F.max(F.struct(*TOTALS)).alias("t"))
        return newest.select(F.lit(None).cast("int").alias("load_no"), *USER_DAY, "t.*")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.summarise_every == 0:
            self._standing(batch_id).write.mode("overwrite").parquet(f"{self.folder}/standing/before={batch_id}")
        # Stored first, as two branches read it and the stream's state should be passed only once.
        arrived = f"{self.folder}/arrived/batch={batch_id}"
        daily_volumes(batch, "load_no").drop("n_unreadable").write.mode("overwrite").parquet(arrived)
        rows = new = self.spark.read.schema(TOTALS_SCHEMA).parquet(arrived)
        standing = self._standing(batch_id)
        if standing is not None:
            met = new.select(F.col("day").alias("d"), F.col("userID").alias("u")).distinct()
            rows = standing.join(met, F.col("day").eqNullSafe(F.col("d")) & (F.col("userID") == F.col("u")), "left_semi").unionByName(new)
        # A user's day has one row per load of the batch, after the total before them.
        so_far = Window.partitionBy(*USER_DAY).orderBy(F.col("load_no").asc_nulls_first())
        totals = rows.select("load_no", *USER_DAY, *[F.sum(c).over(so_far).cast("long" if c == "n_records" else "decimal(38,0)").alias(c) for c in TOTALS])
        totals.where("load_no IS NOT NULL").write.mode("overwrite").parquet(f"{self.folder}/published/batch={batch_id}")
        delete_folder(self.spark, arrived)


def start_daily_totals(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = False,
                       processing_time: str | None = None, summarise_every: int = 50) -> StreamingQuery:
    """Keep the daily totals of a stream of log lines in ``folder``; read them with :func:`published_totals`.

    Lines equal in all seven fields are one record, however far apart they arrive.
    Restarting with the same ``checkpoint`` and ``folder`` goes on where the last run
    stopped, without loss or double counting.
    """
    spark = stream.sparkSession
    sink = TotalsSink(spark, folder, summarise_every)
    writer = first_deliveries(stream).writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A query keeps the settings it was started with.
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every published total: one row per load, day and user for which the load brought new records."""
    batches = subfolders(spark, f"{folder.rstrip('/')}/published")
    return spark.read.schema(TOTALS_SCHEMA).parquet(*batches) if batches else spark.createDataFrame([], TOTALS_SCHEMA)
