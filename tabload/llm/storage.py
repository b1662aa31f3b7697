"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings under which tables are written. The first makes Spark delete a query's shuffle files when it
#: ends, not when the driver next collects garbage. The second bounds the batches that Python gets: each
#: is held several times outside of the heap, and long texts soon fill tens of megabytes.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


class SharedTables:
    """Parquet tables of one job, in a new folder under ``spark.checkpoint.dir``.

    Written tables outlive lost executors and cut lineage. Without that setting,
    as in local tests, they go under the session's warehouse.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
        self.folder = f"{root.rstrip('/')}/tables-{uuid.uuid4().hex}"
        self._count = 0
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once and return a reader of the written rows; its shuffle files go at once."""
        self._count += 1
        path = f"{self.folder}/{self._count:03d}"
        before = {name: self.spark.conf.get(name) for name in _SETTINGS}
        try:
            for name, value in _SETTINGS.items():
                self.spark.conf.set(name, value)
            df.write.option("compression", "zstd").parquet(path)
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def free(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote and that nothing will read again."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
