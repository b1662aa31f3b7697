"""Cutting lineage so that later passes read identical, already computed rows."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame over the stored result.

    Uses ``checkpoint()`` into the session's checkpoint folder when one is set;
    otherwise writes Parquet into a new folder under the warehouse, which a
    cluster shares.  Either survives the loss of an executor, unlike caching.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = f"{root}/tabload/materialized-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)
