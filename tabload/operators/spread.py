"""Row keys with a hash prefix, so that new rows spread over all regions of a key-value store.

Row keys are times, so without a prefix every new row falls into the last region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabload.operators.keyed import KEY

STORED_KEY = "stored_key"


def stored_key(key: Column, buckets: int = 16) -> Column:
    """``key`` after two digits for its bucket and a dash; a key always has the same bucket."""
    if not 0 < buckets <= 100:
        raise ValueError("there can be 1 to 100 buckets")
    return F.concat(F.lpad(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), 2, "0"), F.lit("-"), key)


def spread_rows(table: DataFrame, buckets: int = 16) -> DataFrame:
    """``table`` with ``stored_key`` in front, range partitioned and sorted by it for ordered files."""
    rows = table.select(stored_key(F.col(KEY), buckets).alias(STORED_KEY), "*")
    return rows.repartitionByRange(STORED_KEY).sortWithinPartitions(STORED_KEY)


def scan_spread_rows(rows: DataFrame, start: str | None = None, stop: str | None = None, buckets: int = 16) -> DataFrame:
    """Rows with ``start`` <= ``row_key`` < ``stop``, in key order; a bound of None is open.

    Each bucket is one range of stored keys, which reaches the Parquet reader and skips
    all others.
    """
    anywhere = F.lit(False)
    for b in range(buckets):
        low, high = f"{b:02d}-{start or ''}", f"{b:02d}." if stop is None else f"{b:02d}-{stop}"
        anywhere = anywhere | (F.col(STORED_KEY) >= low) & (F.col(STORED_KEY) < high)
    return rows.where(anywhere).orderBy(KEY)
