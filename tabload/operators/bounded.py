"""Small-side handling with an explicit size check.

A side is only broadcast, or brought to the driver, after counting it against
a bound; beyond the bound the caller falls back to a shuffle-based plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds for sides that are broadcast or collected.  Each is far below
# what a driver or executor holds comfortably.
MAX_COLLECTED_ROWS = 10_000
MAX_BROADCAST_ROWS = 1_000_000


def collect_if_small(df: DataFrame, max_rows: int = MAX_COLLECTED_ROWS):
    """Rows of ``df`` if it has at most ``max_rows`` rows, else ``None``."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its row count is within ``max_rows``.

    Otherwise it is returned unmarked, so the join shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
