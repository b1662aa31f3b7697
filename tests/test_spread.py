"""Row keys with a hash prefix."""

from collections import Counter

from tabload.operators.keyed import in_key_order
from tabload.operators.spread import scan_spread_rows, spread_rows
from tabload.queries.table import spread_row_keys


def test_stored_table_keeps_its_rows_and_spreads_evenly(spark, data_dir):
    got = spread_row_keys(spark, f"{data_dir}/sf0.1").select("stored_key", "row_key").collect()
    keys = [r.row_key for r in spark.read.parquet(f"{data_dir}/sf0.1/keyed_rows.parquet").select("row_key").collect()]
    assert sorted(r.row_key for r in got) == sorted(keys)
    assert all(r.stored_key[3:] == r.row_key and r.stored_key[2] == "-" for r in got)
    buckets = [r.stored_key[:2] for r in sorted(got, key=lambda r: r.row_key.encode())]
    counts = Counter(buckets[:1600])
    for i, new in enumerate(buckets[1600:]):
        assert len(counts) == 16 and 40 <= min(counts.values()) and max(counts.values()) <= 180
        counts[buckets[i]] -= 1
        counts[new] += 1


def test_scans_return_the_same_rows_in_the_same_order(spark, folder):
    table = spark.createDataFrame([(k, i) for i, k in enumerate(["10", "9", "a", "Z", "é", "界", "", "a b", "2026-01-01"])], "row_key string, n int")
    spread_rows(table, 3).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    for start, stop in ((None, None), ("10", "a"), ("9", None), (None, "Z"), ("a", "a"), ("b", "a")):
        expected = [r for r in in_key_order(table).orderBy("row_key").collect() if (start is None or r.row_key.encode() >= start.encode()) and (stop is None or r.row_key.encode() < stop.encode())]
        assert scan_spread_rows(rows, start, stop, 3).drop("stored_key").collect() == expected
