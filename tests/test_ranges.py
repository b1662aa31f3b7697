"""Key-range scans and region split points against brute force."""

import random

from tabload.operators.ranges import MAX_LITERAL_RANGES, scan_key_ranges, split_points


def utf8_key(s):
    return s.encode("utf-8")


def brute_scan(keys, ranges):
    out = []
    for rid, start, stop in ranges:
        for k in sorted(keys, key=utf8_key):
            if start is not None and stop is not None and start == stop:
                hit = k == start
            else:
                hit = (start is None or utf8_key(k) >= utf8_key(start)) and (stop is None or utf8_key(k) < utf8_key(stop))
            if hit:
                out.append((rid, k))
    return sorted(out, key=lambda x: (x[0], utf8_key(x[1])))


KEYS = ["10", "9", "Z", "a", "é", "～", "😀", "1970-01-01 08:00:00", "1970", "19700", "time", "timf", "2026-03-05"]
RANGES = [
    (1, "1", "2"),
    (2, None, "Z"),
    (3, "a", None),
    (4, "1970", "1971"),
    (5, "1970-01-01 08:00:00", "1970-01-01 08:00:00"),
    (6, "2026-03-20", "2026-03-19"),
    (7, "time", "timf"),
    (8, None, None),
]


def test_scan_ranges_literal_path(spark):
    table = spark.createDataFrame([(k, i) for i, k in enumerate(KEYS)], "row_key string, v int")
    ranges = spark.createDataFrame(RANGES, "range_id long, start_key string, stop_key string")
    got = [(r["range_id"], r["row_key"]) for r in scan_key_ranges(table, ranges).collect()]
    assert got == brute_scan(KEYS, RANGES)


def test_scan_ranges_join_path(spark):
    rng = random.Random(7)
    keys = sorted({"".join(rng.choice("0123456789:- Tabz") for _ in range(rng.randint(1, 6))) for _ in range(400)})
    ranges = []
    for rid in range(MAX_LITERAL_RANGES + 10):
        a, b = rng.choice(keys + [None]), rng.choice(keys + [None])
        ranges.append((rid, a, b))
    ranges.append((999, keys[3], keys[3]))
    table = spark.createDataFrame([(k,) for k in keys], "row_key string")
    rdf = spark.createDataFrame(ranges, "range_id long, start_key string, stop_key string")
    got = [(r["range_id"], r["row_key"]) for r in scan_key_ranges(table, rdf).collect()]
    assert got == brute_scan(keys, ranges)


def test_scan_ranges_bucket_path(spark):
    rng = random.Random(11)
    keys = sorted({"".join(rng.choice("0123456789:- Tabzé") for _ in range(rng.randint(1, 6))) for _ in range(600)})
    ranges = [(rid, rng.choice(keys + [None, "0", "zz"]), rng.choice(keys + [None, "5", "é"])) for rid in range(40)]
    ranges += [(900, keys[5], keys[5]), (901, "zzz", "zzz"), (902, None, None), (903, keys[9], keys[2])]
    table = spark.createDataFrame([(k, len(k)) for k in keys], "row_key string, n int")
    rdf = spark.createDataFrame(ranges, "range_id long, start_key string, stop_key string")
    got = [(r["range_id"], r["row_key"]) for r in scan_key_ranges(table, rdf, max_literal=0).collect()]
    assert got == brute_scan(keys, ranges)


def test_split_points_exact_ranks(spark):
    rng = random.Random(3)
    keys = list({"".join(rng.choice("019aZé😀") for _ in range(rng.randint(1, 5))) for _ in range(3000)})
    n = len(keys)
    df = spark.createDataFrame([(k,) for k in keys], "row_key string").repartition(5)
    got = [(r["region_no"], r["split_key"]) for r in split_points(df, 16).collect()]
    ordered = sorted(keys, key=utf8_key)
    assert [g[0] for g in got] == list(range(1, 16))
    for i, key in got:
        below = ordered.index(key)
        assert abs(below - i * n / 16) <= max(1, n / 100)
    assert [utf8_key(k) for _, k in got] == sorted(utf8_key(k) for _, k in got)


def test_split_points_on_table(spark, data_dir):
    from tabload.queries.table import row_key_split_points

    root = f"{data_dir}/sf0.01"
    keys = sorted((r["row_key"] for r in spark.read.parquet(f"{root}/keyed_rows.parquet").collect()), key=utf8_key)
    got = row_key_split_points(spark, root).collect()
    assert len(got) == 15
    for r in got:
        assert abs(keys.index(r["split_key"]) - r["region_no"] * len(keys) / 16) <= max(1, len(keys) / 100)
