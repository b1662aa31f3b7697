"""Each job with reference SQL gives exactly the rows DuckDB computes from the same tables."""

import decimal

import duckdb
import pytest

from tabload.queries import lines, loads, ranged, streams, table
from tabload.queries.reference_sql import available, reference_sql

TABLES = ["log_lines", "log_files", "keyed_rows", "host_watchlist", "scan_ranges", "erasure_requests"]
MODULES = (lines, table, loads, ranged, streams)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    return v


def duck_rows(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()


#: Jobs that run every load on its own take most of a minute, so they are tested on one folder.
CASES = [(name, variant) for name in available() for variant in ("sf0.001", "odd") if variant == "odd" or not hasattr(ranged, name)]


@pytest.mark.parametrize("name, variant", CASES)
def test_matches_reference_sql(spark, data_dir, name, variant):
    root = f"{data_dir}/{variant}"
    df = job(name)(spark, root)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    cols, rows = duck_rows(root, reference_sql(name))
    want = sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
    assert df.columns == cols
    assert got == want
