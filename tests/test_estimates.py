"""Distinct-key estimates stay within 5% of the exact count, also with a hot key."""

import duckdb

from tabload.operators.loads import approx_keys_per_load

LINES = "load_no int, file_path string, line_no long, line string"


def test_estimate_with_hot_key(spark):
    rows = []
    for load in (1, 2, 3):
        n = 20000 * load
        for i in range(n):
            key = "1970-01-01 08:00:00" if i % 10 == 0 else f"2026-03-{load:02d} {i:08d}"
            rows.append((load, f"/l/{load}", i + 1, f"{key}\tu\ti\th\ts\t1\t2"))
        rows.append((load, f"/l/{load}", n + 1, ""))
    df = spark.createDataFrame(rows, LINES)
    got = {r["load_no"]: r for r in approx_keys_per_load(df).collect()}
    for load in (1, 2, 3):
        n = 20000 * load
        exact = n - n // 10 + 1
        assert got[load]["n_records"] == n
        assert abs(got[load]["est_keys"] - exact) / exact <= 0.05


def test_estimate_on_table(spark, data_dir):
    from tabload.queries.lines import approx_distinct_row_keys

    root = f"{data_dir}/sf0.01"
    exact = duckdb.sql(
        f"""
        WITH s AS (
          SELECT load_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                               ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
          FROM '{root}/log_lines.parquet')
        SELECT load_no, count(*) AS n, count(DISTINCT f[1]) AS d FROM s
        WHERE len(f) >= 7 AND f[1] <> '' AND strlen(f[1]) <= 32767 GROUP BY load_no
        """
    ).fetchall()
    got = {r["load_no"]: r for r in approx_distinct_row_keys(spark, root).collect()}
    assert set(got) == {r[0] for r in exact}
    for load, n, d in exact:
        assert got[load]["n_records"] == n
        assert abs(got[load]["est_keys"] - d) / d <= 0.05
