"""Physical plan checks: work stays in the JVM, filters reach the scan, no single-task shuffles."""

from tabload.functions.fields import CELL_QUALIFIERS
from tabload.operators.contains import contains_any
from tabload.operators.keyed import merge_family
from tabload.operators.loads import accepted_records, good_load_lines, latest_cells
from tabload.operators.ranges import scan_key_ranges


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_plan_has_no_python_and_pushes_failed_loads(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{root}/log_lines.parquet")
    table = spark.read.parquet(f"{root}/keyed_rows.parquet")
    good, status = good_load_lines(lines)
    assert status is not None and any(r["status"] == "failed" for r in status)
    merged = merge_family(table, latest_cells(accepted_records(good)))
    plan = plan_of(merged)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan
    assert "PushedFilters: [Not(In(load_no" in plan
    assert plan.count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning(row_key" not in plan


def test_range_scan_pushes_bounds_into_the_scan(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = spark.read.parquet(f"{root}/keyed_rows.parquet").select("row_key", "colfamily.hostName")
    ranges = spark.createDataFrame([(1, "1970", "1971")], "range_id long, start_key string, stop_key string")
    plan = plan_of(scan_key_ranges(table, ranges))
    assert "GreaterThanOrEqual(row_key,1970)" in plan and "LessThan(row_key,1971)" in plan


def test_dedup_combines_before_the_shuffle(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    recs = accepted_records(spark.read.parquet(f"{root}/log_lines.parquet"))
    plan = plan_of(latest_cells(recs))
    assert "partial_max" in plan
    assert "ReadSchema: struct<load_no:int,file_path:string,line_no:bigint,line:string>" in plan
    assert len(CELL_QUALIFIERS) == 6


def test_a_thousand_needles_and_ranges_need_no_nested_loop(spark):
    hosts = spark.range(3000).selectExpr("concat('www.', hex(id * 7919 % 100003), '.example') AS host")
    needles = spark.range(1000).selectExpr("id AS watch_id", "concat('www.', hex(id * 7919 % 100003), '.') AS needle")
    found = contains_any(hosts, needles, "host")
    assert "NestedLoop" not in plan_of(found)
    assert found.count() == 1000 and found.where("host <> concat('www.', hex(watch_id * 7919 % 100003), '.example')").isEmpty()
    table = spark.range(3000).selectExpr("lpad(id, 5, '0') AS row_key", "id AS n")
    ranges = spark.range(1000).selectExpr("id AS range_id", "lpad(id * 2, 5, '0') AS start_key", "lpad(id * 2 + 2, 5, '0') AS stop_key")
    scanned = scan_key_ranges(table, ranges)
    assert "NestedLoop" not in plan_of(scanned)
    assert [(r.range_id, r.n) for r in scanned.collect()] == [(n // 2, n) for n in range(2000)]
