"""Daily totals and the limits that loads and searches must not have."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tabload.operators.contains import contains_by_grams
from tabload.operators.keyed import merge_family
from tabload.operators.loads import approx_keys_per_load
from tabload.operators import usage
from tabload.operators.loads import hot_keys
from tabload.operators.usage import daily_usage
from tabload.plans import catalog
from tabload.plans.ingest import ingest_log

LINES = "load_no int, file_path string, line_no long, line string"


def lines(spark, texts, load=1):
    return spark.createDataFrame([(load, "/l", i, t) for i, t in enumerate(texts)], LINES)


def test_daily_usage(spark):
    def rec(time, user, up, down):
        return "\t".join([time, user, "ip", "host", "sp", up, down])

    day = rec("2026-03-04 10:00:00", "u", "5", "7")
    texts = [day, day, day + "\textra", rec("2026-03-04T11:00:00", "u", "1.5", "1"), rec("1772553600000", "u", "9" * 20, "2"), rec("2026-02-30 1", "", "-1", "n/a"), "short\tline"]
    got = {(r.day, r.userID): (r.n_records, int(r.upload_total), int(r.download_total), r.n_unreadable) for r in daily_usage(lines(spark, texts)).collect()}
    assert got == {(date(2026, 3, 4), "u"): (3, 5 + int("9" * 20), 10, 1), (None, ""): (1, 0, 0, 1)}


def test_a_merge_keeps_every_other_column(spark):
    table = spark.createDataFrame([("k", ("a",), ("m",), 7), ("z", ("b",), ("n",), 8)], "row_key string, colfamily struct<userID:string>, _meta struct<x:string>, size int")
    updates = spark.createDataFrame([("k", ("c",)), ("new", ("d",))], "row_key string, colfamily struct<userID:string>")
    got = {r.row_key: (r.colfamily.userID, r._meta and r._meta.x, r.size) for r in merge_family(table, updates).collect()}
    assert got == {"k": ("c", "m", 7), "z": ("b", "n", 8), "new": ("d", None, None)}


def test_every_load_is_reported_and_a_bad_one_can_raise(spark, folder):
    name = "loads_many"
    catalog.create_table_if_absent(spark, name, f"{folder}/t")
    many = spark.range(10_001).selectExpr("int(id) load_no", "'/l' file_path", "1L line_no", "concat(id, '\tu\ti\th\ts\t1\t2') line")
    assert len(ingest_log(spark, many, name).loaded) == 10_001
    before = catalog.table_location(spark, name)
    with pytest.raises(ValueError, match="malformed"):
        ingest_log(spark, lines(spark, ["k\tu\ti\th\ts\t1\t2", "short"]), name, raise_on_failure=True)
    assert catalog.table_location(spark, name) == before and spark.table(name).count() == 10_001


def test_a_load_without_valid_records_is_estimated_as_zero(spark):
    assert [tuple(r) for r in approx_keys_per_load(lines(spark, ["", "short"], 4)).collect()] == [(4, 0, 0.0)]


def test_many_empty_needles(spark):
    rows = spark.createDataFrame([("abc",), ("",), (None,)], "host string")
    needles = spark.range(10_002).selectExpr("id AS watch_id", "IF(id = 0, 'bc', '') AS needle")
    assert contains_by_grams(rows, needles, "host").count() == 2 * 10_001 + 1


def records(spark, rows):
    """Log lines of load 1 from (time, user, host, provider, upload)."""
    texts = ["\t".join([t, u, "192.0.2.1", h, p, up, "x"]) for t, u, h, p, up in rows]
    return spark.createDataFrame([(1, "/l", i, line) for i, line in enumerate([*texts, "short"])], "load_no int, file_path string, line_no long, line string")


def test_sessions_end_after_a_longer_pause(spark):
    rows = [("2026-03-04 10:00:00", "u", "h", "p", "5"), ("2026-03-04T10:30:00.9", "u", "h", "p", "7"), ("2026-03-04 11:00:01", "u", "h", "p", "1"),
            ("2026-03-04 10:00:00", "u", "h", "p", "5"), ("2026-03-04 10:00:00", "u", "h", "p", "n/a"), ("1772589600999", "v", "h", "p", "1"),
            ("2026-02-30 10:00:00", "u", "h", "p", "1"), ("2026-03-04", "u", "h", "p", "1"), ("2026-03-04 25:00:00", "u", "h", "p", "1")]
    got = sorted((r.userID, str(r.session_start), str(r.session_end), r.n_records, int(r.upload_total)) for r in usage.user_sessions(records(spark, rows)).collect())
    assert got == [
        ("u", "2026-03-04 10:00:00", "2026-03-04 10:30:00", 3, 12),
        ("u", "2026-03-04 11:00:01", "2026-03-04 11:00:01", 1, 1),
        ("v", "2026-03-04 10:00:00", "2026-03-04 10:00:00", 1, 1),
    ]


def test_sessions_move_no_more_than_they_need(spark):
    rows = [("2026-03-04 10:00:00", "", "h", "p", "5"), ("2026-03-04 10:00:07", "", "h", "p", "6"), ("2026-03-04 10:00:18", "", "h", "p", "7")]
    lines = records(spark, rows)
    again = lines.withColumn("line", F.concat("line", F.lit("\tmore"))).unionByName(lines.withColumn("line", F.lit(None).cast("string")))
    sessions = usage.user_sessions(lines.unionByName(again), 10)
    assert [(r.userID, str(r.session_start), str(r.session_end), r.n_records, int(r.upload_total)) for r in sorted(sessions.collect())] == [
        ("", "2026-03-04 10:00:00", "2026-03-04 10:00:07", 2, 11), ("", "2026-03-04 10:00:18", "2026-03-04 10:00:18", 1, 7)]
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    # Records are compared as one text, and the times of a session are those of its window.
    assert "hashpartitioning(record#" in plan and "min(at" not in plan and "max(at" not in plan


def test_hosts_are_ranked_by_distinct_users(spark):
    rows = [("t", "u1", "B.example", " p ", "1"), ("t", "u1", "b.example", "p", "1"), ("t", "u2", "a.example", "p", "1"), ("t", "u3", "c.example", "p", "1"),
            ("t", "u4", "C.example", "p", "1"), ("t", "", "d.example", "p", "1"), ("t", "", "", "", "1")]
    got = sorted(map(tuple, usage.top_hosts(records(spark, rows), 3).collect()))
    assert got == [("", 1, "", 0), ("p", 1, "c.example", 2), ("p", 2, "a.example", 1), ("p", 3, "b.example", 1)]


def test_values_at_the_asked_share_are_hot(spark):
    rows = [(str(i), "busy" if i < 10 else f"u{i}", "h" if i % 2 else "H", "", "1") for i in range(1000)]
    got = {(r.key_field, r.row_key): (r.n_records, r.share) for r in hot_keys(records(spark, rows)).collect()}
    assert got == {("userID", "busy"): (10, 0.01), ("hostName", "h"): (500, 0.5), ("hostName", "H"): (500, 0.5), ("serverIP", "192.0.2.1"): (1000, 1),
                   ("spName", ""): (1000, 1), ("uploadTraffic", "1"): (1000, 1), ("downloadTraffic", "x"): (1000, 1)}
