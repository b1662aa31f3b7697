"""Tab splitting, field extraction and substring matching on hand-made lines."""

import pytest
from pyspark.sql import functions as F

from tabload.functions.fields import defect_reason, field_at, tab_fields
from tabload.operators.contains import filter_contains
from tabload.operators.records import extract_field, named_records, record_texts, short_lines, split_fields, traffic_records

SPLITS = [
    ("adsfsf\tqerwrw", ["adsfsf", "qerwrw"]),
    ("a\t\tb", ["a", "", "b"]),
    ("\ta", ["", "a"]),
    ("a\tb\t\t", ["a", "b"]),
    ("abc", ["abc"]),
    ("", [""]),
    ("\t\t", []),
    ("\t\t\t\t\t\t", []),
    (" \t", [" "]),
    ("t\t\"u\ti\"\th", ["t", '"u', 'i"', "h"]),
    ("x \ty", ["x ", "y"]),
    ("é\t😀\t", ["é", "😀"]),
]


def test_split_matches_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLITS], "line string")
    got = [r["f"] for r in df.select(tab_fields("line").alias("f")).collect()]
    assert got == [want for _, want in SPLITS]


def test_split_fields_rows(spark):
    rows = [("f", i + 1, s) for i, (s, _) in enumerate(SPLITS)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = sorted(tuple(r) for r in split_fields(df).collect())
    want = sorted(("f", i + 1, p, v) for i, (_, fs) in enumerate(SPLITS) for p, v in enumerate(fs))
    assert got == want


def test_field_at_and_error(spark):
    df = spark.createDataFrame([(["adsfsf", "qerwrw"],)], "f array<string>")
    assert df.select(field_at("f", 1).alias("x")).first()["x"] == "qerwrw"
    bad = spark.createDataFrame([(["abc"],)], "f array<string>")
    with pytest.raises(Exception, match="no field at index 1"):
        bad.select(field_at("f", 1).alias("x")).collect()


def test_extract_field_fails_even_when_counted(spark):
    df = spark.createDataFrame([("p", 1, "a\tb"), ("p", 2, "\t\t")], "file_path string, line_no long, line string")
    with pytest.raises(Exception, match="no field at index 1"):
        extract_field(df, 1).count()
    ok = spark.createDataFrame([("p", 1, "a\tb"), ("p", 2, "c\t\td")], "file_path string, line_no long, line string")
    assert [r["field"] for r in extract_field(ok, 1).orderBy("line_no").collect()] == ["b", ""]


def test_contains_is_literal_and_case_sensitive(spark):
    df = spark.createDataFrame([("qq.com123",), ("qqxcom.example",), ("WWW.QQ.COM",)], "h string")
    assert [r["h"] for r in filter_contains(df, "h", "qq.com").collect()] == ["qq.com123"]


def test_defect_reasons(spark):
    long_key = "k" * 32767
    too_long = "界" * 11000
    lines = [
        "t\tu\ti\th\ts\t1\t2",
        "t\tu\ti\th\ts\t1\t2\tx",
        "t\tu\ti\th\ts\t1\t",
        "",
        "\tu\ti\th\ts\t1\t2",
        f"{long_key}\tu\ti\th\ts\t1\t2",
        f"{long_key}k\tu\ti\th\ts\t1\t2",
        f"{too_long}\tu\ti\th\ts\t1\t2",
        "t\tu\ti\th\ts\t1\t\tx",
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r["r"] for r in df.select(defect_reason(tab_fields("line")).alias("r")).collect()]
    assert got == [None, None, "short_line", "short_line", "empty_key", None, "key_too_long", "key_too_long", None]


def test_records_keep_values_verbatim(spark):
    rows = [
        (1, "f", 1, "t\t\ti\th\ts\t007\tn/a"),
        (1, "f", 2, "t\tu\ti\th\ts\t1\t\tx"),
        (1, "f", 3, "time\tuserID\tserverIP\thostName\tspName\tuploadTraffic\tdownloadTraffic"),
        (1, "f", 4, "a\tb"),
    ]
    df = spark.createDataFrame(rows, "load_no int, file_path string, line_no long, line string")
    got = traffic_records(df).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == [1, 2, 3]
    assert got[0]["userID"] == "" and got[0]["uploadTraffic"] == "007" and got[0]["downloadTraffic"] == "n/a"
    assert got[1]["downloadTraffic"] == ""
    assert got[2]["time"] == "time"
    short = short_lines(df).collect()
    assert [(r["line_no"], r["n_fields"]) for r in short] == [(4, 2)]


def test_records_are_the_same_after_being_texts(spark):
    texts = [None, "", "\t" * 8, "a\tb", "a\tb\tc\td\te\tf\t", "a\tb\tc\td\te\tf\tg", "a\tb\tc\td\te\tf\tg\t\t", "a\tb\tc\td\te\tf\tg\th", "\t\t\t\t\t\t\tx", "\t\tc\t\t\t\t \t"]
    df = spark.createDataFrame([(1, "f", i, t) for i, t in enumerate(texts)], "load_no int, file_path string, line_no long, line string")
    want = traffic_records(df, keep=("line_no",)).orderBy("line_no").collect()
    assert [r.line_no for r in want] == [5, 6, 7, 8, 9]
    records = record_texts(df, keep=("line_no",))
    assert named_records(records, keep=("line_no",)).orderBy("line_no").collect() == want
    assert records.select("record").distinct().count() == 3


def test_key_order_is_unsigned_bytes(spark):
    keys = ["a", "9", "😀", "Z", "10", "～", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r["k"] for r in df.orderBy("k").collect()] == ["10", "9", "Z", "a", "é", "～", "😀"]
    assert [r["k"] for r in df.orderBy(F.col("k").cast("binary")).collect()] == ["10", "9", "Z", "a", "é", "～", "😀"]


def test_string_checks_agree_with_split(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tabload.functions.fields import field_count, has_record_fields, line_defect_reason

    alphabet = st.sampled_from(["\t", "a", " ", "é", "界", '"', "\r", "0"])
    collected = []

    @settings(max_examples=300, deadline=None)
    @given(st.lists(alphabet, max_size=20).map("".join))
    def gather(line):
        collected.append(line)

    gather()
    collected += ["", "\t", "\t" * 6, "a\t" * 6 + "b", "\t" + "a\t" * 6, "界" * 11000 + "\t" * 6 + "x"]
    df = spark.createDataFrame([(s,) for s in collected], "line string")
    rows = df.select(
        field_count(tab_fields("line")).alias("a"),
        has_record_fields("line").alias("b"),
        defect_reason(tab_fields("line")).alias("c"),
        line_defect_reason("line").alias("d"),
    ).collect()
    assert all((r["a"] >= 7) == r["b"] and r["c"] == r["d"] for r in rows)


def test_gram_matching_equals_broadcast_matching(spark):
    from tabload.operators.contains import contains_any

    hosts = ["www.qq.com", "qq.com123", "WWW.QQ.COM", "qqxcom.example", "müsik.example", "müsik.test",
             "cdn1 .x", "cdn1.x", "a", "", None, "视频.example", "api_v2.test", "x.test.example"]
    # needles are made up for the test; they cover short, empty and non-Latin cases
    needles = ["qq.com", "QQ", "q", "", "müsik", "müsik", "cdn1 ", "视频", "api_", ".test", "a", "zz", "m"]
    rows = spark.createDataFrame([(i, h) for i, h in enumerate(hosts)], "rid int, host string")
    nd = spark.createDataFrame([(100 + i, n) for i, n in enumerate(needles)], "watch_id long, needle string")
    small = sorted(tuple(r) for r in contains_any(rows, nd, "host").collect())
    grams = sorted(tuple(r) for r in contains_any(rows, nd, "host", max_broadcast=2).collect())
    brute = sorted((100 + j, i, h) for i, h in enumerate(hosts) for j, n in enumerate(needles) if h is not None and n in h)
    assert small == brute
    assert grams == brute


def test_gram_matching_on_log_records(spark, data_dir):
    from tabload.operators.contains import contains_any
    from tabload.operators.records import traffic_records

    root = f"{data_dir}/sf0.001"
    recs = traffic_records(spark.read.parquet(f"{root}/log_lines.parquet"), keep=("file_path", "line_no"))
    rows = recs.select("file_path", "line_no", "hostName")
    needles = spark.read.parquet(f"{root}/host_watchlist.parquet")
    a = sorted(tuple(r) for r in contains_any(rows, needles, "hostName").collect())
    b = sorted(tuple(r) for r in contains_any(rows, needles, "hostName", max_broadcast=0).collect())
    assert a == b and len(a) > 0


def test_strict_arity_and_key_checks(spark):
    from tabload.operators.keyed import assign_row_key
    from tabload.operators.records import check_record_arity

    schema = "file_path string, line_no long, line string"
    good = spark.createDataFrame([("f", 1, "t\tu\ti\th\ts\t1\t2"), ("f", 2, "t\tu\ti\th\ts\t1\t2\tx")], schema)
    assert check_record_arity(good).count() == 2
    bad = spark.createDataFrame([("f", 1, "t\tu\ti\th\ts\t1\t2"), ("f", 9, "t\tu\ti\th\ts\t1\t")], schema)
    with pytest.raises(Exception, match="fewer than 7 fields: f:9"):
        check_record_arity(bad).select("file_path").collect()

    keys = spark.createDataFrame([("k" * 32767,)], "time string")
    assert assign_row_key(keys).columns == ["row_key"] and assign_row_key(keys).count() == 1
    for key in ("", "k" * 32768):
        with pytest.raises(Exception, match="row key is empty or longer"):
            assign_row_key(spark.createDataFrame([(key,)], "time string")).count()
