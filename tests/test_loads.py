"""Loads applied in sequence to a small keyed table, including failed loads."""

import pytest
from pyspark.sql import functions as F

from tabload.operators.keyed import DEFAULT_FAMILIES, flatten_table
from tabload.operators.loads import failed_load_gaps as find_gaps
from tabload.plans import catalog
from tabload.plans.ingest import ingest_log, ingest_with_quarantine
from tabload.queries.loads import failed_load_gaps

LINES = "load_no int, file_path string, line_no long, line string"


def rec(time, user):
    return f"{time}\t{user}\t192.0.2.1\thost.example\tsp\t1\t2"


def state(spark, name):
    rows = flatten_table(spark.table(name)).collect()
    return {r["row_key"]: r["userID"] for r in rows}


def test_sequence_of_loads(spark, folder):
    name = "loads_seq"
    assert catalog.create_table_if_absent(spark, name, f"{folder}/t")

    def load(n, recs):
        return spark.createDataFrame([(n, f"/l/{n}.log", i + 1, line) for i, line in enumerate(recs)], LINES)

    ingest_log(spark, load(1, [rec("t1", "b"), rec("t2", "c"), rec("t1", "a")]), name)
    assert state(spark, name) == {"t1": "a", "t2": "c"}
    ingest_log(spark, load(2, [rec("t2", "b"), rec("t3", "d")]), name)
    assert state(spark, name) == {"t1": "a", "t2": "b", "t3": "d"}
    ingest_log(spark, load(2, [rec("t2", "b"), rec("t3", "d")]), name)
    assert state(spark, name) == {"t1": "a", "t2": "b", "t3": "d"}
    assert not catalog.create_table_if_absent(spark, name, f"{folder}/other", {"x": ("y",)})
    assert state(spark, name) == {"t1": "a", "t2": "b", "t3": "d"}
    before = catalog.table_location(spark, name)
    out = ingest_log(spark, load(5, [rec("t4", "e"), "short\tline"]), name)
    assert out.failed == [5]
    assert state(spark, name) == {"t1": "a", "t2": "b", "t3": "d"}
    assert catalog.table_location(spark, name) == before
    ingest_log(spark, load(6, [rec("t1", "")]), name)
    assert state(spark, name) == {"t1": "", "t2": "b", "t3": "d"}


def test_several_loads_in_one_call_follow_load_order(spark, folder):
    name = "loads_multi"
    catalog.create_table_if_absent(spark, name, f"{folder}/t")
    rows = [
        (2, "/l/b.log", 1, rec("k", "second")),
        (1, "/l/z.log", 9, rec("k", "first")),
        (3, "/l/a.log", 1, rec("k", "third-failed")),
        (3, "/l/a.log", 2, ""),
        (2, "/l/a.log", 5, rec("j", "a-before-b")),
        (2, "/l/b.log", 2, rec("j", "b-wins")),
    ]
    out = ingest_log(spark, spark.createDataFrame(rows, LINES), name)
    assert out.failed == [3] and out.loaded == [1, 2]
    assert state(spark, name) == {"k": "second", "j": "b-wins"}


def test_other_families_survive_and_missing_family_fails(spark, folder):
    name = "loads_fams"
    catalog.create_table_if_absent(spark, name, f"{folder}/t", DEFAULT_FAMILIES)
    seed = spark.createDataFrame(
        [("k", None, ("lbl", "src")), ("m", ("u0", "s", "h", "p", "1", "2"), None)],
        "row_key string, colfamily struct<userID:string,serverIP:string,hostName:string,spName:string,"
        "uploadTraffic:string,downloadTraffic:string>, tags struct<label:string,source:string>",
    )
    catalog.write_version(spark, name, seed)
    ingest_log(spark, spark.createDataFrame([(1, "/l", 1, rec("k", "u1"))], LINES), name)
    rows = {r["row_key"]: r for r in flatten_table(spark.table(name)).collect()}
    assert rows["k"]["userID"] == "u1" and rows["k"]["tags_label"] == "lbl"
    assert rows["m"]["userID"] == "u0" and rows["m"]["tags_label"] is None

    catalog.create_table_if_absent(spark, "loads_nofam", f"{folder}/n", {"other": ("a",)})
    with pytest.raises(ValueError, match="colfamily"):
        ingest_log(spark, spark.createDataFrame([(1, "/l", 1, rec("k", "u1"))], LINES), "loads_nofam")


def test_quarantine_keeps_everything_accounted(spark, folder):
    name = "loads_quarantine"
    catalog.create_table_if_absent(spark, name, f"{folder}/t")
    rows = [
        (1, "/l", 1, rec("k", "a")),
        (1, "/l", 2, ""),
        (1, "/l", 3, "\t\t\t\t\t\t"),
        (1, "/l", 4, rec("", "x")),
        (2, "/l2", 1, rec("k", "b")),
        (2, "/l2", 2, rec("界" * 11000, "y")),
    ]
    side = ingest_with_quarantine(spark, spark.createDataFrame(rows, LINES), name)
    got = sorted((r["line_no"], r["file_path"], r["reason"], r["n_fields"]) for r in side.collect())
    assert got == [
        (2, "/l", "short_line", 1),
        (2, "/l2", "key_too_long", 7),
        (3, "/l", "short_line", 0),
        (4, "/l", "empty_key", 7),
    ]
    assert state(spark, name) == {"k": "b"}


def test_load_is_deterministic_across_partitionings(spark, data_dir, folder):
    root = f"{data_dir}/sf0.01"
    results = []
    for parts, max_bytes in (("3", "64k"), ("17", "8m")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        try:
            name = f"loads_det_{parts}"
            catalog.register_table(spark, name, f"{root}/keyed_rows.parquet", f"{folder}/{parts}")
            ingest_log(spark, spark.read.parquet(f"{root}/log_lines.parquet"), name)
            results.append(sorted(tuple(r) for r in flatten_table(spark.table(name)).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]


def test_written_files_are_sorted_with_disjoint_ranges(spark, data_dir, folder):
    root = f"{data_dir}/sf0.01"
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1500")
    try:
        name = "loads_layout"
        catalog.register_table(spark, name, f"{root}/keyed_rows.parquet", f"{folder}/t")
        ingest_log(spark, spark.read.parquet(f"{root}/log_lines.parquet"), name)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    path = catalog.table_location(spark, name)
    per_file = (
        spark.read.parquet(path)
        .select(F.input_file_name().alias("f"), "row_key")
        .collect()
    )
    files = {}
    for r in per_file:
        files.setdefault(r["f"], []).append(r["row_key"])
    assert len(files) > 1
    spans = []
    for keys in files.values():
        assert keys == sorted(keys)
        spans.append((keys[0], keys[-1]))
    spans.sort()
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi < lo


def test_empty_input_creates_empty_table(spark, folder):
    name = "loads_empty"
    out = ingest_log(spark, spark.createDataFrame([], LINES), name, home=f"{folder}/t")
    assert out.loaded == [] and out.failed == []
    assert spark.catalog.tableExists(name)
    assert spark.table(name).count() == 0
    assert spark.table(name).columns == ["row_key", "colfamily", "tags"]


def test_gaps_of_failed_loads_are_found_in_two_passes_over_the_records(spark, folder):
    cells = "struct<userID: string, serverIP: string, hostName: string, spName: string, uploadTraffic: string, downloadTraffic: string>"
    held = tuple(rec("", "a").split("\t")[1:])
    stored = [("kept", held, None), ("tagged", None, ("x", "y")), ("null", (None, *held[1:]), None), ("unasked", held, None)]
    spark.createDataFrame(stored, f"row_key string, colfamily {cells}, tags struct<label: string, source: string>").write.parquet(f"{folder}/keyed_rows.parquet")
    loads = {
        1: [rec("new", "b"), rec("kept", "a")],
        2: [rec("kept", "z"), rec("kept", "a"), rec("tagged", "a"), rec("null", ""), rec("lost", "c"), rec("new", "c"), rec("", "a"), "short"],
        3: [rec("new", "c") + "\tmore"],
        4: [rec("lost", "d"), rec("lost", "d"), rec("k" * 32768, "a"), rec("new", "b")],
    }
    lines = [(n, f"/l/{n}.log", i, line) for n, texts in loads.items() for i, line in enumerate(texts)]
    spark.createDataFrame(lines, LINES).write.parquet(f"{folder}/log_lines.parquet")
    gaps = failed_load_gaps(spark, folder)
    assert sorted((r.load_no, r.row_key, r.state, r.userID) for r in gaps.select("load_no", "row_key", "state", F.coalesce("userID", F.lit("-")).alias("userID")).collect()) == [
        (2, "kept", "same", "a"), (2, "lost", "missing", "-"), (2, "new", "same", "c"), (2, "null", "different", "-"), (2, "tagged", "different", "-"),
        (4, "lost", "missing", "-"), (4, "new", "different", "c")]
    plan = gaps._jdf.queryExecution().executedPlan().toString()
    # Which loads fail is known by then, and rows that are looked up by key need no order.
    assert plan.count("ReadSchema: struct<load_no:int") == 2 and "PushedFilters: [In(load_no" in plan
    assert "rangepartitioning" not in plan


def test_no_failed_load_leaves_no_gap(spark, folder):
    table = spark.createDataFrame([], "row_key string, colfamily struct<userID: string, serverIP: string, hostName: string, spName: string, uploadTraffic: string, downloadTraffic: string>")
    assert find_gaps(spark.createDataFrame([(1, "/l", 0, rec("k", "a"))], LINES), table).count() == 0
    assert find_gaps(spark.createDataFrame([], LINES), table).count() == 0
