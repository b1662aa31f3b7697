"""Loading folders of text logs, erasing users, and removing old table versions."""

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tabload.plans import catalog
from tabload.plans.erasure import erase_users
from tabload.plans.ingest import RECORD_FAMILIES, LoadFailed, load_folder
from tabload.queries.loads import load_log_folders
from tabload.streaming.ingest import LOG_LINES_SCHEMA, line_stream, merge_updates, start_line_ingest


def rec(time, user):
    return f"{time}\t{user}\t192.0.2.1\thost.example\tsp\t1\t2"


def write(folder, files):
    os.makedirs(folder)
    for name, content in files.items():
        with open(f"{folder}/{name}", "wb") as f:
            f.write(gzip.compress(content) if name.endswith(".gz") else content)


def cells(spark, name):
    return {r.row_key: (r.colfamily.time, r.colfamily.userID) for r in spark.table(name).collect()}


def test_plain_and_gzip_files_load_and_a_short_line_raises(spark, folder):
    write(f"{folder}/good", {
        "a-10.log": "\r\n".join([rec("t1", "a10"), rec("t2", "x")]).encode(),
        "a-9.log.gz": "\n".join([rec("t1", "early"), rec("t1", "a9")]).encode() + b"\n",
        "_half.tmp": b"not a record",
    })
    load_folder(spark, f"{folder}/good", "folder_time", f"{folder}/t")
    assert cells(spark, "folder_time") == {"t1": (None, "a9"), "t2": (None, "x")}

    write(f"{folder}/bad", {"b.log": (rec("t1", "b") + "\nshort\tline\n").encode()})
    before = catalog.table_location(spark, "folder_time")
    with pytest.raises(LoadFailed):
        load_folder(spark, f"{folder}/bad", "folder_time")
    with pytest.raises(LoadFailed):
        load_folder(spark, f"{folder}/good", "folder_time", key="no such field")
    assert catalog.table_location(spark, "folder_time") == before

    # Keyed by user, a record leaves the userID cell of its row as it was.
    write(f"{folder}/more", {"c.log": rec("t9", "t1").encode()})
    load_folder(spark, f"{folder}/more", "folder_time", key="userID")
    assert cells(spark, "folder_time") == {"t1": ("t9", "a9"), "t2": (None, "x")}


def test_lines_of_a_split_file_keep_their_order(spark, folder):
    write(f"{folder}/in", {"a.log": "".join(rec("same", str(i)) + "\n" for i in range(5000)).encode()})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000b")
    try:
        load_folder(spark, f"{folder}/in", "folder_split", f"{folder}/t")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert cells(spark, "folder_split") == {"same": (None, "4999")}


def test_files_win_by_their_real_names(spark, folder):
    write(f"{folder}/in", {"a b.log": rec("t", "blank").encode(), "a!b.log": rec("t", "mark").encode(), "a+.log": rec("s", "plus").encode(), "a%2B.log": rec("s", "percent").encode()})
    load_folder(spark, f"{folder}/in", "folder_names", f"{folder}/t")
    assert cells(spark, "folder_names") == {"t": (None, "mark"), "s": (None, "plus")}


def streamed(spark, folder, name, users, merge_every):
    """A table to which a stream writes one record per user."""
    spark.createDataFrame([(5, "/s", i, rec(f"s{i}", u)) for i, u in enumerate(users)], LOG_LINES_SCHEMA).write.parquet(f"{folder}/landing")
    catalog.create_table_if_absent(spark, name, f"{folder}/t", RECORD_FAMILIES)
    start_line_ingest(spark, line_stream(spark, f"{folder}/landing"), name, f"{folder}/ck", f"{folder}/q", available_now=True, merge_every=merge_every).awaitTermination()


def test_folders_load_into_streamed_tables(spark, folder):
    streamed(spark, folder, "folder_streamed", ["u"], 1)
    write(f"{folder}/in", {"a.log": "\n".join([rec("s0", "old"), rec("s0", "new"), rec("t", "v")]).encode()})
    load_folder(spark, f"{folder}/in", "folder_streamed")
    assert cells(spark, "folder_streamed") == {"s0": (None, "new"), "t": (None, "v")}


def test_erased_users_do_not_return_with_waiting_updates(spark, folder):
    streamed(spark, folder, "erase_waiting", ["gone", "stays"], 10)
    assert cells(spark, "erase_waiting") == {}
    lines = spark.createDataFrame([(1, rec("s0", "gone"))], "line_no long, line string")
    report = erase_users(spark, lines, "erase_waiting", spark.createDataFrame([(1, "gone")], "request_no long, user_id string"), f"{folder}/log")
    assert [tuple(r) for r in report.collect()] == [(1, 1, 1)]
    merge_updates(spark, "erase_waiting")
    assert cells(spark, "erase_waiting") == {"s1": (None, "stays")}
    for left in catalog.other_folders(spark, "erase_waiting"):
        assert not glob.glob(f"{left.removeprefix('file:')}/**/*.parquet", recursive=True) or spark.read.parquet(left).count() == 0


def test_runs_load_their_folders(spark, folder):
    files = [
        ("/in/1/a-9.log", "none", rec("t1", "u1").encode()),
        ("/in/1/a-10.log", "none", rec("t1", "u2").encode()),
        ("/in/1/deeper/z.log", "none", rec("t1", "u3").encode()),
        ("/in/10/a.log", "gzip", gzip.compress((rec("t2", "u1") + "\r" + rec("t3", "u1")).encode())),
        ("/in/bad/a.log", "none", (rec("t4", "u4") + "\n\n").encode()),
    ]
    runs = [(1, "/in/1", "by_time", "time"), (2, "/in/bad", "by_time", "time"), (3, "/in/10", "by_user", "userID"),
            (4, "/in/10", "by_time", "time"), (5, "/in/10", "never", "nothing")]
    spark.createDataFrame(files, "file_path string, compression string, content binary").write.parquet(f"{folder}/batch_files.parquet")
    spark.createDataFrame(runs, "run_no long, input_path string, target_table string, key_field string").write.parquet(f"{folder}/load_runs.parquet")
    got = {(r.target_table, r.row_key, r.time, r.userID) for r in load_log_folders(spark, folder).collect()}
    assert got == {("by_time", "t1", None, "u1"), ("by_time", "t2", None, "u1"), ("by_time", "t3", None, "u1"), ("by_user", "u1", "t3", None)}


def test_erased_users_leave_log_table_and_old_versions(spark, folder):
    texts = [rec("t1", "gone"), rec("t1", " gone "), rec("t2", "stays"), "t3\tgone", "", rec("t4", "")]
    write(f"{folder}/in", {"a.log": "\n".join(x for x in texts if x.count("\t") == 6).encode()})
    load_folder(spark, f"{folder}/in", "folder_erase", f"{folder}/t")
    old = catalog.table_location(spark, "folder_erase")
    lines = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "line_no long, line string")
    requests = spark.createDataFrame([(1, "gone"), (2, "gone  "), (3, " "), (4, "unknown")], "request_no long, user_id string")
    report = erase_users(spark, lines, "folder_erase", requests, f"{folder}/log")
    assert sorted(map(tuple, report.collect())) == [(1, 3, 1), (2, 3, 1), (3, 0, 0), (4, 0, 0)]
    assert set(cells(spark, "folder_erase")) == {"t2", "t4"}
    assert [r.line_no for r in spark.read.parquet(f"{folder}/log").orderBy("line_no").collect()] == [2, 4, 5]
    assert not os.path.exists(old.removeprefix("file:"))
    assert spark.table("folder_erase").where(F.col("row_key") == "t1").isEmpty()
