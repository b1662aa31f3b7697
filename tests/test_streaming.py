"""Streaming loads: micro-batch boundaries, restarts and replays do not change the table."""

import gzip
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tabload.operators.keyed import flatten_table
from tabload.plans import catalog
from tabload.plans.ingest import ingest_log
from tabload.streaming import ingest

LINES = "load_no int, file_path string, line_no long, line string"
FILES = "file_path string, arrived_at timestamp, compression string, content binary"


def rec(time, user):
    return f"{time}\t{user}\t192.0.2.1\thost.example\tsp\t1\t2"


def flat(spark, name):
    spark.catalog.refreshTable(name)
    return sorted(tuple(r) for r in flatten_table(spark.table(name)).collect())


def land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")
    return f"{folder}/{name}"


def test_line_stream_restart_gives_batch_result(spark, data_dir, folder):
    root = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{root}/log_lines.parquet")
    landing = f"{folder}/landing"
    os.makedirs(landing)
    loads = sorted(r["load_no"] for r in lines.select("load_no").distinct().collect())
    # land later loads first, so arrival order differs from write order
    order = loads[::-1]
    for n in order[: len(order) // 2]:
        lines.where(F.col("load_no") == n).coalesce(1).write.parquet(f"{landing}/load-{n:04d}")

    name = "stream_restart"
    catalog.register_table(spark, name, f"{root}/keyed_rows.parquet", f"{folder}/t")
    ck, q = f"{folder}/ck", f"{folder}/q"

    def run():
        src = spark.readStream.schema(ingest.LOG_LINES_SCHEMA).option("recursiveFileLookup", "true").option(
            "maxFilesPerTrigger", "2").parquet(landing)
        ingest.start_line_ingest(spark, src, name, ck, q, available_now=True).awaitTermination()

    run()
    for n in order[len(order) // 2:]:
        lines.where(F.col("load_no") == n).coalesce(1).write.parquet(f"{landing}/load-{n:04d}")
    run()
    run()

    from tabload.queries.streams import stream_ingest_traffic_lines

    one_shot = sorted(tuple(r) for r in stream_ingest_traffic_lines(spark, root).collect())
    assert flat(spark, name) == one_shot
    side = spark.read.parquet(q)
    assert side.count() == side.select("file_path", "line_no").distinct().count()


def test_replayed_batch_changes_nothing(spark, folder):
    name = "stream_replay"
    catalog.create_table_if_absent(spark, name, f"{folder}/t")
    rows = [(1, "/a", 1, rec("k", "old")), (2, "/a", 1, rec("k", "new")), (1, "/a", 2, "")]
    batch = spark.createDataFrame(rows, LINES)
    sink = ingest.KeyedTableSink(spark, name, f"{folder}/q", ingest.LINE_POSITION)
    sink(batch, 0)
    first = flat(spark, name)
    sink(batch, 0)
    assert flat(spark, name) == first
    # an earlier record arriving later never overwrites a later one
    sink(spark.createDataFrame([(1, "/z", 9, rec("k", "late"))], LINES), 1)
    assert [r[1] for r in flat(spark, name)] == ["new"]
    assert spark.read.parquet(f"{folder}/q").count() == 1


def test_file_stream_matches_python(spark, folder):
    t0 = datetime(2026, 3, 1)
    files = [
        ("/s/p/b.log", t0 + timedelta(hours=2), "none", (rec("k", "b") + "\r\n" + rec("j", "b1") + "\n").encode()),
        ("/s/p/a.log.gz", t0 + timedelta(hours=3), "gzip", gzip.compress((rec("k", "late-a") + "\r").encode())),
        ("/s/p/c.log", t0 + timedelta(hours=1), "none", (rec("j", "c") + "\n\nshort\n" + rec("k", "c")).encode()),
        ("/s/p/_SUCCESS", t0 + timedelta(hours=4), "none", b""),
        ("/s/p/.c.log.crc", t0 + timedelta(hours=4), "none", rec("k", "hidden").encode()),
        ("/s/p/d.log", t0 + timedelta(hours=5), "none", b"\xff" + rec("m", "d\xff").encode("latin-1")),
    ]
    landing = f"{folder}/files"
    os.makedirs(landing)
    for i, f in enumerate(files):
        spark.createDataFrame([f], FILES).write.parquet(f"{landing}/part-{i}")
    name = "stream_files"
    catalog.create_table_if_absent(spark, name, f"{folder}/t")
    src = spark.readStream.schema(ingest.LOG_FILES_SCHEMA).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", "1").parquet(landing)
    ingest.start_file_ingest(spark, src, name, f"{folder}/ck", f"{folder}/q", available_now=True).awaitTermination()
    got = {r[0]: r[1] for r in flat(spark, name)}
    assert got == {"k": "late-a", "j": "b1", "�m": "d�"}
    assert spark.read.parquet(f"{folder}/q").select("reason").collect()[0]["reason"] == "short_line"


def test_file_stream_job_matches_python_replay(spark, data_dir):
    import re

    import duckdb

    from tabload.queries.streams import stream_ingest_traffic_files

    root = f"{data_dir}/sf0.01"
    files = duckdb.sql(
        f"SELECT file_path, arrived_at, compression, content FROM '{root}/log_files.parquet'"
    ).fetchall()
    stored = duckdb.sql(
        f"SELECT row_key, colfamily, tags FROM '{root}/keyed_rows.parquet'"
    ).fetchall()
    table = {}
    for key, fam, tags in stored:
        cells = [None] * 6 if fam is None else [fam[q] for q in ("userID", "serverIP", "hostName", "spName", "uploadTraffic", "downloadTraffic")]
        label, source = (None, None) if tags is None else (tags["label"], tags["source"])
        table[key] = cells + [label, source]
    for path, arrived, compression, content in sorted(files, key=lambda f: (f[1], f[0].encode())):
        name = path.rsplit("/", 1)[-1]
        if name.startswith("_") or name.startswith("."):
            continue
        data = gzip.decompress(bytes(content)) if compression == "gzip" else bytes(content)
        parts = re.split("\r\n|\r|\n", data.decode("utf-8", errors="replace"))
        if parts and parts[-1] == "":
            parts = parts[:-1]
        for line in parts:
            trimmed = line.rstrip("\t")
            fields = [] if (line and not trimmed) else trimmed.split("\t")
            if len(fields) < 7 or fields[0] == "" or len(fields[0].encode()) > 32767:
                continue
            old = table.get(fields[0], [None] * 8)
            table[fields[0]] = fields[1:7] + old[6:]
    want = sorted((k, *v) for k, v in table.items())
    got = sorted(tuple(r) for r in stream_ingest_traffic_files(spark, root).collect())
    assert got == want


def test_landing_folder_stream_with_restart(spark, folder):
    landing = f"{folder}/landing"
    os.makedirs(landing)

    def drop(name, data, mtime):
        path = f"{landing}/{name}"
        with open(path, "wb") as fh:
            fh.write(data)
        os.utime(path, (mtime, mtime))

    base = 1_770_000_000
    drop("a.log", (rec("k", "a") + "\n" + rec("j", "a") + "\n").encode(), base)
    drop("_SUCCESS", b"", base + 1)
    name = "stream_landing"
    catalog.create_table_if_absent(spark, name, f"{folder}/t")
    ck, q = f"{folder}/ck", f"{folder}/q"

    def run():
        src = ingest.landing_file_stream(spark, landing, max_files_per_trigger=1)
        ingest.start_file_ingest(spark, src, name, ck, q, available_now=True).awaitTermination()

    run()
    assert {r[0]: r[1] for r in flat(spark, name)} == {"k": "a", "j": "a"}
    drop("b.log.gz", gzip.compress((rec("k", "b") + "\r\nshort\n").encode()), base + 10)
    drop("old.log", (rec("j", "old-late")).encode(), base - 100)
    run()
    run()
    got = {r[0]: r[1] for r in flat(spark, name)}
    assert got == {"k": "b", "j": "a"}
    assert spark.read.parquet(q).count() == 1


def test_late_stream_record_loses_to_a_batch_load(spark, folder):
    name = "stream_and_batch"
    catalog.create_table_if_absent(spark, name, f"{folder}/t")
    sink = ingest.KeyedTableSink(spark, name, f"{folder}/q", ingest.LINE_POSITION)
    sink(spark.createDataFrame([(2, "/a", 1, rec("k", "streamed"))], LINES), 0)
    ingest_log(spark, spark.createDataFrame([(3, "/a", 1, rec("k", "batch")), (3, "/a", 2, rec("new", "batch"))], LINES), name)
    sink(spark.createDataFrame([(1, "/a", 1, rec("k", "late")), (1, "/a", 2, rec("new", "late"))], LINES), 1)
    assert [r[:2] for r in flat(spark, name)] == [("k", "batch"), ("new", "batch")]
    sink(spark.createDataFrame([(4, "/a", 1, rec("k", "newest"))], LINES), 2)
    assert [r[:2] for r in flat(spark, name)] == [("k", "newest"), ("new", "batch")]


def test_streams_share_a_quarantine_folder_and_one_rewrite(spark, folder):
    name = "stream_twice"
    catalog.create_table_if_absent(spark, name, f"{folder}/t")
    ingest.merge_updates(spark, name)  # nothing has been streamed yet
    before = catalog.table_location(spark, name)
    landing = f"{folder}/landing"
    os.makedirs(landing)
    for i in range(2):
        land(spark, [(i, "/a", 1, rec(f"k{i}", "x")), (i, "/a", 2, f"short {i}")], LINES, landing, f"part-{i}")
    for checkpoint in ("one", "two"):
        src = spark.readStream.schema(ingest.LOG_LINES_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(landing)
        ingest.start_line_ingest(spark, src, name, f"{folder}/{checkpoint}", f"{folder}/q", available_now=True, merge_every=10).awaitTermination()
    assert catalog.table_location(spark, name) == before
    ingest.merge_updates(spark, name)
    after = catalog.table_location(spark, name)
    assert [r[0] for r in flat(spark, name)] == ["k0", "k1"]
    ingest.merge_updates(spark, name)
    assert catalog.table_location(spark, name) == after
    assert sorted(r["line"] for r in spark.read.parquet(f"{folder}/q").collect()) == ["short 0", "short 0", "short 1", "short 1"]


def test_a_table_takes_one_kind_of_position(spark, folder):
    catalog.create_table_if_absent(spark, "stream_kinds", f"{folder}/t")
    ingest.KeyedTableSink(spark, "stream_kinds", f"{folder}/q", ingest.LINE_POSITION)
    with pytest.raises(ValueError, match="cannot write to it"):
        ingest.KeyedTableSink(spark, "stream_kinds", f"{folder}/q", ingest.FILE_POSITION)
