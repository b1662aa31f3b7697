"""Running totals: deliveries, stops and replays do not change what is published."""

import os
import shutil

import pytest

from tabload.queries import streams
from tabload.streaming import ingest, totals


def rec(user, up, time="2026-03-04 10:00:00", host="h"):
    return "\t".join([time, user, "192.0.2.1", host, "p", str(up), "1"])


def land(spark, landing, load, texts):
    rows = [(load, "/l", i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, ingest.LOG_LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/load-{load:04d}")


def published(spark, folder):
    return sorted((r.load_no, str(r.day), r.userID, r.n_records, int(r.upload_total), int(r.download_total)) for r in totals.published_totals(spark, folder).collect())


def test_totals_go_on_after_a_stop_and_count_each_record_once(spark, folder):
    landing, day = f"{folder}/landing", "2026-03-04"
    os.makedirs(landing)

    def run():
        source = spark.readStream.schema(ingest.LOG_LINES_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(landing)
        totals.start_daily_totals(source, f"{folder}/out", f"{folder}/ck", available_now=True, summarise_every=2).awaitTermination()
        return published(spark, f"{folder}/out")

    land(spark, landing, 1, [rec("u", 5), rec("u", 5), rec("u", 5) + "\textra", rec("", "n/a", time="x"), "short"])
    first = [(1, day, "u", 1, 5, 1), (1, "None", "", 1, 0, 1)]
    assert run() == sorted(first)
    assert run() == sorted(first)
    land(spark, landing, 2, [rec("u", 5), rec("v", 7)])
    land(spark, landing, 3, [rec("u", 5), rec("u", 6), rec("", 2, time="y")])
    land(spark, landing, 4, [rec("u", 5), rec("v", 7)])
    rest = [(2, day, "v", 1, 7, 1), (3, day, "u", 2, 11, 2), (3, "None", "", 2, 2, 2)]
    assert run() == sorted(first + rest)
    land(spark, landing, 5, [rec("v", 8), rec("u", 6), rec("u", 1, host="H")])
    rest += [(5, day, "v", 2, 15, 2), (5, day, "u", 3, 12, 3)]
    assert run() == sorted(first + rest)


def test_a_replayed_batch_publishes_the_same_totals(spark, folder):
    sink = totals.TotalsSink(spark, folder)
    new = [spark.createDataFrame([tuple([*rec("u", up).split("\t"), load])], "time string, userID string, serverIP string, hostName string, spName string, uploadTraffic string, downloadTraffic string, load_no int") for load, up in ((1, 5), (2, 6))]
    for batch_id in (0, 1, 1):
        sink(new[batch_id], batch_id)
    assert published(spark, folder) == [(1, "2026-03-04", "u", 1, 5, 1), (2, "2026-03-04", "u", 2, 11, 2)]


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_table_of_one_file_or_of_several(spark, folder, files):
    lines = [(1, "/l", i, rec(f"u{i}", i, time=f"2026-03-04 10:00:0{i}")) for i in range(6)]
    spark.createDataFrame(lines, ingest.LOG_LINES_SCHEMA).repartition(files).write.parquet(f"{folder}/written")
    stored = [f"{folder}/written/{f}" for f in os.listdir(f"{folder}/written") if f.startswith("part-")]
    os.makedirs(f"{folder}/in/log_lines.parquet" if files > 1 else f"{folder}/in")
    for i, path in enumerate(stored):
        shutil.copy(path, f"{folder}/in/log_lines.parquet" + (f"/part-{i}.parquet" if files > 1 else ""))
    cells = "struct<userID: string, serverIP: string, hostName: string, spName: string, uploadTraffic: string, downloadTraffic: string>"
    spark.createDataFrame([], f"row_key string, colfamily {cells}").write.parquet(f"{folder}/in/keyed_rows.parquet")
    users = {f"u{i}" for i in range(6)}
    assert {r.userID for r in streams.stream_daily_traffic(spark, f"{folder}/in").collect()} == users
    assert {r.userID for r in streams.stream_ingest_traffic_lines(spark, f"{folder}/in").collect()} == users


def test_a_stream_without_input_has_no_totals(spark, folder):
    assert published(spark, folder) == []


def test_each_record_is_moved_and_remembered_as_one_text(spark):
    lines = spark.createDataFrame([(2, "/l", 0, rec("u", 5)), (1, "/m", 0, rec("u", 5) + "\tmore"), (1, "/m", 1, None)], ingest.LOG_LINES_SCHEMA)
    first = totals.first_deliveries(lines)
    assert "hashpartitioning(record#" in first._jdf.queryExecution().executedPlan().toString()
    assert [(r.load_no, r.userID, r.uploadTraffic) for r in first.collect()] == [(1, "u", "5")]
