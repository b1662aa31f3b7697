"""Large inputs are grouped in small shares, with the same rows as small ones."""

import pytest

from tabload.operators import grouping
from tabload.queries import lines

SCHEMA = "load_no int, file_path string, line_no long, line string"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("query", [lines.latest_per_key, lines.latest_record_per_user, lines.key_collision_report, lines.user_sessions, lines.daily_user_traffic])
def test_small_shares_give_the_same_rows(spark, folder, monkeypatch, query):
    # Half of the records share one key, and some are delivered twice.
    texts = [f"2026-03-04 10:00:0{i % 10 if i % 2 else 0}\tu{i % 3}\t192.0.2.1\th{i % 7}\tp\t{i % 5}\t1" for i in range(200)]
    spark.createDataFrame([(i % 4, "/l", i, t) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{folder}/log_lines.parquet")
    whole = rows_of(query(spark, folder))
    monkeypatch.setattr(grouping, "TASK_BYTES", 256)
    assert grouping.input_tasks(spark.read.parquet(f"{folder}/log_lines.parquet")) > grouping.FEW_TASKS
    parted = query(spark, folder)
    assert whole and rows_of(parted) == whole
    assert "_share" in parted._jdf.queryExecution().toString()
