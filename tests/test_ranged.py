"""Tables in key ranges: what a load rewrites, the journal, undoing loads, and removing versions."""

import glob
import os

import pytest

from tabload.plans.ranged import RangedTable, create_ranged_table

LINES = "load_no int, file_path string, line_no long, line string"
ROWS = "row_key string, colfamily struct<userID:string,serverIP:string,hostName:string,spName:string,uploadTraffic:string,downloadTraffic:string>, tags struct<label:string,source:string>"


def rec(time, user):
    return f"{time}\t{user}\t192.0.2.1\thost.example\tsp\t1\t2"


def lines(spark, loads):
    rows = [(n, f"/l/{n}.log", i, line) for n, texts in loads.items() for i, line in enumerate(texts)]
    return spark.createDataFrame(rows, LINES)


def new_table(spark, folder, keys="abcdefgh", n_ranges=4):
    cells = ("old", "s", None, "p", "1", "2")
    rows = [(k, None if k == "h" else cells, ("label", None) if k in "gh" else None) for k in keys]
    return create_ranged_table(spark, f"{folder}/t", spark.createDataFrame(rows, ROWS), n_ranges)


def users(table, version=None):
    return {r.row_key: r.colfamily and r.colfamily.userID for r in table.read(version).collect()}


def files(table):
    return {n: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{r.folder.removeprefix('file:')}/*")} for n, r in table.ranges.items() if r.folder}


OLD = dict.fromkeys("abcdefg", "old") | {"h": None}


def test_a_load_leaves_the_files_of_other_ranges(spark, folder):
    table = new_table(spark, folder)
    assert {r.range_no: r.start_key for r in table.ranges.values()} == {1: "a", 2: "c", 3: "e", 4: "g"}
    before = files(table)
    table.load(lines(spark, {1: [rec("c", "x"), rec("cc", "y"), rec("h", "z")], 2: [rec("A", "first"), rec("zz", "last")]}))
    after = files(table)
    assert after[3] == before[3] and not after[2].keys() & before[2].keys()
    assert users(table) == OLD | {"c": "x", "cc": "y", "h": "z", "A": "first", "zz": "last"}
    assert {r.row_key: r.tags.label for r in table.read().where("tags IS NOT NULL").collect()} == {"g": "label", "h": "label"}
    log = table.log().where("event = 'load'").select("load_no", "range_no", "n_written", "n_new", "n_rows")
    assert sorted(map(tuple, log.collect())) == [(1, 2, 2, 1, 3), (1, 4, 1, 0, 2), (2, 1, 1, 1, 3), (2, 4, 1, 1, 3)]
    assert users(table, 0) == OLD


def test_loads_given_together_write_each_state_of_a_row_once(spark, folder):
    table = new_table(spark, folder, n_ranges=1)
    table.load(lines(spark, {n: [rec("a", str(n)), rec(f"x{n}", "new")] for n in range(1, 7)}))
    stored = spark.read.schema("row_key string").option("recursiveFileLookup", "true").parquet(f"{folder}/t/data")
    # Eight rows as they began, the seven of them that no load wrote, and two writes per load.
    assert stored.count() == 8 + 7 + 12
    for n in range(7):
        assert users(table, n) == OLD | ({"a": str(n)} if n else {}) | {f"x{i}": "new" for i in range(1, n + 1)}


def test_lines_are_merged_with_the_table_at_once(spark, folder, monkeypatch):
    monkeypatch.setattr("tabload.plans.ranged.run_folder", lambda *_: pytest.fail("lines are copied to a folder first"))
    table = new_table(spark, folder)
    # One key is in a third of the lines, and others come twice.
    loads = {n: [rec(k, f"{n}.{i}") for i in range(100) for k in ("hot", f"x{i}", f"x{i // 2}")] for n in (1, 2)}
    table.load(lines(spark, loads))
    last = {f"x{i}": f"2.{max(i, 2 * i + 1 if i < 50 else 0)}" for i in range(100)}
    assert users(table) == OLD | {"hot": "2.99"} | last
    assert sorted(tuple(r) for r in table.log().where("event = 'load'").select("load_no", "n_written", "n_new", "n_rows").collect()) == [(1, 101, 101, 103), (2, 101, 0, 103)]


def test_loads_keep_columns_that_are_no_family(spark, folder):
    rows = spark.createDataFrame([("a", None, None, 7)], f"{ROWS}, size int")
    table = create_ranged_table(spark, f"{folder}/t", rows, 1)
    table.load(lines(spark, {1: [rec("a", "1")], 2: [rec("a", "2"), rec("b", "2")]}))
    assert {r.row_key: (r.colfamily.userID, r.size) for r in table.read().collect()} == {"a": ("2", 7), "b": ("2", None)}


def test_journal_skips_known_loads_and_tries_failed_ones_again(spark, folder):
    table = new_table(spark, folder)
    loads = {1: [rec("a", "1")], 2: [rec("a", "2"), "short"], 3: [rec("a", "old")], 4: [rec("a", "4"), rec("a", "5")]}
    table.load(lines(spark, loads))
    assert sorted(map(tuple, table.journal().collect())) == [(1, 1, 8), (3, 2, 8), (4, 3, 8)]
    table.load(lines(spark, loads))
    assert table.version == 3 and users(table)["a"] == "5"
    # Another process, with the second load repaired.
    table = RangedTable(spark, f"{folder}/t")
    table.load(lines(spark, loads | {2: [rec("b", "2"), rec("i", "2")]}))
    assert sorted(map(tuple, table.journal().collect())) == [(1, 1, 8), (2, 4, 9), (3, 2, 8), (4, 3, 8)]
    assert users(table) == OLD | {"a": "5", "b": "2", "i": "2"}


def test_a_load_stopped_before_it_is_published_changes_nothing(spark, folder, monkeypatch):
    table = new_table(spark, folder)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(RangedTable, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        table.load(lines(spark, {1: [rec("a", "1")]}))
    monkeypatch.undo()
    for found in (table, RangedTable(spark, f"{folder}/t")):
        assert users(found) == OLD and found.journal().count() == 0
    table.load(lines(spark, {1: [rec("a", "1")]}))
    assert users(RangedTable(spark, f"{folder}/t")) == OLD | {"a": "1"}


@pytest.mark.parametrize("undone", [[1], [2], [3], [2, 1], [1, 2], [2, 3], [1, 2, 3]])
def test_undone_loads_leave_the_table_as_if_they_had_not_run(spark, folder, undone):
    loads = {1: [rec("a", "1"), rec("h", "1"), rec("x", "1")], 2: [rec("a", "2"), rec("b", "2"), rec("x", "2"), rec("y", "2")], 3: [rec("b", "3"), rec("x", "3")]}
    table = new_table(spark, folder)
    table.load(lines(spark, loads))
    outcomes = [{r.row_key: (r.outcome, r.userID) for r in table.undo(n).collect()} for n in undone]
    if undone[0] == 2:
        assert outcomes[0] == {"a": ("restored", "1"), "b": ("kept", "3"), "x": ("kept", "3"), "y": ("removed", None)}
    expected = dict(OLD)
    for n in loads.keys() - set(undone):
        expected |= {line.split("\t")[0]: line.split("\t")[1] for line in loads[n]}
    assert users(table) == expected
    assert table.read().where("row_key = 'h' AND tags.label = 'label'").count() == 1
    assert {r.load_no for r in table.journal().collect()} == loads.keys() - set(undone)
    assert table.undo(undone[0]).count() == table.undo(99).count() == 0
    table.load(lines(spark, loads))
    assert users(table) == expected


def test_changes_between_versions(spark, folder):
    table = new_table(spark, folder)
    table.load(lines(spark, {1: [rec("a", "1"), rec("x", "1")], 2: [rec("a", "1"), rec("b", "2")], 3: ["short"]}))
    assert sorted((r.row_key, r.change, r.userID) for r in table.changes(0, 2).collect()) == [("a", "changed", "1"), ("b", "changed", "2"), ("x", "added", "1")]
    assert sorted((r.row_key, r.change, r.userID) for r in table.changes(1, 0).collect()) == [("a", "changed", "old"), ("x", "removed", None)]
    assert table.changes(2, 2).count() == 0
    assert [table.version_after(n) for n in (0, 1, 2, 3)] == [0, 1, 2, 2]


def test_removed_versions_leave_kept_ones_whole(spark, folder):
    table = new_table(spark, folder)
    table.load(lines(spark, {n: [rec(k, str(n))] for n, k in enumerate("aacg", 1)}))
    before = {v: users(table, v) for v in range(5)}
    data = f"{folder}/t/data/*/*/*.parquet"
    n_files = len(glob.glob(data))
    assert table.expire(2) == []
    assert len(glob.glob(data)) < n_files
    again = RangedTable(spark, f"{folder}/t")
    for found in (table, again):
        assert {v: users(found, v) for v in (3, 4)} == {v: before[v] for v in (3, 4)}
        with pytest.raises(ValueError, match="removed"):
            found.read(2)
    assert again.expire(1) == [] and users(again) == before[4]


def test_files_of_other_processes_are_listed_and_not_deleted(spark, folder, monkeypatch):
    table = new_table(spark, folder)
    table.load(lines(spark, {1: [rec("a", "1")]}))
    monkeypatch.setattr("tabload.plans.ranged._made", set())
    [left] = table.expire(1)
    assert os.path.isdir(left.removeprefix("file:"))


def test_large_ranges_are_divided(spark, folder):
    table = new_table(spark, folder, n_ranges=1)
    table.load(lines(spark, {1: [rec(f"z{i}", "1") for i in range(12)]}))
    before = users(table)
    table.divide(5)
    assert users(table) == before and {r.n_rows for r in table.ranges.values()} == {5}
    table.load(lines(spark, {2: [rec("z5", "2")]}))
    assert users(table) == before | {"z5": "2"} and table.log().where("load_no = 2").count() == 1
    table.undo(1)
    assert users(table) == OLD | {"z5": "2"}


def test_lookup_reads_only_ranges_with_wanted_keys(spark, folder):
    table = new_table(spark, folder)
    found = table.lookup(spark.createDataFrame([("c",), ("c",), ("cc",)], "row_key string"))
    assert [r.row_key for r in found.collect()] == ["c"]
    read = {os.path.basename(os.path.dirname(f)) for f in found.inputFiles()}
    assert "range_no=2" in read and not read & {"range_no=1", "range_no=3", "range_no=4"}


def test_an_empty_table_takes_loads(spark, folder):
    table = new_table(spark, folder, keys="")
    table.load(lines(spark, {1: [rec("a", "1")]}))
    assert users(table) == {"a": "1"}
