"""Cell version history against a replay of the loads in plain Python."""

from tabload.operators.loads import cell_versions
from tabload.functions.fields import CELL_QUALIFIERS

LINES = "load_no int, file_path string, line_no long, line string"
TABLE = (
    "row_key string, colfamily struct<userID:string,serverIP:string,hostName:string,spName:string,"
    "uploadTraffic:string,downloadTraffic:string>, tags struct<label:string,source:string>"
)


def rec(time, user, host="h"):
    return f"{time}\t{user}\t192.0.2.1\t{host}\tsp\t1\t2"


def replay(table_rows, lines):
    history = {}
    for key, fam, _ in table_rows:
        if fam is not None:
            history[key] = [(0, dict(zip(CELL_QUALIFIERS, fam)))]
    loads = sorted({line[0] for line in lines})
    for load in loads:
        mine = sorted((x for x in lines if x[0] == load), key=lambda x: (x[1], x[2]))
        fields = [x[3].split("\t") for x in mine]
        if any(len(f) < 7 or f[0] == "" for f in fields):
            continue
        last = {}
        for f in fields:
            last[f[0]] = dict(zip(CELL_QUALIFIERS, f[1:7]))
        for key, cells in last.items():
            history.setdefault(key, []).append((load, cells))
    out = set()
    for key, versions in history.items():
        versions = versions[::-1]
        for q in CELL_QUALIFIERS:
            for back in range(1, len(versions)):
                load, cells = versions[back]
                newer_load, newer = versions[back - 1]
                if cells[q] is None:
                    continue
                out.add((key, q, cells[q], load, newer_load, newer[q], cells[q] != newer[q], back))
    return out


def test_history_matches_replay(spark):
    table_rows = [
        ("k", ("u0", "s", "h", "p", "1", None), ("l", "s")),
        ("only-tags", None, ("l", "s")),
        ("untouched", ("x", "s", "h", "p", "1", "2"), None),
    ]
    lines = [
        (1, "/a", 1, rec("k", "u1")),
        (1, "/a", 2, rec("k", "u2")),
        (2, "/a", 1, rec("k", "u2")),
        (2, "/b", 1, rec("only-tags", "t1")),
        (3, "/a", 1, rec("k", "bad-load")),
        (3, "/a", 2, "short"),
        (4, "/c", 1, rec("k", "u4", "other")),
        (4, "/c", 2, rec("new", "n1")),
    ]
    got = {
        (r["row_key"], r["qualifier"], r["value"], r["written_by_load"], r["replaced_by_load"], r["replaced_with"],
         r["changed"], r["versions_back"])
        for r in cell_versions(spark.createDataFrame(lines, LINES), spark.createDataFrame(table_rows, TABLE)).collect()
    }
    assert got == replay(table_rows, lines)
