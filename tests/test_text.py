"""Raw file bytes to lines: terminators, invalid UTF-8, gzip and marker files."""

import gzip
import re
from datetime import datetime

from tabload.sources.files import file_lines

FILES_SCHEMA = "file_path string, arrived_at timestamp, compression string, content binary"


def expected_lines(path, compression, content):
    name = path.rsplit("/", 1)[-1]
    if name.startswith("_") or name.startswith("."):
        return []
    data = gzip.decompress(content) if compression == "gzip" else content
    text = data.decode("utf-8", errors="surrogateescape")
    text = re.sub("[\udc80-\udcff]", "\ufffd", text)
    parts = re.split("\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return [(path, i + 1, p) for i, p in enumerate(parts)]


def test_file_lines_against_python(spark):
    t = datetime(2026, 3, 1)
    files = [
        ("/l/a.log", t, "none", b"\xe4\xb8z\n\xe4\xb8\xad\xf0\x9f\n".ljust(9000, b"x") + b"\na\tb\r\nc\rd\n\ne\xffz\r\n"),
        ("/l/b.log", t, "none", b"no final newline"),
        ("/l/c.log.gz", t, "gzip", gzip.compress(b"x\r\ny\n\n")),
        ("/l/empty.log", t, "none", b""),
        ("/l/_SUCCESS", t, "none", b""),
        ("/l/.a.log.crc", t, "none", b"\x00\x01garbage\n"),
        ("/l/crlf-mixed.log", t, "none", b"\r\n\r\r\n\n"),
    ]
    df = spark.createDataFrame(files, FILES_SCHEMA)
    got = sorted(tuple(r) for r in file_lines(df).collect())
    want = sorted(x for f in files for x in expected_lines(f[0], f[2], f[3]))
    assert got == want
    assert ("/l/a.log", 1, "\ufffd\ufffdz") in got
    assert ("/l/a.log", 8, "e�z") in got


def test_scan_text_lines_on_table(spark, data_dir):
    import duckdb

    from tabload.queries.lines import scan_text_lines

    root = f"{data_dir}/sf0.01"
    rows = duckdb.sql(f"SELECT file_path, compression, content FROM '{root}/log_files.parquet'").fetchall()
    want = sorted(x for p, z, c in rows for x in expected_lines(p, z, bytes(c)))
    got = sorted(tuple(r) for r in scan_text_lines(spark, root).collect())
    assert got == want


def test_landing_folder_reader(spark, folder):
    import os

    from tabload.sources.files import landing_files

    landing = f"{folder}/landing"
    os.makedirs(f"{landing}/probe-1")
    contents = {
        "probe-1/a.log": b"x\ty\r\nz\n",
        "probe-1/b.log.gz": gzip.compress(b"g1\ng2"),
        "probe-1/empty.log": b"",
        "probe-1/_SUCCESS": b"",
        "probe-1/.a.log.crc": b"\x00junk\n",
    }
    for name, data in contents.items():
        with open(f"{landing}/{name}", "wb") as fh:
            fh.write(data)
    got = sorted((r["file_path"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in file_lines(landing_files(spark, landing)).collect())
    assert got == [("a.log", 1, "x\ty"), ("a.log", 2, "z"), ("b.log.gz", 1, "g1"), ("b.log.gz", 2, "g2")]
