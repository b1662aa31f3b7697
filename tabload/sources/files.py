"""Raw log files to text lines.

A file row carries ``file_path``, ``compression`` (``'none'`` or ``'gzip'``) and
``content`` (the file's bytes).  Marker and hidden files, whose name after the
last ``/`` starts with ``_`` or ``.``, are skipped as a directory listing would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabload.functions.text import decode_utf8, gunzip, split_text_lines


def file_name(path_col: str = "file_path"):
    return F.substring_index(F.col(path_col), "/", -1)


def loadable_files(files: DataFrame) -> DataFrame:
    """Drop marker and hidden files (name starting with ``_`` or ``.``)."""
    name = file_name()
    return files.where(~(name.startswith("_") | name.startswith(".")))


def decompressed(files: DataFrame) -> DataFrame:
    """Replace gzip content by its decompressed bytes.

    Only gzip rows go through the Python helper; plain files stay in the JVM.
    """
    is_gzip = F.col("compression") == F.lit("gzip")
    plain = files.where(~is_gzip)
    packed = files.where(is_gzip).withColumn("content", gunzip(F.col("content")))
    return plain.unionByName(packed)


def file_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per text line of each loadable file: file_path, line_no, line.

    ``line_no`` is the 1-based position of the line in its file.  Extra columns
    named in ``keep`` (for example ``arrived_at``) are carried along.
    """
    rows = decompressed(loadable_files(files))
    lines = split_text_lines(decode_utf8(F.col("content")))
    return rows.select(
        "file_path", *keep, F.posexplode(lines).alias("pos", "line")
    ).select(
        "file_path",
        *keep,
        (F.col("pos") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the text logs directly in ``folder``: file_path, line_no, line.

    Large plain files are read by many tasks, so ``line_no`` is no count but a
    pair that orders the lines of a file: where its split begins and the row's
    number within the read. Files ending in ``.gz`` are decompressed.
    """
    at = F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"))
    # Spark gives paths as URIs, whose escapes sort differently from the names.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(folder).select(
        path.alias("file_path"), at.alias("line_no"), decode_utf8(F.col("value").cast("binary")).alias("line")
    )


def landing_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files of a landing folder as file rows, using Spark's binary file reader.

    ``arrived_at`` is the file's modification time and ``compression`` follows
    the ``.gz`` suffix.  The reader itself lists the folder, so marker files are
    removed again by :func:`loadable_files` downstream.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return raw.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("arrived_at"),
        F.when(F.col("path").endswith(".gz"), F.lit("gzip"))
        .otherwise(F.lit("none"))
        .alias("compression"),
        "content",
    )
