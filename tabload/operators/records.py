"""Line-level operators: split, check arity, parse, classify and validate.

All of them are narrow projections and filters over the log lines except
:func:`validate_files`, a grouped count with map-side partial aggregation, so
a file holding a third of all lines is still summed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.functions.fields import (
    EMPTY_KEY,
    KEY_TOO_LONG,
    RECORD_FIELDS,
    SHORT_LINE,
    TAB,
    field_at,
    field_count,
    line_defect_reason,
    has_record_fields,
    record_columns,
    tab_fields,
)

N_RECORD_FIELDS = len(RECORD_FIELDS)


def split_fields(lines: DataFrame, ids: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """One row per field: the id columns, ``pos`` (0-based) and ``field``.

    A line of only tabs has no fields and gives no row.
    """
    return lines.select(*ids, F.posexplode(tab_fields("line")).alias("pos", "field")).select(
        *ids, F.col("pos").cast("int").alias("pos"), "field"
    )


def extract_field(
    lines: DataFrame, index: int = 1, ids: tuple[str, ...] = ("file_path", "line_no")
) -> DataFrame:
    """The field at ``index`` of every line; any line lacking it fails the query.

    The check is also placed in a filter so that column pruning or a plain
    ``count()`` cannot skip it.
    """
    fields = tab_fields("line")
    message = f"a log line has {index} or fewer fields, so it has no field at index {index}"
    checked = lines.where(
        F.when(F.size(fields) > F.lit(index), F.lit(True)).otherwise(
            F.raise_error(F.lit(message))
        )
    )
    return checked.select(*ids, field_at(fields, index, message).alias("field"))


def check_record_arity(lines: DataFrame, n: int = N_RECORD_FIELDS) -> DataFrame:
    """``lines`` unchanged, but evaluating it fails if any line has fewer than ``n`` fields.

    The check sits in a filter, so it runs whatever columns are read later.
    """
    count = field_count(tab_fields("line"))
    message = F.concat(
        F.lit(f"a log line has fewer than {n} fields: "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string")
    )
    return lines.where(F.when(count >= F.lit(n), F.lit(True)).otherwise(F.raise_error(message)))


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than seven fields, with their field count."""
    return lines.where(~has_record_fields("line")).select(
        "load_no", "file_path", "line_no", "line", field_count(tab_fields("line")).alias("n_fields")
    )


def traffic_records(lines: DataFrame, keep: tuple[str, ...] = ("load_no", "file_path", "line_no")) -> DataFrame:
    """Every line with at least seven fields as a named record (fields 0-6, verbatim)."""
    kept = lines.where(has_record_fields("line"))
    return kept.select(*keep, *record_columns(tab_fields("line")))


def record_texts(lines: DataFrame, keep: tuple[str, ...] = ("load_no", "file_path", "line_no")) -> DataFrame:
    """Every line with at least seven fields as one text ``record``, its fields 0-6 as they stand in the line.

    Two texts are equal if and only if all seven fields are, and a text takes about half
    the room of seven columns. So records are compared in this form wherever they are moved.
    """
    text = F.substring_index("line", TAB, N_RECORD_FIELDS).alias("record")
    return traffic_records(lines, keep=(*keep, "line")).select(*keep, text)


def named_records(texts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The traffic records, as from :func:`traffic_records`, that :func:`record_texts` gave as texts."""
    return texts.select(*keep, *record_columns(F.split("record", TAB, -1)))


def quarantined_lines(lines: DataFrame, keep: tuple[str, ...] = ("load_no", "file_path", "line_no")) -> DataFrame:
    """Lines a load rejects, verbatim, with ``n_fields`` and ``reason``.

    The cheap string test selects them; only the rejected lines are split.
    """
    reason = line_defect_reason("line")
    return lines.where(reason.isNotNull()).select(
        *keep, "line", field_count(tab_fields("line")).alias("n_fields"), reason.alias("reason")
    )


def loadable_records(lines: DataFrame, keep: tuple[str, ...] = ("load_no", "file_path", "line_no"),
                     key: str = "time") -> DataFrame:
    """Records that a load keyed by ``key`` accepts: seven or more fields and a key of 1 to 32,767 bytes."""
    kept = lines.where(line_defect_reason("line", key).isNull())
    return kept.select(*keep, *record_columns(tab_fields("line")))


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: line count, and counts of the defects that would fail its load."""
    reason = line_defect_reason("line")

    def flag(r: str):
        return F.when(reason == F.lit(r), F.lit(1)).otherwise(F.lit(0))

    per_file = (
        lines.select("file_path", "load_no", flag(SHORT_LINE).alias("s"), flag(EMPTY_KEY).alias("e"), flag(KEY_TOO_LONG).alias("k"))
        .groupBy("file_path")
        .agg(
            F.min("load_no").alias("load_no"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("s").cast("bigint").alias("n_short"),
            F.sum("e").cast("bigint").alias("n_empty_key"),
            F.sum("k").cast("bigint").alias("n_long_key"),
        )
    )
    return per_file.withColumn(
        "ok", (F.col("n_short") + F.col("n_empty_key") + F.col("n_long_key")) == F.lit(0)
    )
