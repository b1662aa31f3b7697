"""Tab-separated field handling as JVM-side column expressions.

A log line is split on every tab, after which *trailing* empty fields are
dropped while leading and inner empty fields stay as ``''``.  A non-empty line
made only of tabs therefore has no fields, and the empty line has one field
``''``.  Nothing is trimmed, unquoted or cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Positions of the seven fields of a traffic record, in file order.
RECORD_FIELDS = (
    "time",
    "userID",
    "serverIP",
    "hostName",
    "spName",
    "uploadTraffic",
    "downloadTraffic",
)

# The six cells written under the record's row key (every field but the time).
CELL_QUALIFIERS = RECORD_FIELDS[1:]

# A row key may hold at most this many UTF-8 bytes; longer keys are rejected.
MAX_KEY_BYTES = 32767

# Reasons a line cannot be loaded, in the order they are checked.
SHORT_LINE = "short_line"
EMPTY_KEY = "empty_key"
KEY_TOO_LONG = "key_too_long"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tab_fields(line: Column | str) -> Column:
    """Fields of a line: split on tab with trailing empty fields removed."""
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(TAB))
    only_tabs = (line != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_tabs, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, TAB, -1)
    )


def field_count(fields: Column | str) -> Column:
    """Number of fields as an int."""
    return F.size(_col(fields)).cast("int")


def field_at(fields: Column | str, index: int, error: str | None = None) -> Column:
    """The field at a zero-based index; raises if a line lacks it.

    The check is explicit rather than relying on ANSI array indexing, so the
    outcome does not depend on ``spark.sql.ansi.enabled``.
    """
    fields = _col(fields)
    message = error or f"a line has no field at index {index}"
    return F.when(F.size(fields) > F.lit(index), F.get(fields, index)).otherwise(
        F.raise_error(F.lit(message))
    )


def defect_reason(fields: Column | str) -> Column:
    """Why a split line cannot be loaded, or null when it can.

    ``short_line`` for fewer than seven fields, else ``empty_key`` for an empty
    field 0, else ``key_too_long`` for a field 0 over 32,767 UTF-8 bytes.
    """
    fields = _col(fields)
    key = F.get(fields, 0)
    return (
        F.when(F.size(fields) < F.lit(len(RECORD_FIELDS)), F.lit(SHORT_LINE))
        .when(key == F.lit(""), F.lit(EMPTY_KEY))
        .when(F.octet_length(key) > F.lit(MAX_KEY_BYTES), F.lit(KEY_TOO_LONG))
    )


def has_record_fields(line: Column | str) -> Column:
    """Whether a line has at least seven fields, tested without splitting it.

    Seven fields after trailing empty ones are dropped means the line,
    right-trimmed of tabs, holds a sixth tab.  ``substring_index`` stops at
    that tab and byte lengths are constant-time, so this reads the line once,
    up to its sixth tab.
    """
    trimmed = F.rtrim(_col(line), F.lit(TAB))
    before_sixth = F.substring_index(trimmed, TAB, len(RECORD_FIELDS) - 1)
    return F.octet_length(before_sixth) < F.octet_length(trimmed)


def line_defect_reason(line: Column | str, key: str = "time") -> Column:
    """:func:`defect_reason` computed from the raw line with string functions only.

    ``key`` names the field that is the row key.

    Filters cannot share a computed array with the projection above them
    (Spark inlines it into the predicate), so predicates use this cheaper form
    and the line is split once, in the projection.
    """
    line = _col(line)
    at = RECORD_FIELDS.index(key)
    value = F.substring_index(line, TAB, at + 1)
    if at > 0:
        value = F.substring_index(value, TAB, -1)
    return (
        F.when(~has_record_fields(line), F.lit(SHORT_LINE))
        .when(value == F.lit(""), F.lit(EMPTY_KEY))
        .when(F.octet_length(value) > F.lit(MAX_KEY_BYTES), F.lit(KEY_TOO_LONG))
    )


def record_columns(fields: Column | str) -> list[Column]:
    """Fields 0-6 named as a traffic record; later fields are ignored."""
    fields = _col(fields)
    return [F.get(fields, i).alias(name) for i, name in enumerate(RECORD_FIELDS)]
