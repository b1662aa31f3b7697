"""Turning raw file bytes into text lines.

Lines end at LF, CRLF or a lone CR (CRLF is one terminator).  An empty line
between two terminators is the line ``''``; text after the last terminator is
a line only if it is non-empty, so a zero-byte file has no lines.  Bytes that
are not valid UTF-8 become U+FFFD.  Only gzip decompression needs Python,
because Spark has no built-in for it; everything else stays in the JVM.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# One valid UTF-8 character, its bytes read as Latin-1 letters.
VALID_CHARACTER = (
    r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)

LINE_BREAK = "\r\n|\r|\n"


def decode_utf8(content: Column | str) -> Column:
    """Bytes to a string, each byte that is not valid UTF-8 replaced by U+FFFD.

    Only content with such bytes is cut into valid runs and single bytes.
    """
    content = F.col(content) if isinstance(content, str) else content
    text = content.cast("string")
    runs = F.regexp_extract_all(F.decode(content, "ISO-8859-1"), F.lit(f"(?s)(?:{VALID_CHARACTER}){{1,200}}|."), F.lit(0))
    mended = F.transform(runs, lambda run: F.coalesce(F.try_validate_utf8(F.encode(run, "ISO-8859-1").cast("string")), F.lit("\ufffd")))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.array_join(mended, ""))


def split_text_lines(text: Column | str) -> Column:
    """Array of lines of a text; an empty remainder after the last break is dropped."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, LINE_BREAK, -1)
    n = F.size(parts)
    return F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)
    ).otherwise(parts)


@pandas_udf(T.BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip members; apply only to rows known to be gzip."""
    return pd.Series(
        [None if c is None else gzip.decompress(c) for c in content], dtype=object
    )
