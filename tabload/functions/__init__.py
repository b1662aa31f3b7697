"""Column expressions shared by every job."""

from tabload.functions.fields import (
    CELL_QUALIFIERS,
    MAX_KEY_BYTES,
    RECORD_FIELDS,
    defect_reason,
    field_at,
    tab_fields,
)
from tabload.functions.text import decode_utf8, gunzip, split_text_lines

__all__ = [
    "CELL_QUALIFIERS",
    "MAX_KEY_BYTES",
    "RECORD_FIELDS",
    "decode_utf8",
    "defect_reason",
    "field_at",
    "gunzip",
    "split_text_lines",
    "tab_fields",
]
