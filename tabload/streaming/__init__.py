"""Continuous loading with Structured Streaming."""

from tabload.streaming.ingest import (
    FILE_POSITION,
    LINE_POSITION,
    KeyedTableSink,
    file_row_stream,
    landing_file_stream,
    line_stream,
    merge_updates,
    start_file_ingest,
    start_line_ingest,
)

__all__ = [
    "FILE_POSITION",
    "LINE_POSITION",
    "KeyedTableSink",
    "file_row_stream",
    "landing_file_stream",
    "line_stream",
    "merge_updates",
    "start_file_ingest",
    "start_line_ingest",
]
