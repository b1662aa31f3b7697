"""Ready-made jobs over a folder of input tables, each a function of (spark, folder).

The folder holds ``log_lines``, ``log_files``, ``keyed_rows``,
``host_watchlist`` and ``scan_ranges`` as ``<name>.parquet``.  Jobs that write
(loads, rewrites, exports) work on a run-scoped copy of the catalog entry for
``keyed_rows`` in a fresh database under the session's shared folder, so the
input data is only ever read.
"""
