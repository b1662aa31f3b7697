"""Load tab-separated traffic logs into row-key ordered, column-family tables on Spark.

The package is organised by layer:

* ``tabload.functions``  column expressions (tab splitting, key checks, text decoding)
* ``tabload.sources``    readers for log tables, raw file rows and landing folders
* ``tabload.operators``  DataFrame-to-DataFrame steps (parse, deduplicate, merge, scan)
* ``tabload.plans``      jobs that touch storage (create, load, rewrite, export)
* ``tabload.streaming``  Structured Streaming ingest with restartable progress
* ``tabload.queries``    ready-made reports over a folder of input tables
"""

__version__ = "0.1.0"
