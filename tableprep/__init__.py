"""tableprep: batch ingestion, cleaning and analytics on Spark DataFrames.

The library reads raw exports (CSV, JSON Lines, XML, text, Parquet, JDBC),
cleans and types their columns, audits incomplete or malformed rows, enriches
them from lookup tables, aggregates and pivots them, and loads the results into
file tables.  Every job is a chain of DataFrame transformations, so Catalyst
plans it and the work runs on the executors; no data row passes through Python.

Sub-packages:

* ``functions``  column expressions (parsing, keys, bands, recoding)
* ``sources``    readers and writers
* ``operators``  table-level building blocks (shape, joins, aggregates, graph)
* ``plans``      the ingestion and reporting jobs, one module per data domain
* ``streaming``  incremental versions of the jobs on Structured Streaming
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
