"""tidewater: table and stream jobs for everyday data work, expressed on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators grouped by family:

* ``tidewater.sources``    scans, sinks, landed API payloads and shared storage folders
* ``tidewater.functions``  column expressions (text parsing, time, compass headings)
* ``tidewater.operators``  projections, joins, aggregates, windows, set operations,
                           change capture, nested documents, vectors and audits
* ``tidewater.streaming``  incremental, checkpointed file ingestion
* ``tidewater.plans``      complete jobs over named tables, each ``(spark, tables_dir)``

Every operator stays inside Spark's DataFrame, MLlib and Structured Streaming APIs so that
Catalyst can push filters and prune columns, and nothing is gathered on the driver.
"""

__version__ = "0.1.0"
