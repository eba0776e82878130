"""Storage layout audit over a file inventory (``file_listing``: dataset, path, size, modified_at).

The same audit runs on a live folder by building the inventory with
:func:`tidewater.sources.files.list_files` and adding a ``dataset`` column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.audits import DEFAULT_MAX_PARTITION_BYTES, DEFAULT_OPEN_COST, file_layout_audit as audit
from tidewater.sources.files import csv_lines_export, csv_lines_scan, list_files, parquet_by_value, parquet_scan, read_table
from tidewater.sources.storage import run_folder


def file_layout_audit(spark: SparkSession, tables_dir: str, max_bytes: int = DEFAULT_MAX_PARTITION_BYTES,
                      open_cost: int = DEFAULT_OPEN_COST, cores: int = 8) -> DataFrame:
    """Per dataset: file count, bytes, size spread and skew, and estimated read partitions."""
    files = read_table(spark, tables_dir, "file_listing").select("dataset", "path", "size")
    return audit(files, max_bytes, open_cost, cores)


def _setting(spark: SparkSession, name: str) -> int:
    """A size setting in bytes; Spark accepts '128m', '128MB' and plain numbers."""
    number, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)i?b?", spark.conf.get(name).strip().lower()).groups()
    return int(number) << (10 * " kmgtp".index(unit or " "))


def read_partition_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated and actual read partitions of the order lines in three file layouts.

    The lines are stored as a few large CSV files, as one small Parquet file per landed file, and
    as Parquet files of about 1 MB; each layout is then read back and counted.
    """
    out_dir = out_dir or run_folder(spark, "read-partitions")
    feed = read_table(spark, tables_dir, "order_feed")
    stored_bytes, rows = list_files(spark, f"{tables_dir.rstrip('/')}/order_feed.parquet").agg(F.sum("size")).first()[0], feed.count()
    cores = int(spark.conf.get("spark.sql.files.minPartitionNum", None) or spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
                or spark.sparkContext.defaultParallelism)
    # As CSV, lines take about ten times their size in Parquet. Each core writes one file at most.
    parts = min(cores, -(-stored_bytes // (16 << 20)))
    csv_lines_export(feed.coalesce(parts), f"{out_dir}/large_csv", compression="none")
    parquet_by_value(feed, "source_file", f"{out_dir}/tiny_parquet", groups=64)
    feed.write.option("maxRecordsPerFile", max(1, rows * (1 << 20) // stored_bytes)).parquet(f"{out_dir}/medium_parquet")

    layouts = {"large_csv": csv_lines_scan(spark, f"{out_dir}/large_csv", feed.schema),
               "tiny_parquet": parquet_scan(spark, f"{out_dir}/tiny_parquet", feed.schema, recursive=True),
               "medium_parquet": parquet_scan(spark, f"{out_dir}/medium_parquet", feed.schema)}
    checks = []
    for name, lines in layouts.items():
        files = list_files(spark, f"{out_dir}/{name}").withColumn("dataset", F.lit(name))
        estimate = audit(files, _setting(spark, "spark.sql.files.maxPartitionBytes"), _setting(spark, "spark.sql.files.openCostInBytes"), cores)
        checks.append(estimate.crossJoin(lines.agg(F.count(F.lit(1)).alias("row_count"))).select(
            F.col("dataset").alias("layout"), "file_count", "total_bytes", "row_count", "split_bytes", "est_partitions",
            F.lit(lines.rdd.getNumPartitions()).alias("read_partitions")))
    return checks[0].union(checks[1]).union(checks[2])


# Reference SQL (DuckDB).
FILE_LAYOUT_AUDIT_SQL = """
WITH f AS (
  SELECT dataset, path, MAX(size) AS size FROM file_listing
  WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')
  GROUP BY dataset, path),
d AS (
  SELECT dataset, COUNT(*) AS file_count, CAST(SUM(size) AS BIGINT) AS total_bytes, MIN(size) AS min_size,
         MAX(size) AS max_size, AVG(size) AS mean_size,
         CAST(SUM(size) AS BIGINT) + COUNT(*) * 4194304 AS padded_bytes
  FROM f GROUP BY dataset)
SELECT dataset, file_count, total_bytes, min_size, max_size, mean_size,
       CASE WHEN mean_size = 0 THEN NULL ELSE max_size / mean_size END AS size_skew,
       padded_bytes,
       LEAST(134217728.0, GREATEST(4194304.0, padded_bytes / 8.0)) AS split_bytes,
       padded_bytes / LEAST(134217728.0, GREATEST(4194304.0, padded_bytes / 8.0)) AS est_partitions
FROM d
"""
