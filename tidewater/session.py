"""Session construction with the settings the jobs are tuned for."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1 << 20

# Settings every job relies on: UTC wall clock for epoch arithmetic, adaptive execution to
# coalesce small shuffles and split skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewater", conf: dict | None = None) -> SparkSession:
    """Return a session with the library defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, total_cores: int, split_bytes: int = 128 * MIB,
               shuffle_partition_bytes: int = 256 * MIB) -> dict:
    """Settings sized for a job reading ``input_bytes`` on ``total_cores`` executor cores.

    * Scan splits of ``split_bytes`` so each read task holds a bounded slice of a file.
    * A shuffle width that keeps a partition near ``shuffle_partition_bytes`` if the whole input
      were shuffled (an upper bound: pruning and partial aggregation shrink it, and adaptive
      execution coalesces small partitions at run time) and at least two waves of tasks.
    * Skewed join partitions (several times the advisory size) are split at run time.
    """
    wanted = math.ceil(input_bytes / shuffle_partition_bytes)
    partitions = max(2 * total_cores, wanted)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * shuffle_partition_bytes),
    }
