"""Output of a stream whose batches depend on what earlier ones wrote.

Spark hands a batch to its writer again if the stream stopped before the batch was recorded in the
checkpoint. Here each attempt writes to a new folder, which counts only once it is listed in a log under the
batch's number. A half-written attempt is never read, and a batch that is already listed is not run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "number bigint, folder string"


class FinishedBatches:
    """The folders of finished batches below ``root``, by number."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        try:
            rows = spark.read.schema(LOG).parquet(f"{self.root}/log").groupBy("number").agg(F.min("folder").alias("folder"))
            self.folders = {r.number: r.folder for r in rows.collect()}  # one row per batch
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            self.folders = {}

    def run(self, number: int, write: Callable[[str], None]) -> None:
        """Call ``write(folder)`` with a new folder, unless the batch is finished."""
        if number in self.folders:
            return
        folder = f"{self.root}/batch-{number}-{uuid.uuid4().hex[:12]}"
        write(folder)
        entry = self.spark.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(folder).alias("folder"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self.folders[number] = folder

    def latest(self) -> str | None:
        """The folder of the highest number."""
        return self.folders[max(self.folders)] if self.folders else None


def run_available(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Hand everything that has arrived to ``apply(batch, number)``, batch by batch, then stop.

    A later call with the same checkpoint goes on after the last finished batch.
    """
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
