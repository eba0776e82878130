"""A history dimension that is kept up to date while update batches arrive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changes import BATCH_COLUMNS, Scd2Spec, clean_updates, scd2_trace
from tidewater.streaming.batches import FinishedBatches, run_available

STORED = -1  # stands for the dimension as it was before the first batch


def follow_updates(updates: DataFrame, dim: DataFrame, spec: Scd2Spec, folder: str) -> DataFrame:
    """Apply the update batches that have arrived to ``dim`` and return the whole history.

    ``updates`` is a stream that brings one whole update batch, or several, after another in ascending order. The
    rules are those of :func:`scd2_apply`; ``opened_batch`` and ``closed_batch`` name the batches that
    opened and closed each version. Everything is kept under ``folder``: calling this again with the same folder
    goes on where the stream stopped, and then ``dim`` is not read.

    Each batch is joined with live versions only, about one for each key. What an update has closed for good is
    written once and not read again until the history is asked for. Conflicting updates are set aside under
    ``quarantine`` in the folder of their batch.
    """
    spark, done = dim.sparkSession, FinishedBatches(dim.sparkSession, f"{folder}/history")
    columns = [*spec.dim_columns, *BATCH_COLUMNS]

    def write(versions: DataFrame, to: str) -> None:
        versions.withColumn("part", F.col("live")).write.partitionBy("part").parquet(f"{to}/versions")

    def read(session: SparkSession, folders: Iterable[str]) -> DataFrame:
        # Live versions and others are in files of their own, so a filter on ``live`` leaves out whole files.
        return session.read.schema(schema).option("recursiveFileLookup", "true").parquet(*[f"{f}/versions" for f in folders])

    def apply(batch: DataFrame, number: int) -> None:
        before = done.latest()

        def merge(to: str) -> None:
            group = [spec.batch, spec.key, spec.effective]
            batch.join(clean_updates(batch, spec)[1], group, "left_semi").write.parquet(f"{to}/quarantine")
            live = read(batch.sparkSession, [before]).filter("live").select(*columns)
            write(scd2_trace(live, batch, spec), to)

        done.run(number, merge)

    nothing = spark.createDataFrame([], updates.schema)
    stored = scd2_trace(dim.select(*spec.dim_columns), nothing, spec)
    schema = stored.schema
    done.run(STORED, lambda to: write(stored, to))
    run_available(updates, f"{folder}/checkpoint", apply)
    settled = read(spark, done.folders.values()).filter("not live")
    return settled.unionByName(read(spark, [done.latest()]).filter("live")).select(*columns)
