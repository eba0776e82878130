"""Publishing each line once while files arrive that may repeat or re-send it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.streaming.batches import FinishedBatches, run_available


def publish_once(lines: DataFrame, key: str, file: str, landed: str, folder: str, remember: dt.timedelta) -> DataFrame:
    """Append lines that have arrived to an output table, each ``key`` once, and return that table.

    ``lines`` is a stream of whole files in the order of ``landed``. A line is dropped if a line with its key was kept
    from the same file, or from an earlier one that landed at most ``remember`` before. A dropped line does
    not extend that time. How many files a batch holds makes no difference. The table and the
    checkpoint are under ``folder``; calling this again with the same folder goes on where the stream stopped.

    What is remembered are the keys of lines kept within the time limit, read from the output of
    batches recent enough to hold any; older output is not looked at.
    """
    spark, done = lines.sparkSession, FinishedBatches(lines.sparkSession, f"{folder}/lines")
    schema, limit = lines.schema, F.make_dt_interval(secs=F.lit(remember.total_seconds()))
    reach: dict[str, dt.datetime] = {}

    def last_landed(output: str) -> dt.datetime | None:
        if output not in reach:
            reach[output] = spark.read.schema(schema).parquet(output).agg(F.max(landed)).first()[0]
        return reach[output]

    def recent(since: dt.datetime) -> list[str]:
        """Output folders, newest first, until one that ends before ``since``."""
        found = []
        for number in sorted(done.folders, reverse=True):
            last = last_landed(done.folders[number])
            if last is not None and last < since:
                break
            found.append(done.folders[number])
        return found

    def apply(batch: DataFrame, number: int) -> None:
        def keep(to: str) -> None:
            first, last = batch.agg(F.min(landed), F.max(landed)).first()
            others = [c for c in batch.columns if c not in (landed, file, key)]
            arrivals = batch.groupBy(key).agg(F.array_sort(F.collect_set(F.struct(landed, file, *others))).alias("_lines"))
            since = first - remember if first is not None else None
            folders = recent(since) if since is not None else []
            if folders:
                kept = batch.sparkSession.read.schema(schema).parquet(*folders).filter(F.col(landed) >= F.lit(since))
                arrivals = arrivals.join(kept.groupBy(key).agg(F.max(landed).alias("_last")), key, "left")
            else:
                arrivals = arrivals.withColumn("_last", F.lit(None).cast("timestamp"))
            start = F.struct(F.col("_last").alias("last"), F.slice("_lines", 1, 0).alias("kept"))

            def step(state, line):
                fresh = state["last"].isNull() | (line[landed] > state["last"] + limit)
                return F.when(fresh, F.struct(line[landed].alias("last"), F.concat(state["kept"], F.array(line)).alias("kept"))).otherwise(state)

            chosen = arrivals.select(key, F.aggregate("_lines", start, step)["kept"].alias("_kept")).select(key, F.explode("_kept").alias("_line"))
            chosen.select(key, "_line.*").select(*batch.columns).write.parquet(to)
            reach[to] = last  # that of the lines kept is no later

        done.run(number, keep)

    run_available(lines, f"{folder}/checkpoint", apply)
    return spark.read.schema(schema).parquet(*done.folders.values()) if done.folders else spark.createDataFrame([], schema)


def with_late_repeats(lines: DataFrame, key: str, file: str, landed: str) -> DataFrame:
    """The published lines with ``late_repeat``: whether the key had been published before, longer ago than is remembered."""
    return lines.withColumn("late_repeat", F.row_number().over(Window.partitionBy(key).orderBy(landed, file)) > 1)
