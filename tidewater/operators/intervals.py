"""Periods in which something is held more than once, such as a stand by two flights.

All joins are on equal keys and moments, so no pairs of intervals are formed and a key with very many
intervals is spread over tasks: running counts are kept within (key, day) and carried on from day to day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.windows import running_total
from tidewater.sources.storage import stored

NEVER = "timestamp_micros(253402300799999999)"  # an end that sorts after all others
DAY = "date_trunc('DAY', moment)"


def next_start(df: DataFrame, key: str, start: str, out: str) -> DataFrame:
    """Each distinct ``key, start`` with the key's next later start, NULL for the last one."""
    starts = df.groupBy(key, start).agg(F.date_trunc("day", F.first(start)).alias("_day"))
    days = starts.groupBy(key, "_day").agg(F.min(start).alias("_first"))
    following = days.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_next_day"))
    own = F.lead(start).over(Window.partitionBy(key, "_day").orderBy(start))
    return starts.withColumn("_next", own).join(following, [key, "_day"]).select(key, start, F.coalesce("_next", "_next_day").alias(out))


def merged(intervals: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """``keys, start, end`` with overlapping and touching intervals of the same keys made one."""
    by_start = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.select(*keys, start, end).distinct().withColumn("_new", F.when(F.col(start) <= reach, 0).otherwise(1))
    return marked.withColumn("_group", F.sum("_new").over(by_start)).groupBy(*keys, "_group").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_group")


def shared_periods(intervals: DataFrame, key: str, holder: str, start: str, end: str) -> DataFrame:
    """``key, from_time, to_time, holder, most``: the longest periods in which two or more holders have a key.

    An interval holds its key from ``start`` up to, but not including, ``end``; for a NULL ``end`` it never
    ends, and one that ends by its start holds nothing. There is a row for each period and holder that has
    the key at some moment of it; ``most`` is the largest number of holders at one moment.
    """
    ends = intervals.withColumn(end, F.coalesce(end, F.expr(NEVER))).filter(F.col(end) > F.col(start))
    held = stored(merged(ends, [key, holder], start, end), "held")

    change = lambda at, by: F.struct(F.col(at).alias("moment"), F.lit(by).alias("change"))
    changes = held.select(key, F.inline(F.array(change(start, 1), change(end, -1)))).groupBy(key, "moment").agg(F.sum("change").alias("change"))
    counted = running_total(changes.withColumn("_day", F.expr(DAY)), key, ["_day", "moment"], "change", out="n")
    opens = ((F.col("n") >= 2) & (F.col("n") - F.col("change") < 2)).cast("int")
    # ``period`` counts the periods of the key that have begun so far.
    moments = stored(running_total(counted.withColumn("opens", opens), key, ["_day", "moment"], "opens", out="period").drop("_day"), "moments")

    periods = moments.filter("n >= 2 or n - change >= 2").groupBy(key, "period").agg(
        F.min("moment").alias("from_time"), F.max(F.when(F.col("n") < 2, F.col("moment"))).alias("to_time"), F.max("n").alias("most"))
    at_start = moments.select(key, F.col("moment").alias(start), (F.col("period") + (F.col("n") < 2).cast("int")).alias("_first"))
    at_end = moments.select(key, F.col("moment").alias(end), (F.col("period") - F.col("opens")).alias("_last"))
    holders = (held.join(at_start, [key, start]).join(at_end, [key, end]).filter("_first <= _last")
               .select(key, holder, F.explode(F.sequence("_first", "_last")).alias("period")).distinct())
    return holders.join(periods, [key, "period"]).select(
        key, "from_time", F.when(F.col("to_time") < F.expr(NEVER), F.col("to_time")).alias("to_time"), holder, "most")
