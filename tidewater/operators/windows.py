"""Window calculations: group totals on every row, running totals, first/last and lead.

No operator here sorts a whole key group in one task: group totals and first/last values are
aggregates joined back on the key, and running totals and next values work in two levels, a
small per-key table of bucket totals or distinct values plus windows partitioned by
(key, bucket). A key holding a large share of the rows is therefore spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.storage import stored

from tidewater.operators.joins import null_safe_join


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _order(order: Sequence) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def partition_total(df: DataFrame, keys, value: str, out: str = "partition_total",
                    result_type: str = "bigint") -> DataFrame:
    """Each row with the sum of ``value`` over all rows sharing its keys (NULL keys form one
    group; NULL values are ignored; NULL when a group has no value).

    Same result as ``sum(value) OVER (PARTITION BY keys)``, computed as a partially aggregated
    group-by joined back on the keys NULL-safely. The joined side has one row per group; it is
    broadcast when small, and adaptive execution splits a hot group on the row side.
    """
    keys = _keys(keys)
    totals = df.groupBy(*keys).agg(F.sum(value).cast(result_type).alias(out))
    return null_safe_join(df, totals, keys, "left")


def _join_back(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left join on ``cols`` compared NULL-safely; ``right`` may derive from ``left``, so its
    join columns are renamed first and dropped afterwards."""
    renamed = right.select(*[F.col(c).alias(f"__j{i}") for i, c in enumerate(cols)],
                           *[c for c in right.columns if c not in cols])
    cond = None
    for i, c in enumerate(cols):
        e = left[c].eqNullSafe(renamed[f"__j{i}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, "left").drop(*[f"__j{i}" for i in range(len(cols))])


def _slots(cols: Sequence[str]) -> dict[str, Column]:
    """Non-NULL stand-ins for possibly NULL columns: the value as text (empty for NULL) and a NULL
    flag. Partitioning a window and a join on the same plain columns lets the join reuse the
    window's partitioning instead of shuffling the rows again."""
    out = {}
    for i, c in enumerate(cols):
        out[f"__s{i}"] = F.coalesce(F.col(c).cast("string"), F.lit(""))
        out[f"__n{i}"] = F.col(c).isNull()
    return out


def running_total(df: DataFrame, keys, order: Sequence[str], value: str, frame: str = "rows",
                  out: str = "running_total", result_type: str = "bigint", range_out: str | None = None) -> DataFrame:
    """Cumulative sum of ``value`` per key in ``order`` (column names, ascending, NULLs first);
    NULL values add nothing and the result is NULL until a value has been seen.

    ``frame='range'`` sums every row whose first order column is not after the current row's
    (rows sharing it share one value); ``frame='rows'`` counts rows up to the current one.
    With ``frame='rows'`` and ``range_out``, the range total is added too, from the same
    bucket totals.

    Computed in two levels so that a key holding a large share of rows is never sorted in one
    task: rows are bucketed by the first order column, bucket totals are partially aggregated
    and prefix-summed per key over the (few) buckets, and only the rows-frame part is a window,
    partitioned by (key, bucket).
    """
    keys = _keys(keys)
    bucket, rest = order[0], list(order[1:])
    v = F.col(value)
    slots = _slots([*keys, bucket])
    tagged = df.withColumns(slots)
    per_bucket = tagged.groupBy(*keys, bucket, *slots).agg(F.sum(v).alias("__bsum"), F.count(v).alias("__bcnt"))
    upto = Window.partitionBy(*keys).orderBy(F.col(bucket).asc_nulls_first()) \
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = per_bucket.select(
        *slots,
        F.sum(F.coalesce("__bsum", F.lit(0))).over(upto).alias("__psum"),
        F.sum("__bcnt").over(upto).alias("__pcnt"),
        F.coalesce("__bsum", F.lit(0)).alias("__own_sum"), F.col("__bcnt").alias("__own_cnt"))
    range_total = F.when(F.col("__pcnt") > 0, F.col("__psum")).cast(result_type)
    if frame == "range":
        joined = tagged.join(prefix, list(slots), "left")
        return joined.select(*df.columns, range_total.alias(out))
    if frame != "rows":
        raise ValueError("frame must be 'rows' or 'range'")
    inner = Window.partitionBy(*slots).orderBy(*_order(rest)) \
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = tagged.withColumns({"__isum": F.sum(v).over(inner), "__icnt": F.count(v).over(inner)})
    joined = rows.join(prefix, list(slots), "left")
    before_sum = F.col("__psum") - F.col("__own_sum")
    before_cnt = F.col("__pcnt") - F.col("__own_cnt")
    total = F.when(before_cnt + F.col("__icnt") > 0, before_sum + F.coalesce("__isum", F.lit(0)))
    extra = [range_total.alias(range_out)] if range_out else []
    return joined.select(*df.columns, total.cast(result_type).alias(out), *extra)


def first_last(df: DataFrame, keys, order: Sequence, value: str, ignore_nulls: bool = False,
               first_as: str = "first_value", last_as: str = "last_value",
               non_null_as: tuple[str, str] | None = None) -> DataFrame:
    """First and last ``value`` per key in ``order`` (ascending, NULLs first).

    The frame is the entire key group: the first and last rows are the minimum
    and maximum of the ordering struct, a decomposable aggregate joined back on the key, so a
    hot key is reduced in every task instead of sorted in one. ``non_null_as`` names two more
    outputs, the first and last non-NULL values, taken in the same aggregate. ``ignore_nulls``
    skips NULL values. For values up to each row see :func:`first_last_so_far`.
    """
    keys = _keys(keys)
    ordering = F.struct(*[F.col(o) for o in order], F.col(value).alias("__v"))
    non_null = F.when(F.col(value).isNotNull(), ordering)
    main = non_null if ignore_nulls else ordering
    aggs = [F.min(main)["__v"].alias(first_as), F.max(main)["__v"].alias(last_as)]
    if non_null_as:
        aggs += [F.min(non_null)["__v"].alias(non_null_as[0]), F.max(non_null)["__v"].alias(non_null_as[1])]
    ends = df.groupBy(*keys).agg(*aggs)
    return null_safe_join(df, ends, keys, "left")


def first_last_so_far(df: DataFrame, keys, period: str, value: str, ignore_nulls: bool = False,
                      first_as: str = "first_value", last_as: str = "last_value") -> DataFrame:
    """First and last ``value`` of each key up to every row's ``period`` (ascending, NULLs first).

    Rows of one period see each other and share one result; among them the smallest value comes
    first, NULL before all. ``ignore_nulls`` skips NULL values. Rows are reduced to one per key and
    period before anything is sorted.
    """
    keys = _keys(keys)
    lowest = F.min(value) if ignore_nulls else F.min(F.struct(F.col(value).alias("__v")))["__v"]
    periods = df.groupBy(*keys, period).agg(lowest.alias("__low"), F.max(value).alias("__high"))
    upto = Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = periods.select(*keys, period, F.first("__low", ignorenulls=ignore_nulls).over(upto).alias(first_as),
                          F.last("__high", ignorenulls=ignore_nulls).over(upto).alias(last_as))
    return null_safe_join(df, ends, [*keys, period], "left")


def carry_forward(df: DataFrame, keys, period: str, value: str, lowest, highest, first_as: str = "first_good",
                  last_as: str = "last_good", period_as: str = "period_last_good") -> DataFrame:
    """First and last usable ``value`` of each key up to every row, in order of ``period`` and then
    ``value`` (both ascending, NULLs first); usable values lie between ``lowest`` and ``highest``.

    ``period_as`` also looks at the rest of the row's own period. Within a period the values
    ascend, so its smallest and largest usable value tell all that its rows can see of it. Rows
    are therefore reduced to one per key and period before anything is sorted.
    """
    keys = _keys(keys)
    v = F.col(value)
    usable = F.when(v.between(F.lit(lowest), F.lit(highest)), v)
    periods = df.groupBy(*keys, period).agg(F.min(usable).alias("__low"), F.max(usable).alias("__high"))
    before = Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.withColumns({"__first": F.first("__low", ignorenulls=True).over(before),
                                   "__last": F.last("__high", ignorenulls=True).over(before)})
    reached = v >= F.lit(lowest)  # the row stands at or after the period's smallest usable value
    return null_safe_join(df, periods, [*keys, period], "left").withColumns({
        first_as: F.coalesce("__first", F.when(reached, F.col("__low"))),
        last_as: F.coalesce(F.when(reached & F.col("__high").isNotNull(), F.least(v, F.col("__high"))), F.col("__last")),
        period_as: F.coalesce("__high", "__last"),
    }).drop("__low", "__high", "__first", "__last")


def next_value(df: DataFrame, keys, order: Sequence, value: str, nulls: str = "first",
               out: str = "next_value", tiebreak: Sequence = (), also: dict[str, str] | None = None) -> DataFrame:
    """The next row's ``value`` per key, ordering ``value`` ascending with NULLs ``'first'`` or
    ``'last'``, then by ``order`` and ``tiebreak``; the last row gets NULL. ``also`` maps more
    output names to NULL placements, computed in the same pass.

    Rows sharing a value form a bucket. Inside a bucket the next row holds the same value, so
    only its last row, found by an aggregate, needs the next distinct value, taken with ``lead`` over
    the key's distinct values (a small table). Equal rows are counted before anything is shuffled, and no
    bucket is sorted, so neither a hot key nor a hot value is a load for one task.
    """
    keys = _keys(keys)
    outs = {out: nulls, **(also or {})}
    v = F.col(value)
    slots = _slots([*keys, value])
    place = F.struct(*dict.fromkeys([*order, *tiebreak, *df.columns]))  # equal rows only share a place
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__rows")).withColumns(slots)
    buckets = counted.groupBy(*slots).agg(F.first(v).alias("__value"), F.max(place).alias("__last"), *[F.first(k).alias(f"__key_{i}") for i, k in enumerate(keys)])
    by_key = Window.partitionBy(*[f"__key_{i}" for i in range(len(keys))])
    held = F.col("__value")
    following = buckets.select(*slots, "__last", *[
        F.lead(held).over(by_key.orderBy(held.asc_nulls_first() if placement == "first" else held.asc_nulls_last())).alias(f"__next_{i}")
        for i, placement in enumerate(outs.values())])
    joined = counted.join(following, list(slots), "left").withColumn("__row", F.explode(F.sequence(F.lit(1), "__rows")))
    last_in_bucket = (F.col("__row") == 1) & place.eqNullSafe(F.col("__last"))
    return joined.select(*df.columns, *[
        F.when(last_in_bucket, F.col(f"__next_{i}")).otherwise(F.col(value)).alias(name)
        for i, name in enumerate(outs)])


def running_sum_overall(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Each row with the sum of ``value`` over all rows up to it in ``order``, whose values are distinct.

    Rows are dealt into ranges of about equal size. Each range is summed on its own, and starts from the
    total of the ranges before it, of which there are as many as tasks; no task sorts all rows.
    """
    ranges = stored(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranges.groupBy("_range").agg(F.sum(value).alias("_total")).withColumn("_all", F.lit(0))
    earlier = Window.partitionBy("_all").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = F.sum(value).over(Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranges.withColumn("_inside", inside).join(starts, "_range").select(*df.columns, (F.col("_start") + F.col("_inside")).alias(out))


def attach_global_total(df: DataFrame, value: str, out: str = "grand_total", result_type: str = "bigint") -> DataFrame:
    """Each row with the table-wide sum of ``value``.

    The total is a one-row aggregate (partial sums per task, one final row) broadcast to every
    task, instead of a window without partition keys, which would move all rows to one task.
    """
    total = df.agg(F.sum(value).cast(result_type).alias(out))
    return df.crossJoin(F.broadcast(total))
