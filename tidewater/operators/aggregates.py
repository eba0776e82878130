"""Grouped and whole-table aggregates.

Every aggregate here is decomposable, so Spark computes partial results before the shuffle
(partial then final ``HashAggregate``); a key holding a large share of rows is reduced to one
row per map task before it moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_total(df: DataFrame, keys, value: str, out: str | None = None, result_type: str = "bigint") -> DataFrame:
    """Sum of ``value`` per key (NULL values ignored), as ``result_type``; NULL keys form a group."""
    out = out or f"total_{value}"
    return df.groupBy(*_keys(keys)).agg(F.sum(value).cast(result_type).alias(out))


def group_average(df: DataFrame, keys, values: Sequence[str], prefix: str = "avg_",
                  count_as: str | None = None) -> DataFrame:
    """Mean of each value column per key over non-NULL values; optionally the row count too."""
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [F.avg(v).alias(f"{prefix}{v}") for v in values]
    return df.groupBy(*_keys(keys)).agg(*aggs)


def global_aggregate(df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    """One row of whole-table aggregates, e.g. ``{'n': F.count(F.lit(1)), 'm': F.max('x')}``."""
    return df.agg(*[c.alias(name) for name, c in aggs.items()])


def count_by_key(df: DataFrame, keys, out: str = "count") -> DataFrame:
    """Rows per distinct key; NULL keys form their own group."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(out))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Numeric summary per column: ``column_name, value_count, mean, stddev, min_value,
    max_value`` as numbers (``describe`` returns text).

    One aggregation pass over all columns, then ``inline`` turns the single wide row into one
    row per column. ``stddev`` is the sample deviation, NULL with fewer than two values.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(v).alias("value_count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        ))
    return df.agg(F.array(*aggs).alias("s")).select(F.inline("s"))
