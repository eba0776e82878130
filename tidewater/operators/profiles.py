"""Column profiles of files that are stored once and add up to profiles of any set of files.

A profile holds, for each column, how many values and NULLs there are and a HyperLogLog sketch of the
values. Sketches of several files merge into that of all their values, so a value that comes again in
another file is not counted again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = "column_name string, row_count bigint, null_count bigint, sketch binary"
SKETCH_BITS = 12  # 4,096 registers: a standard error of 1.6 %


def profile_columns(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``by, column_name, row_count, null_count, sketch``: one row for each group and column.

    Everything is aggregated in one pass over the rows, in each task first.
    """
    # Sketches leave out empty text, so every value gets a mark in front.
    text = lambda c: F.concat(F.lit("="), F.col(c).cast("string"))
    rows = df.select(*[F.col(c).alias(f"_by{k}") for k, c in enumerate(by)], *[text(c).alias(f"_v{k}") for k, c in enumerate(columns)])
    groups = rows.groupBy(*[f"_by{k}" for k in range(len(by))]).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(f"_v{k}").alias(f"_n{k}") for k in range(len(columns))],
        *[F.hll_sketch_agg(f"_v{k}", F.lit(SKETCH_BITS)).alias(f"_s{k}") for k in range(len(columns))])
    profiles = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_n").alias("row_count"), (F.col("_n") - F.col(f"_n{k}")).alias("null_count"), F.col(f"_s{k}").alias("sketch"))
        for k, c in enumerate(columns)]))
    return groups.select(*[F.col(f"_by{k}").alias(c) for k, c in enumerate(by)], profiles)


def merge_profiles(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Profiles of several groups as one for each value of ``by`` and each column."""
    return profiles.groupBy(*by, "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.hll_union_agg("sketch").alias("sketch"))


def profiles_so_far(profiles: DataFrame, period: str) -> DataFrame:
    """``period, column_name, row_count, null_count, approx_distinct`` over all rows up to each period.

    Profiles are merged by period first, so what is joined has a row for each column and two periods at most.
    """
    each = merge_profiles(profiles, [period])
    periods = profiles.select(F.col(period).alias("_until")).distinct()
    upto = merge_profiles(each.join(periods, F.col(period) <= F.col("_until")).drop(period), ["_until"])
    return upto.select(F.col("_until").alias(period), "column_name", "row_count", "null_count", F.hll_sketch_estimate("sketch").alias("approx_distinct"))
