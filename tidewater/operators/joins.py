"""Equi-joins and join diagnostics.

No join here forces a physical strategy on data of unknown size: Spark's planner broadcasts a
side only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-plans with run-time sizes and splits skewed partitions of a shuffled
join (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(on) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of both sides with equal keys; the key columns appear once."""
    return left.join(right, _keys(on), "inner")


def left_join(left: DataFrame, right: DataFrame, on, right_on=None) -> DataFrame:
    """Every left row, with right columns NULL where no right row matches.

    With ``right_on`` the key columns may differ in name; the right key columns are kept.
    """
    if right_on is None:
        return left.join(right, _keys(on), "left")
    lk, rk = _keys(on), _keys(right_on)
    cond = [left[a] == right[b] for a, b in zip(lk, rk, strict=True)]
    return left.join(right, cond, "left")


def aliased_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str, select: Sequence,
                 how: str = "left", left_alias: str = "l", right_alias: str = "r") -> DataFrame:
    """Join two tables whose non-key columns clash and pick columns by table alias.

    ``select`` items are qualified names such as ``'l.start_time'`` or ``Column`` objects
    built with ``F.col('r.total_time').alias(...)``.
    """
    l, r = left.alias(left_alias), right.alias(right_alias)
    cond = [F.col(f"{left_alias}.{k}") == F.col(f"{right_alias}.{k}") for k in _keys(on)]
    return l.join(r, cond, how).select(*[F.col(s) if isinstance(s, str) else s for s in select])


def enrich_chain(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply ``DataFrame -> DataFrame`` steps in order with ``DataFrame.transform``."""
    for step in steps:
        df = df.transform(step)
    return df


def join_fanout(left: DataFrame, right: DataFrame, on, min_right: int = 2) -> DataFrame:
    """Keys that would multiply rows in ``left ⋈ right``.

    One row per key present on both sides whose right-side count is at least ``min_right``:
    ``left_rows``, ``right_rows`` and ``joined_rows`` (their product). Both sides are reduced
    to one row per key with partial aggregation before the join, so hot keys cost nothing
    extra. NULL keys never match.
    """
    keys = _keys(on)
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("left_rows"))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("right_rows"))
    return (lc.join(rc.filter(F.col("right_rows") >= min_right), keys, "inner")
              .withColumn("joined_rows", F.col("left_rows") * F.col("right_rows")))


def null_safe_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join on keys compared with ``<=>`` so that NULL keys match each other.

    The right key columns are dropped from the result.
    """
    keys = _keys(on)
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
