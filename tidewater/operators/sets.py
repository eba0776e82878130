"""Set operations over bags of rows."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional union with duplicates kept; names come from the first input."""
    if not dfs:
        raise ValueError("nothing to union")
    width = len(dfs[0].columns)
    for d in dfs[1:]:
        if len(d.columns) != width:
            raise ValueError("positional union needs inputs of equal width")
    return functools.reduce(DataFrame.union, dfs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Append by column name; a column missing from an input is NULL for its rows."""
    if not dfs:
        raise ValueError("nothing to union")
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def table_diff(before: DataFrame, after: DataFrame, side_col: str = "side") -> DataFrame:
    """Order-free comparison of two bags of rows with the same columns.

    A row held ``m`` times in ``before`` and ``k`` times in ``after`` appears ``|m - k|`` times,
    labelled 'before' or 'after' by the side holding more. NULLs compare equal.

    Both directions come from one partially aggregated pass: rows are tagged +1 (before) and
    -1 (after), summed per distinct row, and rows with a non-zero balance are repeated
    ``|balance|`` times. Two ``EXCEPT ALL`` would shuffle both inputs twice.
    """
    cols = before.columns
    tagged = (before.select(*cols, F.lit(1).alias("__delta"))
              .unionByName(after.select(*cols, F.lit(-1).alias("__delta"))))
    balance = (tagged.groupBy(*cols).agg(F.sum("__delta").alias("__balance"))
                     .filter(F.col("__balance") != 0))
    return balance.select(
        F.when(F.col("__balance") > 0, F.lit("before")).otherwise(F.lit("after")).alias(side_col),
        *cols,
        F.explode(F.sequence(F.lit(1), F.abs("__balance"))).alias("__copy"),
    ).drop("__copy")
