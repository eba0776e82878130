"""Labelled feature vectors: conversion, column statistics and correlation matrices.

Statistics use MLlib's ``Summarizer`` (one distributed aggregation) and ``Correlation``
(a distributed Gram matrix). For Spearman correlation, values are first replaced by ranks, found from how
often each occurs, so that common values are no load. Only the correlation matrix, sized by the vector width
and not by the data, is brought to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.storage import stored


def sparse_to_dense_array(indices, values, size: int) -> Column:
    """A dense ``array<double>`` of width ``size`` from zero-based ``indices`` and their
    ``values``; absent positions are 0. An index outside the width raises an error."""
    at = F.col(indices) if isinstance(indices, str) else indices
    outside = (F.array_max(at) >= size) | (F.array_min(at) < 0)
    # Checked where the map is built, which Spark does once for all positions.
    problem = F.raise_error(F.concat(F.lit(f"index outside a vector of width {size}: "), at.cast("string"))).cast("array<int>")
    m = F.map_from_arrays(F.when(outside, problem).otherwise(at.cast("array<int>")), (F.col(values) if isinstance(values, str) else values).cast("array<double>"))
    return F.array(*[F.coalesce(F.try_element_at(m, F.lit(i)), F.lit(0.0)) for i in range(size)])


def to_vector(indices, values, size: int) -> Column:
    """An MLlib vector column from sparse ``indices``/``values`` arrays."""
    return array_to_vector(sparse_to_dense_array(indices, values, size))


def vector_nonzeros(vector) -> tuple[Column, Column]:
    """``(indices, values)`` arrays of the non-zero entries of a vector, indices ascending."""
    arr = vector_to_array(F.col(vector) if isinstance(vector, str) else vector)
    idx = F.filter(F.sequence(F.lit(0), F.size(arr) - 1), lambda i: F.get(arr, i) != 0)
    return idx, F.transform(idx, lambda i: F.get(arr, i))


def vector_stats(df: DataFrame, column: str = "features") -> DataFrame:
    """Per-dimension statistics of a vector column, one row per dimension ``dim``:
    ``row_count, mean, variance`` (sample; NULL below two rows), ``num_nonzeros, min_value,
    max_value, norm_l1, norm_l2``. Implicit zeros of sparse vectors count everywhere."""
    metrics = ["count", "mean", "variance", "numNonZeros", "min", "max", "normL1", "normL2"]
    s = df.select(Summarizer.metrics(*metrics).summary(F.col(column)).alias("s"))
    arrays = {m: vector_to_array(F.col(f"s.{m}")) for m in metrics if m != "count"}
    zipped = s.select(F.col("s.count").alias("row_count"), F.posexplode(F.arrays_zip(
        *[arrays[m].alias(m) for m in arrays])).alias("dim", "z"))
    return zipped.select(
        F.col("dim").cast("int").alias("dim"), F.col("row_count").cast("bigint").alias("row_count"),
        F.col("z.mean").alias("mean"),
        F.when(F.col("row_count") >= 2, F.col("z.variance")).alias("variance"),
        F.col("z.numNonZeros").cast("bigint").alias("num_nonzeros"),
        F.col("z.min").alias("min_value"), F.col("z.max").alias("max_value"),
        F.col("z.normL1").alias("norm_l1"), F.col("z.normL2").alias("norm_l2"))


def correlation_matrix(df: DataFrame, column: str = "features", method: str = "pearson") -> DataFrame:
    """All-pairs correlation as rows ``(i, j, corr)``.

    ``method`` is 'pearson' or 'spearman'. Undefined cells (a constant dimension) are NULL; the
    diagonal is always 1.0.
    """
    vectors = rank_vectors(df, column) if method == "spearman" else df.select(column)
    if vectors.isEmpty():
        return df.sparkSession.createDataFrame([], "i int, j int, corr double")
    matrix = Correlation.corr(vectors, column).head()[0].toArray()
    n = matrix.shape[0]
    rows = []
    for i in range(n):
        for j in range(n):
            v = float(matrix[i, j])
            rows.append((i, j, 1.0 if i == j else (None if math.isnan(v) else v)))
    return df.sparkSession.createDataFrame(rows, "i int, j int, corr double")


def _value_ranks(counts: DataFrame) -> DataFrame:
    """``dim, value, times`` with the average ``rank`` that the copies of each value share.

    Running counts are taken within narrow ranges of values (steps of about 1 % in size) and
    then over the ranges, so that no task sorts all values of a dimension.
    """
    v = F.col("value")
    size = F.floor(F.least(F.log2(F.abs(v)) + 1100, F.lit(2200.0)) * 64)
    ranged = counts.withColumn("range", F.when(v == 0, 0).when(v < 0, -size).otherwise(size))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    lower = ranged.groupBy("dim", "range").agg(F.sum("times").alias("total")).select(
        "dim", "range", F.coalesce(F.sum("total").over(before("dim").orderBy("range")), F.lit(0)).alias("lower"))
    inside = F.coalesce(F.sum("times").over(before("dim", "range").orderBy("value")), F.lit(0))
    return ranged.withColumn("inside", inside).join(lower, ["dim", "range"]).select(
        "dim", "value", "times", (F.col("lower") + F.col("inside") + (F.col("times") + 1) / 2).alias("rank"))


def rank_vectors(df: DataFrame, column: str = "features") -> DataFrame:
    """The vectors with each value replaced by its rank in its dimension, for rank correlation.

    Tied values share their average rank. Values are ranked by counts per distinct value. Ranks are measured from
    the rank of zero, which changes no correlation and lets zeros be counted instead of moved; a dimension
    whose values are all equal is zero throughout.
    """
    spark = df.sparkSession
    arrays = df.select(F.monotonically_increasing_id().alias("row"), vector_to_array(F.col(column)).alias("a")).filter("a is not null")
    # Vectors are read several times below: convert them once, and spread those of a large file over all tasks.
    numbered = stored(arrays.repartition(spark.sparkContext.defaultParallelism, "row") if arrays.rdd.getNumPartitions() == 1 else arrays, "arrays")
    rows, width = numbered.agg(F.count("a"), F.max(F.size("a"))).first()
    entries = numbered.select("row", F.posexplode("a").alias("dim", "value")).filter("value <> 0")
    counts = entries.groupBy("dim", "value").agg(F.count(F.lit(1)).alias("times"))
    dims = spark.range(width or 0).select(F.col("id").cast("int").alias("dim"))
    zeros = dims.join(counts.groupBy("dim").agg(F.sum("times").alias("filled")), "dim", "left").select(
        "dim", F.lit(0.0).alias("value"), (F.lit(rows) - F.coalesce("filled", F.lit(0))).alias("times"))
    ranks = _value_ranks(counts.union(zeros))
    varies = F.count_if(F.col("times") > 0) > 1
    starts = ranks.groupBy("dim").agg(F.max(F.when(F.col("value") == 0, F.col("rank"))).alias("zero"), varies.alias("varies")).filter("varies")
    ranks = ranks.join(starts, "dim").select("dim", "value", (F.col("rank") - F.col("zero")).alias("x"))
    ranked = entries.join(ranks, ["dim", "value"]).groupBy("row").agg(F.collect_list(F.struct("dim", "x")).alias("a"))
    filled = stored(ranked.select(to_vector(F.col("a.dim"), F.col("a.x"), width or 0).alias(column)), "ranks")
    blank = spark.range(rows - filled.count()).select(array_to_vector(F.array_repeat(F.lit(0.0), width or 0)).alias(column))
    return filled.union(blank)


def label_summary(df: DataFrame, label: str = "label") -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the label, in one row."""
    c = F.col(label)
    return df.agg(F.count(c).alias("label_count"), F.avg(c).alias("label_mean"),
                  F.stddev_samp(c).alias("label_stddev"), F.min(c).alias("label_min"), F.max(c).alias("label_max"))
