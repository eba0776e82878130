"""Table audits: column dictionary, read-partition profile and file layout estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

DEFAULT_MAX_PARTITION_BYTES = 134_217_728  # spark.sql.files.maxPartitionBytes default (128 MiB)
DEFAULT_OPEN_COST = 4_194_304  # spark.sql.files.openCostInBytes default (4 MiB)


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(c)
    return c.cast("string")


def data_dictionary(df: DataFrame) -> DataFrame:
    """One row per column: ``position, column_name, data_type, null_count, distinct_count``.

    Counts are exact. The table is unpivoted to ``(position, value)`` pairs and aggregated
    twice: first per distinct pair (partial aggregation collapses repeats and hot values in
    each task before the shuffle), then per column. Text is compared exactly; NULLs are
    counted, not treated as a value.
    """
    fields = df.schema.fields
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), _as_text(df, f.name).alias("value"))
        for i, f in enumerate(fields)
    ])).alias("p")).select("p.position", "p.value")
    per_value = pairs.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("position").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    names = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string")
    return names.join(per_column, "position", "left").select(
        "position", "column_name", "data_type",
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of ``df`` as read (``partition_id, row_count``).

    The partition id is taken before any shuffle, so for a plain scan it shows how Spark split
    the files into read tasks.
    """
    return (df.select(F.spark_partition_id().alias("partition_id"))
              .groupBy("partition_id").agg(F.count(F.lit(1)).alias("row_count")))


def file_layout_audit(files: DataFrame, max_bytes: int = DEFAULT_MAX_PARTITION_BYTES,
                      open_cost: int = DEFAULT_OPEN_COST, cores: int = 8) -> DataFrame:
    """Per dataset file layout from an inventory ``dataset, path, size``.

    A path listed twice counts once; files whose name starts with '_' or '.' (markers, checksum
    side files) are ignored. The read-partition estimate follows Spark's file scan sizing:
    ``padded = bytes + files * open_cost``, ``split = min(max_bytes, max(open_cost, padded /
    cores))``, ``estimate = padded / split`` (left fractional; bin packing is ignored).
    """
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    listed = (files.filter(~(name.startswith("_") | name.startswith(".")))
                   .groupBy("dataset", "path").agg(F.max("size").alias("size")))
    per = listed.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.avg("size").alias("mean_size"),
    )
    padded = F.col("total_bytes") + F.col("file_count") * F.lit(open_cost)
    split = F.least(F.lit(float(max_bytes)), F.greatest(F.lit(float(open_cost)), F.col("padded_bytes") / F.lit(cores)))
    return (per.withColumn("size_skew", F.try_divide(F.col("max_size").cast("double"), F.col("mean_size")))
               .withColumn("padded_bytes", padded.cast("bigint"))
               .withColumn("split_bytes", split)
               .withColumn("est_partitions", F.col("padded_bytes") / F.col("split_bytes"))
               .select("dataset", "file_count", "total_bytes", "min_size", "max_size", "mean_size", "size_skew",
                       "padded_bytes", "split_bytes", "est_partitions"))
