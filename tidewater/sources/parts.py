"""A table stored in parts, of which publishing rewrites only those that changed.

Parts are written to new folders and a log says which folder holds a part at present. Files are never
changed or deleted, so readers of the table are not disturbed, and a publication that fails half-way leaves the
table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"
LOG = "version int, part string, folder string"


class PartedTable:
    """The table under ``root``, with rows of the given schema; ``part`` names a row's part."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, part: Column):
        self.spark, self.root, self.schema, self.part = spark, root.rstrip("/"), schema, part.cast("string")
        self.version, self.folders = 0, {}
        try:
            log = spark.read.schema(LOG).parquet(f"{self.root}/log")
            latest = log.groupBy("part").agg(F.max_by("folder", "version").alias("folder"), F.max("version").alias("version"))
            for row in latest.collect():  # one row per part
                self.version = max(self.version, row.version)
                self.folders[row.part] = row.folder
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise

    def read(self) -> DataFrame:
        """All rows as last published."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema) + f", {PART} string"
        table = self.spark.createDataFrame([], self.schema)
        for folder in sorted({f for f in self.folders.values() if f}):
            parts = [p for p, f in self.folders.items() if f == folder]
            table = table.unionByName(self.spark.read.schema(fields).parquet(folder).filter(F.col(PART).isin(parts)).drop(PART))
        return table

    def publish(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the table's content. Returns ``part, rows_before, rows_after, rows_added, rows_removed, rewritten``.

        Old and new rows are compared over all columns, NULL equal to NULL, in one shuffle.
        """
        columns = [f.name for f in self.schema]
        before = self.read().select(*columns, F.lit(1).alias("_b"), F.lit(0).alias("_a"))
        counts = before.union(rows.select(*columns, F.lit(0), F.lit(1))).groupBy(*columns).agg(F.sum("_b").alias("b"), F.sum("_a").alias("a"))
        total = lambda c: F.sum(c).cast("bigint")
        changes = counts.groupBy(self.part.alias("part")).agg(
            total(F.col("b")).alias("rows_before"), total(F.col("a")).alias("rows_after"), total(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("rows_added"),
            total(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("rows_removed")).withColumn("rewritten", (F.col("rows_added") > 0) | (F.col("rows_removed") > 0))
        found = changes.collect()  # one row per part
        report = self.spark.createDataFrame(found, changes.schema)
        filled = {r.part for r in found if r.rewritten and r.rows_after}
        emptied = {r.part for r in found if r.rewritten and not r.rows_after}
        if filled or emptied:
            self.version += 1
            folder = f"{self.root}/version-{self.version}-{uuid.uuid4().hex[:12]}"
            if filled:
                rows.select(*columns, self.part.alias(PART)).filter(F.col(PART).isin(sorted(filled))).write.partitionBy(PART).parquet(folder)
            entries = [(self.version, p, folder) for p in sorted(filled)] + [(self.version, p, None) for p in sorted(emptied)]
            self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
            self.folders |= {p: f for _, p, f in entries}
        return report
