"""Validation with a quarantine: good rows go on, rejected rows are set aside with a reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class QuarantineResult:
    accepted: DataFrame
    rejected: DataFrame
    report: DataFrame


def quarantine(df: DataFrame, rejected_when: Column, reason: str | Column, accepted_path: str,
               rejected_path: str, report_path: str | None = None, accepted_mode: str = "append") -> QuarantineResult:
    """Split ``df`` by a rejection condition and write both parts.

    Accepted rows are appended (by default) to ``accepted_path`` unchanged; rejected rows are
    written to ``rejected_path`` with a ``reason`` column. A NULL condition counts as accepted.
    The optional report holds this run's ``accepted_rows, rejected_rows``: the rejected rows as
    written, and the input's row count minus those (for a plain scan Spark takes the count from
    file metadata). Returned frames read the written folders, not the input.
    """
    flag = F.coalesce(rejected_when, F.lit(False))
    reason_col = reason if isinstance(reason, Column) else F.lit(reason)
    df.filter(~flag).write.mode(accepted_mode).parquet(accepted_path)
    df.filter(flag).withColumn("reason", reason_col).write.mode("errorifexists").parquet(rejected_path)
    spark = df.sparkSession
    accepted = spark.read.parquet(accepted_path)
    rejected = spark.read.parquet(rejected_path)
    report = (df.agg(F.count(F.lit(1)).alias("__input_rows"))
                .crossJoin(rejected.agg(F.count(F.lit(1)).alias("rejected_rows")))
                .select((F.col("__input_rows") - F.col("rejected_rows")).alias("accepted_rows"), "rejected_rows"))
    if report_path:
        report.write.mode("errorifexists").json(report_path)
        report = spark.read.schema("accepted_rows bigint, rejected_rows bigint").json(report_path)
    return QuarantineResult(accepted, rejected, report)


def check_rules(df: DataFrame, rules: list[str], path: str) -> DataFrame:
    """Each rule's outcome over ``df``: ``rule_no, rule, true_lines, false_lines, null_lines, sole_failures``.

    Rules are SQL predicates. A row fails if any rule is not TRUE for it; ``sole_failures`` counts
    the rows that fail by this rule alone. Rows are written once, to a new folder ``path`` with
    sub-folders ``outcome=passed`` and ``outcome=failed`` and a column ``failed_rules``; the
    outcomes are counted from what was written.
    """
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(F.expr(r), F.lit(False)), F.lit(r)) for r in rules]).cast("array<string>"))
    outcome = F.when(F.size("failed_rules") > 0, "failed").otherwise("passed")
    df.withColumn("failed_rules", failed).withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    schema = "rule_no int, rule string, true_lines bigint, false_lines bigint, null_lines bigint, sole_failures bigint"
    if not rules:
        return df.sparkSession.createDataFrame([], schema)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    holds = [F.expr(r) for r in rules]
    failures = sum((F.when(h, 0).otherwise(1) for h in holds), F.lit(0))
    checked = written.select(failures.alias("failures"), *[h.alias(f"r{i}") for i, h in enumerate(holds)])
    counts = checked.agg(*[
        F.struct(F.lit(i + 1).alias("rule_no"), F.lit(rule).alias("rule"), F.count_if(F.col(f"r{i}")).alias("true_lines"),
                 F.count_if(~F.col(f"r{i}")).alias("false_lines"), F.count_if(F.col(f"r{i}").isNull()).alias("null_lines"),
                 F.count_if((F.col("failures") == 1) & ~F.coalesce(f"r{i}", F.lit(False))).alias("sole_failures")).alias(f"c{i}")
        for i, rule in enumerate(rules)])
    return counts.select(F.inline(F.array(*counts.columns)))
