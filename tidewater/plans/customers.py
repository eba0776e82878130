"""Jobs over the customer location history dimension (``customer_dim``) and its weekly change
batches (``customer_updates``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import WHITE_SPACE, trim_space
from tidewater.functions.time import as_date_literal
from tidewater.operators.changes import (
    Scd2Spec, clean_updates, current_versions, history_integrity, merge_rows, scd2_apply, scd2_changes, scd2_stage,
    update_conflicts, versions_as_of,
)
from tidewater.operators.sets import table_diff, union_all
from tidewater.plans.orders import order_lines_typed
from tidewater.sources.files import external_table, read_table
from tidewater.sources.parts import PartedTable
from tidewater.sources.storage import run_folder, stored
from tidewater.streaming.history import follow_updates
from tidewater.streaming.ingest import stream_files

SPEC = Scd2Spec(key="customer_id", tracked=("customer_loc",), effective="customer_effective_date",
                expiration="customer_expiration_date", batch="batch_id")
DIM_COLUMNS = SPEC.dim_columns
UPDATE_SCHEMA = ("customer_id bigint, customer_loc string, customer_effective_date date, customer_expiration_date date, "
                 "batch_id int, received_at timestamp")
DEFAULT_AS_OF = dt.date(2024, 10, 1)


def _dim(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "customer_dim").select(*DIM_COLUMNS)


def _updates(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "customer_updates")


def apply_customer_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           table: str = "customer_dim_history") -> DataFrame:
    """Apply all update batches to the dimension and publish the result.

    Conflicting updates (one batch, key and date with different locations) are written to a
    quarantine folder and not applied; the new dimension is written to a new folder, never over
    the input, and registered as a named table, which is returned as read through SQL.
    """
    out_dir = out_dir or run_folder(spark, "customer-scd2")
    dim, updates = _dim(spark, tables_dir), _updates(spark, tables_dir)
    _, conflicts = clean_updates(updates, SPEC)
    (updates.join(conflicts, [SPEC.batch, SPEC.key, SPEC.effective], "left_semi")
            .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    scd2_apply(dim, updates, SPEC).write.mode("errorifexists").parquet(f"{out_dir}/dimension")
    return external_table(spark, table, f"{out_dir}/dimension").select(*DIM_COLUMNS)


def customer_scd2_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dimension after applying every weekly batch as type 2 changes."""
    return apply_customer_updates(spark, tables_dir)


def customer_history_from_files(spark: SparkSession, dim: DataFrame, landing: str, folder: str) -> DataFrame:
    """The history of ``dim`` after all update batches that have landed, one file for each batch.

    ``opened_batch`` and ``closed_batch`` tell which batch opened and closed a version. Call it again
    with the same ``folder`` when more files have landed, or after a failure.
    """
    updates = stream_files(spark, landing, UPDATE_SCHEMA, fmt="parquet", recursiveFileLookup="true")
    return follow_updates(updates, dim.select(*DIM_COLUMNS), SPEC, folder)


def history_parts(spark: SparkSession, folder: str, schema) -> PartedTable:
    """The history stored under ``folder``: open versions in one part, others by the year in which they expired."""
    return PartedTable(spark, folder, schema, F.coalesce(F.year(SPEC.expiration).cast("string"), F.lit("current")))


def customer_dim_part_publish(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the updated history in place of the stored one; what changed in each part.

    Parts without a change keep their files. The table is read back and compared with what was to be published.
    """
    dim = _dim(spark, tables_dir)
    table = history_parts(spark, folder or run_folder(spark, "customer-parts"), dim.schema)
    table.publish(dim.distinct())
    updated = stored(updated_dimension(spark, tables_dir), "updated-history")
    report = table.publish(updated)
    if not table_diff(table.read(), updated, side_col="side").isEmpty():
        raise RuntimeError("the published history differs from the updated one")
    return report


def updated_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after all batches, computed where it is needed; nothing is written."""
    return scd2_apply(_dim(spark, tables_dir), _updates(spark, tables_dir), SPEC).select(*DIM_COLUMNS)


def customer_current_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's current location after all batches are applied."""
    dim = updated_dimension(spark, tables_dir)
    return dim.filter(F.col(SPEC.expiration).isNull()).select(SPEC.key, "customer_loc", SPEC.effective)


def customer_location_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each customer's location on a given date according to the updated dimension."""
    dim = updated_dimension(spark, tables_dir)
    return versions_as_of(dim, SPEC, as_date_literal(as_of)).select(SPEC.key, "customer_loc", SPEC.effective)


def customer_dim_change_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows held by only one side of the dimension before and after applying the updates."""
    before = _dim(spark, tables_dir)
    after = updated_dimension(spark, tables_dir)
    return table_diff(before, after, side_col="side")


def order_sales_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order sales by the location that each customer had on the order date.

    Lines are summed per customer and day before they meet the history, so that a busy customer,
    or the lines without a known one, are a few rows in the join.
    """
    number = F.when(F.col("customer_id").rlike(r"^CU-\d+$"), F.substr("customer_id", F.lit(4)).try_cast("bigint"))
    sales = (order_lines_typed(spark, tables_dir).groupBy("customer_id", "order_date")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales")).withColumn("number", number))
    dim = updated_dimension(spark, tables_dir).withColumn("found", F.lit(True))
    held = (F.col("number") == F.col(SPEC.key).cast("bigint")) & (F.col("order_date") >= F.col(SPEC.effective)) & (
        F.col(SPEC.expiration).isNull() | (F.col("order_date") < F.col(SPEC.expiration)))
    placed = sales.withColumnRenamed("customer_id", "customer").join(dim, held, "left").select(
        F.coalesce("found", F.lit(False)).alias("version_found"),
        F.regexp_replace(trim_space("customer_loc"), f"[{WHITE_SPACE}]*,[{WHITE_SPACE}]*", ",").alias("location"),
        "customer", "lines", "sales")
    per_customer = placed.groupBy("version_found", "location", "customer").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    return per_customer.groupBy("version_found", "location").agg(
        F.sum("lines").cast("bigint").alias("line_count"), F.count("customer").alias("customer_count"), F.sum("sales").alias("sales_total"))


def customer_scd2_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates whose location differs from their key's current stored version."""
    changes = scd2_changes(_dim(spark, tables_dir), _updates(spark, tables_dir), SPEC)
    return changes.select(SPEC.key, "customer_loc", SPEC.effective, SPEC.batch,
                          "current_customer_loc", f"current_{SPEC.effective}") \
                  .withColumnsRenamed({"current_customer_loc": "current_loc",
                                       f"current_{SPEC.effective}": "current_effective_date"})


def customer_scd2_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates staged for a merge: all under their key, changed ones again under a NULL key."""
    ups = _updates(spark, tables_dir).select(SPEC.key, "customer_loc", SPEC.effective, SPEC.batch)
    return scd2_stage(_dim(spark, tables_dir), ups, SPEC)


def customer_update_conflicts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batches, keys and dates whose updates carry different locations; the conflicting rows
    are written to a quarantine folder."""
    out_dir = out_dir or run_folder(spark, "customer-conflicts")
    updates = _updates(spark, tables_dir)
    groups = update_conflicts(updates, SPEC)
    (updates.join(groups.select(SPEC.batch, SPEC.key, SPEC.effective), [SPEC.batch, SPEC.key, SPEC.effective],
                  "left_semi")
            .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    return groups.withColumnRenamed("distinct_values", "distinct_locs")


def customer_versions_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versions and update rows in one four-column list, matched by position."""
    ups = _updates(spark, tables_dir)
    return union_all(_dim(spark, tables_dir), ups.select(*ups.columns[:4]))


def customer_dim_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose stored history breaks the type 2 rules, with what is wrong."""
    return history_integrity(_dim(spark, tables_dir), SPEC)


def latest_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per key, the update with the latest effective date, and the keys whose latest date
    carries two or more distinct locations (NULL counting as a value), which are not merged.

    Two partially aggregated steps: per (key, date) then per key.
    """
    v = F.to_json(F.struct("customer_loc"))
    per_date = updates.groupBy(SPEC.key, SPEC.effective).agg(
        (F.min(v) != F.max(v)).alias("conflict"), F.first("customer_loc").alias("customer_loc"))
    latest = (per_date.groupBy(SPEC.key)
                      .agg(F.max_by(F.struct(SPEC.effective, "customer_loc", "conflict"), F.col(SPEC.effective)).alias("l"))
                      .select(SPEC.key, "l.*"))
    return latest.filter(~F.col("conflict")).drop("conflict"), latest.filter("conflict").drop("conflict")


def customer_location_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert each customer's latest reported location into a one-row-per-customer table.

    Keys whose latest date carries conflicting locations are written to a report folder and
    not merged.
    """
    out_dir = out_dir or run_folder(spark, "customer-upsert")
    target = current_versions(_dim(spark, tables_dir), SPEC)
    source, conflicted = latest_updates(_updates(spark, tables_dir))
    conflicted.write.mode("errorifexists").parquet(f"{out_dir}/not_merged")
    return merge_rows(
        target, source, SPEC.key,
        lambda t, s: (s[SPEC.effective] > t[SPEC.effective]) & ~s["customer_loc"].eqNullSafe(t["customer_loc"]),
        [SPEC.key, "customer_loc", SPEC.effective])


# Reference SQL (DuckDB).
_CURRENT_CTE = """
cur AS (
  SELECT customer_id, arg_max(customer_loc, customer_effective_date) AS current_loc,
         MAX(customer_effective_date) AS current_effective_date
  FROM (SELECT DISTINCT * FROM customer_dim) WHERE customer_expiration_date IS NULL GROUP BY customer_id)
"""

CUSTOMER_SCD2_CHANGES_SQL = f"""
WITH {_CURRENT_CTE}
SELECT u.customer_id, u.customer_loc, u.customer_effective_date, u.batch_id, c.current_loc, c.current_effective_date
FROM customer_updates u JOIN cur c ON u.customer_id = c.customer_id
WHERE u.customer_loc IS DISTINCT FROM c.current_loc
"""

CUSTOMER_SCD2_STAGE_SQL = f"""
WITH {_CURRENT_CTE}
SELECT customer_id AS merge_key, customer_id, customer_loc, customer_effective_date, batch_id FROM customer_updates
UNION ALL
SELECT NULL, u.customer_id, u.customer_loc, u.customer_effective_date, u.batch_id
FROM customer_updates u JOIN cur c ON u.customer_id = c.customer_id
WHERE u.customer_loc IS DISTINCT FROM c.current_loc
"""

CUSTOMER_UPDATE_CONFLICTS_SQL = """
SELECT batch_id, customer_id, customer_effective_date,
       CAST(COUNT(DISTINCT COALESCE(customer_loc, chr(0))) AS INTEGER) AS distinct_locs, COUNT(*) AS update_rows
FROM customer_updates GROUP BY batch_id, customer_id, customer_effective_date
HAVING COUNT(DISTINCT COALESCE(customer_loc, chr(0))) >= 2
"""

CUSTOMER_VERSIONS_UNION_SQL = """
SELECT customer_id, customer_loc, customer_effective_date, customer_expiration_date FROM customer_dim
UNION ALL
SELECT customer_id, customer_loc, customer_effective_date, customer_expiration_date FROM customer_updates
"""

CUSTOMER_LOCATION_UPSERT_SQL = f"""
WITH {_CURRENT_CTE},
per_date AS (
  SELECT customer_id, customer_effective_date, COUNT(DISTINCT COALESCE(customer_loc, chr(0))) AS n,
         MIN(customer_loc) AS customer_loc
  FROM customer_updates GROUP BY customer_id, customer_effective_date),
latest AS (
  SELECT * FROM per_date p
  WHERE customer_effective_date = (SELECT MAX(customer_effective_date) FROM per_date q
                                   WHERE q.customer_id = p.customer_id)),
src AS (SELECT customer_id, customer_loc, customer_effective_date FROM latest WHERE n = 1)
SELECT COALESCE(c.customer_id, s.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NULL THEN s.customer_loc
            WHEN s.customer_id IS NOT NULL AND s.customer_effective_date > c.current_effective_date
                 AND s.customer_loc IS DISTINCT FROM c.current_loc THEN s.customer_loc
            ELSE c.current_loc END AS customer_loc,
       CASE WHEN c.customer_id IS NULL THEN s.customer_effective_date
            WHEN s.customer_id IS NOT NULL AND s.customer_effective_date > c.current_effective_date
                 AND s.customer_loc IS DISTINCT FROM c.current_loc THEN s.customer_effective_date
            ELSE c.current_effective_date END AS customer_effective_date,
       CASE WHEN c.customer_id IS NULL THEN 'inserted'
            WHEN s.customer_id IS NOT NULL AND s.customer_effective_date > c.current_effective_date
                 AND s.customer_loc IS DISTINCT FROM c.current_loc THEN 'updated'
            ELSE 'kept' END AS action
FROM cur c FULL OUTER JOIN src s ON c.customer_id = s.customer_id
"""

CUSTOMER_DIM_INTEGRITY_SQL = """
WITH c AS (
  SELECT customer_id, customer_loc, customer_effective_date, customer_expiration_date, COUNT(*) AS copies
  FROM customer_dim GROUP BY ALL),
f AS (
  SELECT *, LEAD(customer_effective_date) OVER (PARTITION BY customer_id ORDER BY customer_effective_date,
            customer_expiration_date NULLS LAST, customer_loc NULLS FIRST) AS nxt
  FROM c),
k AS (
  SELECT customer_id, CAST(SUM(copies - 1) AS BIGINT) AS duplicate_rows,
         COUNT(*) FILTER (WHERE customer_expiration_date IS NULL) AS open_versions,
         COUNT(*) FILTER (WHERE nxt IS NOT NULL AND (customer_expiration_date IS NULL
                                                     OR customer_expiration_date > nxt)) AS "overlaps",
         COUNT(*) FILTER (WHERE customer_expiration_date <= customer_effective_date) AS inverted
  FROM f GROUP BY customer_id)
SELECT * FROM k WHERE duplicate_rows > 0 OR open_versions <> 1 OR "overlaps" > 0 OR inverted > 0
"""
