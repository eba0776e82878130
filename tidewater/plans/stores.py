"""Jobs over daily store item counts (``store_counts``).

Schema: ``store_id int, location string, count_date string (ISO text), item_count int``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import clean_text, trim_space
from tidewater.operators.aggregates import group_total
from tidewater.operators.projection import load_rules, rule_filter, schema_report, validate_schema
from tidewater.operators.windows import attach_global_total, carry_forward, first_last, next_value, partition_total, running_total
from tidewater.sources.files import as_schema, read_table

STORE_COUNTS_SCHEMA = "store_id int, location string, count_date string, item_count int"

# Rule lists are YAML lists of SQL predicates over the table's columns.
DEFAULT_TOTAL_RULES = "- item_count IS NOT NULL\n"
DEFAULT_FILTER_RULES = "- item_count >= 0\n- location != 'Etheth'\n"

# Counts above this are taken for input errors.
MAX_COUNT = 1_000_000

LOCATION_TOTALS_SCHEMA = "Location string, TotalItemCount bigint"

# Per-store time order: date text ascending then count ascending, NULLs first in both. Rows
# tied in both may still differ in location text, so location breaks the remaining ties.
_TIME_ORDER = ["count_date", "item_count", "location"]


def store_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_counts")


@validate_schema(LOCATION_TOTALS_SCHEMA, strict=True)
def location_totals(df: DataFrame, rules=DEFAULT_TOTAL_RULES) -> DataFrame:
    """Total item count per location over the rows passing every rule, schema-checked.

    Locations are compared exactly and a NULL location is its own group. Sums are bigint,
    so counts up to billions do not overflow.
    """
    kept = rule_filter(df, load_rules(rules))
    totals = group_total(kept, "location", "item_count", out="TotalItemCount")
    return totals.withColumnRenamed("location", "Location")


def store_totals_by_location(spark: SparkSession, tables_dir: str, rules: str = DEFAULT_TOTAL_RULES) -> DataFrame:
    """Filter store counts by a YAML rule list, then total item counts per location."""
    return location_totals(store_counts(spark, tables_dir), rules)


def store_rule_filter(spark: SparkSession, tables_dir: str, rules: str = DEFAULT_FILTER_RULES) -> DataFrame:
    """Store count rows passing every SQL predicate of a YAML rule list, unchanged."""
    return rule_filter(store_counts(spark, tables_dir), load_rules(rules))


def store_counts_schema_check(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    """Compare the stored store-count schema with the declared one, field by field.

    In strict mode the job fails when any field differs in type or position.
    """
    stored = store_counts(spark, tables_dir).schema
    declared = as_schema(STORE_COUNTS_SCHEMA)
    report = schema_report(stored, declared)
    if strict and not all(r["same_type"] and r["same_position"] for r in report):
        raise ValueError(f"store_counts schema differs from the declared one: {report}")
    rows = [(r["field_name"], r["declared_type"], r["stored_type"], r["same_type"], r["same_position"]) for r in report]
    return spark.createDataFrame(
        rows, "field_name string, declared_type string, stored_type string, same_type boolean, same_position boolean")


def store_location_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store count row with the item total of its whole location group."""
    df = store_counts(spark, tables_dir)
    return partition_total(df, "location", "item_count", out="location_total") \
        .select("store_id", "location", "count_date", "item_count", "location_total")


def store_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running item totals per store over time: row by row, and with date peers sharing one."""
    df = store_counts(spark, tables_dir)
    df = running_total(df, "store_id", _TIME_ORDER, "item_count", frame="rows", out="running_rows",
                       range_out="running_range")
    return df.select("store_id", "location", "count_date", "item_count", "running_rows", "running_range")


def store_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last item count per store over time, with and without skipping NULLs."""
    df = store_counts(spark, tables_dir)
    df = first_last(df, "store_id", _TIME_ORDER, "item_count", first_as="first_count", last_as="last_count",
                    non_null_as=("first_non_null", "last_non_null"))
    return df.select("store_id", "location", "count_date", "item_count",
                     "first_count", "last_count", "first_non_null", "last_non_null")


def store_next_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next item count per store in value order, NULL counts placed first and, separately, last.

    Rows tied in count and date are ordered by location so the result is repeatable.
    """
    df = store_counts(spark, tables_dir)
    df = next_value(df, "store_id", ["count_date"], "item_count", nulls="first", out="next_nulls_first",
                    tiebreak=["location"], also={"next_nulls_last": "last"})
    return df.select("store_id", "location", "count_date", "item_count", "next_nulls_first", "next_nulls_last")


def store_global_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store count row with the whole table's item total."""
    return attach_global_total(store_counts(spark, tables_dir), "item_count", out="grand_total")


def clean_counts(counts: DataFrame, max_count: int = MAX_COUNT) -> DataFrame:
    """Store counts with one spelling per location, real dates and a flag on unlikely counts.

    Locations are trimmed and lower-cased; dates are read from 'YYYY-MM-DD' or 'YYYY/MM/DD'.
    ``count_flag`` is 'negative', 'too large' (above ``max_count``) or NULL. Every row stays.
    """
    day = trim_space("count_date")
    return counts.select(
        "store_id", F.lower(clean_text("location")).alias("location"),
        F.when(day.rlike(r"^\d{4}(-\d{2}-|/\d{2}/)\d{2}$"), F.try_to_date(F.translate(day, "/", "-"), "yyyy-MM-dd")).alias("count_date"),
        "item_count",
        F.when(F.col("item_count") < 0, "negative").when(F.col("item_count") > max_count, "too large").alias("count_flag"))


def store_counts_clean(spark: SparkSession, tables_dir: str, max_count: int = MAX_COUNT) -> DataFrame:
    """Cleaned daily store counts; doubtful ones are flagged, not removed."""
    return clean_counts(store_counts(spark, tables_dir), max_count)


def store_counts_filled(spark: SparkSession, tables_dir: str, max_count: int = MAX_COUNT) -> DataFrame:
    """Cleaned store counts with the store's first and last good count so far, so that a missing
    or flagged count can be read as the one before it."""
    clean = clean_counts(store_counts(spark, tables_dir), max_count).drop("count_flag")
    return carry_forward(clean, "store_id", "count_date", "item_count", 0, max_count, period_as="day_last_good")


# Reference SQL (DuckDB) for the jobs above, over the table registered as ``store_counts``.
STORE_TOTALS_BY_LOCATION_SQL = """
SELECT location AS "Location", CAST(SUM(item_count) AS BIGINT) AS "TotalItemCount"
FROM store_counts WHERE item_count IS NOT NULL GROUP BY location
"""

STORE_RULE_FILTER_SQL = """
SELECT * FROM store_counts WHERE item_count >= 0 AND location != 'Etheth'
"""

STORE_LOCATION_SHARE_SQL = """
SELECT store_id, location, count_date, item_count,
       CAST(SUM(item_count) OVER (PARTITION BY location) AS BIGINT) AS location_total
FROM store_counts
"""

STORE_RUNNING_TOTALS_SQL = """
SELECT store_id, location, count_date, item_count,
       CAST(SUM(item_count) OVER (PARTITION BY store_id
            ORDER BY count_date ASC NULLS FIRST, item_count ASC NULLS FIRST, location ASC NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_rows,
       CAST(SUM(item_count) OVER (PARTITION BY store_id ORDER BY count_date ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_range
FROM store_counts
"""

STORE_FIRST_LAST_SQL = """
SELECT store_id, location, count_date, item_count,
       FIRST_VALUE(item_count) OVER w AS first_count,
       LAST_VALUE(item_count) OVER w AS last_count,
       FIRST_VALUE(item_count IGNORE NULLS) OVER w AS first_non_null,
       LAST_VALUE(item_count IGNORE NULLS) OVER w AS last_non_null
FROM store_counts
WINDOW w AS (PARTITION BY store_id ORDER BY count_date ASC NULLS FIRST, item_count ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

STORE_NEXT_COUNT_SQL = """
SELECT store_id, location, count_date, item_count,
       LEAD(item_count) OVER (PARTITION BY store_id ORDER BY item_count ASC NULLS FIRST,
            count_date ASC NULLS FIRST, location ASC NULLS FIRST) AS next_nulls_first,
       LEAD(item_count) OVER (PARTITION BY store_id ORDER BY item_count ASC NULLS LAST,
            count_date ASC NULLS FIRST, location ASC NULLS FIRST) AS next_nulls_last
FROM store_counts
"""

STORE_GLOBAL_TOTAL_SQL = """
SELECT s.*, t.grand_total
FROM store_counts s CROSS JOIN (SELECT CAST(SUM(item_count) AS BIGINT) AS grand_total FROM store_counts) t
"""

STORE_COUNTS_CLEAN_SQL = r"""
SELECT store_id, NULLIF(lower(trim(location)), '') AS location,
       CASE WHEN regexp_matches(trim(count_date), '^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}$')
            THEN TRY_CAST(replace(trim(count_date), '/', '-') AS DATE) END AS count_date,
       item_count,
       CASE WHEN item_count < 0 THEN 'negative' WHEN item_count > 1000000 THEN 'too large' END AS count_flag
FROM store_counts
"""

STORE_COUNTS_FILLED_SQL = f"""
WITH clean AS ({STORE_COUNTS_CLEAN_SQL}),
good AS (SELECT *, CASE WHEN count_flag IS NULL THEN item_count END AS good FROM clean)
SELECT store_id, location, count_date, item_count,
       FIRST_VALUE(good IGNORE NULLS) OVER so_far AS first_good,
       LAST_VALUE(good IGNORE NULLS) OVER so_far AS last_good,
       COALESCE(MAX(good) OVER (PARTITION BY store_id, count_date),
                LAST_VALUE(good IGNORE NULLS) OVER so_far) AS day_last_good
FROM good
WINDOW so_far AS (PARTITION BY store_id ORDER BY count_date ASC NULLS FIRST, item_count ASC NULLS FIRST
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
