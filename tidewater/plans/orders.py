"""Jobs over landed retail order lines (``order_feed``).

Every business field lands as text. ``typed_order_lines`` is the shared cleaning step: one row
per order line (repeated lines and re-sent files count once), text trimmed, dates, money and
quantities parsed, unparseable values NULL.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import capitalize_first, clean_text, is_blank, parse_date_text, parse_int, parse_money
from tidewater.functions.time import utc_date
from tidewater.operators.aggregates import count_by_key, describe_columns, global_aggregate
from tidewater.operators.audits import data_dictionary, partition_profile
from tidewater.operators.profiles import PROFILE, profile_columns, profiles_so_far
from tidewater.operators.projection import normalize_case
from tidewater.operators.projection import load_rules
from tidewater.operators.quality import check_rules, quarantine
from tidewater.sources.files import csv_roundtrip, external_table, overwrite_table, read_table
from tidewater.sources.storage import run_folder, stored
from tidewater.streaming.batches import FinishedBatches, run_available
from tidewater.streaming.ingest import BATCH_BYTES, stream_files
from tidewater.streaming.once import publish_once, with_late_repeats

# The 24 business columns of a landed order file, all text, in file order.
ORDER_TEXT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "city", "state", "country", "postal_code", "market", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit", "shipping_cost", "order_priority",
]

# The landed table: the business columns plus the file each line came in and its arrival.
ORDER_FEED_SCHEMA = ", ".join(f"{c} string" for c in ORDER_TEXT_COLUMNS) + ", source_file string, landed_at timestamp"

# Rules that a sound order line meets, as a YAML list of SQL predicates.
QUALITY_RULES = Path(__file__).with_name("order_rules.yaml")

MONEY_COLUMNS = ["sales", "discount", "profit", "shipping_cost"]
MEASURE_COLUMNS = ["sales", "quantity", "discount", "profit", "shipping_cost"]


def order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_feed")


def typed_order_lines(feed: DataFrame) -> DataFrame:
    """One typed row per distinct ``row_id`` among lines with a non-blank order id.

    The row comes from the line with the earliest ``landed_at``. Copies of a line are few (repeats
    inside a file, re-sent files), so a ``row_number`` window per ``row_id`` after one shuffle
    is cheaper than an aggregate over a struct of text, which Spark can only run sort-based
    with an extra sort before the shuffle.
    """
    kept = feed.filter(~is_blank("order_id"))
    earliest = Window.partitionBy("row_id").orderBy(F.col("landed_at").asc(), F.col("source_file").asc())
    first = kept.withColumn("__n", F.row_number().over(earliest)).filter(F.col("__n") == 1)
    typed = {
        "row_id": parse_int("row_id", "bigint"),
        "order_date": parse_date_text("order_date"),
        "ship_date": parse_date_text("ship_date"),
        "quantity": parse_int("quantity", "int"),
        "order_priority": capitalize_first("order_priority"),
        **{c: parse_money(c) for c in MONEY_COLUMNS},
    }
    cols = [typed[c].alias(c) if c in typed else clean_text(c).alias(c) for c in ORDER_TEXT_COLUMNS]
    return first.select(*cols, "landed_at")


def _landed_order_files(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    limit = {"max_bytes": BATCH_BYTES} if max_files is None else {"max_files": max_files}
    return stream_files(spark, landing, ORDER_FEED_SCHEMA, fmt="parquet", recursiveFileLookup="true", **limit)


def order_lines_from_files(spark: SparkSession, landing: str, folder: str, repeat_days: int = 14, max_files: int | None = None) -> DataFrame:
    """Order lines of all files that have landed, each once, though files repeat lines or are sent again.

    Lines are remembered for ``repeat_days``; those that come again later are published once more,
    with ``late_repeat`` set. Lines without an order id are left out. Call it again with the same
    ``folder`` when more files have landed, or after a failure. Files of 256 MB together are taken at once, or ``max_files``.
    """
    lines = _landed_order_files(spark, landing, max_files)
    named = lines.filter(~is_blank("order_id")).select("row_id", "source_file", "landed_at", "order_id", "order_date", "customer_id", "product_id", "sales", "quantity")
    published = publish_once(named, "row_id", "source_file", "landed_at", folder, dt.timedelta(days=repeat_days))
    return with_late_repeats(published, "row_id", "source_file", "landed_at")


def order_profiles_from_files(spark: SparkSession, landing: str, folder: str, max_files: int | None = None) -> DataFrame:
    """A profile of every column over all order files landed up to the end of each month.

    Each file is read once: its profile is stored under ``folder``, and profiles add up. Call it again with
    the same ``folder`` when more files have landed, or after a failure. Files of 256 MB together are taken at once, or
    ``max_files``. ``approx_distinct`` is estimated, with a standard error of 1.6 %.
    """
    done = FinishedBatches(spark, f"{folder}/profiles")
    by = {"file": F.col("source_file"), "landed_month": F.trunc(utc_date("landed_at"), "month")}
    columns = [*ORDER_TEXT_COLUMNS, "source_file", "landed_at"]

    def apply(batch: DataFrame, number: int) -> None:
        done.run(number, lambda to: profile_columns(batch.withColumns(by), list(by), columns).write.parquet(to))

    run_available(_landed_order_files(spark, landing, max_files), f"{folder}/checkpoint", apply)
    schema = "file string, landed_month date, " + PROFILE
    profiles = spark.read.schema(schema).parquet(*done.folders.values()) if done.folders else spark.createDataFrame([], schema)
    return profiles_so_far(profiles, "landed_month")


def order_lines_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order text cast to one typed order-line table."""
    return typed_order_lines(order_feed(spark, tables_dir))


def order_count_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines per exact customer id (repeats included); NULL ids form their own row."""
    return count_by_key(order_feed(spark, tables_dir).select("customer_id"), "customer_id", out="line_count")


def order_measures_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the typed measures."""
    return describe_columns(order_lines_typed(spark, tables_dir), MEASURE_COLUMNS)


def order_sales_global_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table sales totals over typed order lines, in one row."""
    lines = order_lines_typed(spark, tables_dir)
    return global_aggregate(lines, {
        "line_count": F.count(F.lit(1)),
        "sales_count": F.count("sales"),
        "sales_sum": F.sum("sales"),
        "sales_max": F.max("sales"),
    })


def order_daily_market_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per market over typed order lines with an order date.

    Two aggregation levels instead of a distinct count beside other aggregates (which Spark
    plans by copying every row once per aggregate group): first per (market, date, order),
    then per (market, date), where counting orders is a plain count. Both levels aggregate
    partially before their shuffle.
    """
    lines = order_lines_typed(spark, tables_dir).filter(F.col("order_date").isNotNull())
    per_order = lines.groupBy("market", "order_date", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"), F.sum("quantity").alias("q"))
    return per_order.groupBy("market", "order_date").agg(
        F.sum("n").cast("bigint").alias("line_count"),
        F.count("order_id").alias("order_count"),
        F.sum("s").alias("sales_total"),
        F.sum("q").cast("bigint").alias("quantity_total"),
    )


def order_sales_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sales of each order month grew from one month of arrival to the next.

    Lines are added up by both months first; the windows run over one row for each pair of months.
    """
    lines = order_lines_typed(spark, tables_dir).filter(F.col("order_date").isNotNull())
    months = lines.groupBy(F.trunc("order_date", "month").alias("order_month"), F.trunc(utc_date("landed_at"), "month").alias("landed_month")).agg(
        F.count(F.lit(1)).alias("line_count"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales_added"))
    arrivals = Window.partitionBy("order_month").orderBy("landed_month")
    to_date = months.withColumn("sales_to_date", F.sum("sales_added").over(arrivals.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    final = F.last("sales_to_date").over(arrivals.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return to_date.withColumn("share_of_final", F.try_divide("sales_to_date", final))


def products_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products in the same order, from ``order_id, product_id``, with how much more often than chance they meet.

    Pairs are formed by joining the baskets with themselves, so a large order is split over tasks, and are
    counted in each task before they are shuffled.
    """
    held = stored(baskets.filter("order_id is not null and product_id is not null").select("order_id", "product_id").distinct(), "baskets")
    side = lambda name: held.select("order_id", F.col("product_id").alias(name))
    pairs = side("product_a").join(side("product_b"), "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    count = lambda name, out: orders.select(F.col("product_id").alias(name), F.col("n").alias(out))
    everything = held.select("order_id").distinct().agg(F.count(F.lit(1)).cast("double").alias("_all"))  # one row
    return (pairs.join(count("product_a", "orders_a"), "product_a").join(count("product_b", "orders_b"), "product_b").crossJoin(F.broadcast(everything))
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def order_products_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together in one order, repeated and re-sent lines counted once."""
    return products_together(order_lines_typed(spark, tables_dir))


def order_text_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names lower-cased and order priorities upper-cased, white space untouched."""
    feed = order_feed(spark, tables_dir).select("row_id", "source_file", "customer_name", "order_priority")
    return normalize_case(feed, lower=["customer_name"], upper=["order_priority"])


def order_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file with arrival, line count, distinct lines and order-date range.

    ``max_lag_days`` is the whole days from the file's earliest order date to the UTC date of its
    arrival, exposing late files; re-sent files show up as extra names with the same lines.
    Distinct lines are counted in two aggregation levels (per file and row, then per file).
    """
    feed = order_feed(spark, tables_dir).select(
        "source_file", "landed_at", "row_id", parse_date_text("order_date").alias("d"))
    per_row = feed.groupBy("source_file", "row_id").agg(
        F.min("landed_at").alias("t"), F.count(F.lit(1)).alias("n"), F.min("d").alias("lo"), F.max("d").alias("hi"))
    files = per_row.groupBy("source_file").agg(
        F.min("t").alias("landed_at"),
        F.sum("n").cast("bigint").alias("line_count"),
        F.count("row_id").alias("distinct_rows"),
        F.min("lo").alias("min_order_date"),
        F.max("hi").alias("max_order_date"),
    )
    return files.withColumn("max_lag_days", F.datediff(utc_date("landed_at"), F.col("min_order_date")))


RESEND_SUFFIX = "_resend.csv"


def resend_check(feed: DataFrame) -> DataFrame:
    """Each re-sent file (named ``<original>_resend.csv``) against its original, as bags of
    lines over the 24 business columns.

    One row per re-sent file: arrival of both files, their line counts, and the lines held only
    by the original or only by the re-send (repeats counted). The comparison is one partially
    aggregated group-by over (file pair, line); files other than re-sends and their originals
    are dropped first through a semi-join with the (small) list of re-sent names.
    """
    resent = F.col("source_file").endswith(RESEND_SUFFIX)
    pair = F.when(resent, F.concat(F.expr(f"left(source_file, length(source_file) - {len(RESEND_SUFFIX)})"),
                                   F.lit(".csv"))).otherwise(F.col("source_file"))
    tagged = feed.select(*ORDER_TEXT_COLUMNS, "landed_at", "source_file", pair.alias("original_file"),
                         resent.alias("__resent"))
    pairs = tagged.filter("__resent").select("original_file").distinct()
    both = tagged.join(pairs, "original_file", "left_semi")
    lines = both.groupBy("original_file", *ORDER_TEXT_COLUMNS).agg(
        F.count(F.when(~F.col("__resent"), 1)).alias("__o"), F.count(F.when(F.col("__resent"), 1)).alias("__r"))
    diff = lines.groupBy("original_file").agg(
        F.sum("__o").cast("bigint").alias("original_lines"), F.sum("__r").cast("bigint").alias("resend_lines"),
        F.sum(F.greatest(F.col("__o") - F.col("__r"), F.lit(0))).cast("bigint").alias("only_in_original"),
        F.sum(F.greatest(F.col("__r") - F.col("__o"), F.lit(0))).cast("bigint").alias("only_in_resend"))
    arrivals = both.groupBy("original_file").agg(
        F.min(F.when(F.col("__resent"), F.col("source_file"))).alias("resend_file"),
        F.min(F.when(~F.col("__resent"), F.col("landed_at"))).alias("original_landed_at"),
        F.min(F.when(F.col("__resent"), F.col("landed_at"))).alias("resend_landed_at"))
    return arrivals.join(diff, "original_file").select(
        "resend_file", "original_file", "original_landed_at", "resend_landed_at", "original_lines",
        "resend_lines", "only_in_original", "only_in_resend")


def order_resend_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent order files compared with their originals."""
    return resend_check(order_feed(spark, tables_dir))


def order_feed_data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type, NULL count and exact distinct count of every landed column."""
    return data_dictionary(order_feed(spark, tables_dir))


def order_feed_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each non-empty read partition of the landed table, before any shuffle."""
    return partition_profile(order_feed(spark, tables_dir))


def order_feed_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate landed lines against the declared non-null order id.

    Accepted lines are appended to the orders table folder and rejected ones, with a reason,
    are written to a quarantine folder; both counts are written as a one-row report. Returns
    the quarantined lines as read back from their folder.
    """
    out_dir = out_dir or run_folder(spark, "order-feed-quarantine")
    result = quarantine(order_feed(spark, tables_dir), is_blank("order_id"), "missing order_id",
                        accepted_path=f"{out_dir}/orders", rejected_path=f"{out_dir}/quarantine",
                        report_path=f"{out_dir}/report")
    return result.rejected


def order_ingest_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every landed line, per file: published, repeated, re-sent or rejected.

    Lines are first counted per row id and file, so only those counts are sorted to find the
    file that each row id is published from. Rejected lines stay with their file throughout.
    """
    rejected = is_blank("order_id")
    counts = (order_feed(spark, tables_dir)
              .groupBy("source_file", rejected.alias("rejected"), F.when(~rejected, F.col("row_id")).alias("row_id"))
              .agg(F.count(F.lit(1)).alias("lines"), F.min(F.struct("landed_at", parse_money("sales").alias("sales"))).alias("earliest")))
    own = F.when(F.col("rejected"), F.col("source_file"))
    order = Window.partitionBy("row_id", "rejected", own).orderBy(F.col("earliest.landed_at").asc(), F.col("source_file").asc())
    placed = counts.withColumn("state", F.when(F.col("rejected"), "rejected").when(F.row_number().over(order) > 1, "resent").otherwise("published"))

    def total(state: str, value) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("state") == state, value)), F.lit(0)).cast("bigint")

    return placed.groupBy("source_file").agg(
        F.sum("lines").cast("bigint").alias("landed_lines"), total("rejected", F.col("lines")).alias("rejected_lines"),
        total("resent", F.col("lines")).alias("resent_lines"), total("published", F.col("lines") - 1).alias("repeated_lines"),
        total("published", F.lit(1)).alias("published_lines"),
        F.sum(F.when(F.col("state") == "published", F.col("earliest.sales"))).alias("published_sales"))


def order_quality_checks(spark: SparkSession, tables_dir: str, rules_file: str | Path = QUALITY_RULES,
                         out_dir: str | None = None) -> DataFrame:
    """The outcome of each rule of a YAML file over the typed order lines.

    ``lines/outcome=passed`` and ``lines/outcome=failed`` under ``out_dir`` hold the lines that
    pass every rule and those that do not, the latter with the rules they fail.
    """
    out_dir = out_dir or run_folder(spark, "order-quality")
    return check_rules(order_lines_typed(spark, tables_dir), load_rules(Path(rules_file)), f"{out_dir}/lines")


def order_feed_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines exported as headered CSV and read back with the declared schema."""
    out_dir = out_dir or run_folder(spark, "order-feed-csv")
    return csv_roundtrip(order_feed(spark, tables_dir), f"{out_dir}/csv")


def publish_order_lines(spark: SparkSession, lines: DataFrame, path: str, table: str) -> DataFrame:
    """Overwrite ``path`` with ``lines`` (data and schema), re-register ``table`` over it and read
    it back through SQL. Publishing the same lines again gives the same table."""
    overwrite_table(lines, path)
    return external_table(spark, table, path)


def order_table_publish(spark: SparkSession, tables_dir: str, table: str = "order_lines",
                        out_dir: str | None = None) -> DataFrame:
    """Typed order lines published as a named table over a storage folder, read through SQL."""
    out_dir = out_dir or run_folder(spark, "order-table")
    return publish_order_lines(spark, order_lines_typed(spark, tables_dir), f"{out_dir}/order_lines", table)


# Reference SQL (DuckDB). ``_TYPED_CTE`` restates the cleaning rules for ``typed_order_lines``.
def _money_sql(c: str) -> str:
    t = f"regexp_replace(trim({c}), '[$,]', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') " \
           f"THEN TRY_CAST({t} AS DOUBLE) END"


def _date_sql(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN TRY_CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END")


def _text_sql(c: str) -> str:
    return f"NULLIF(trim({c}), '')"


_TYPED_SELECT = ",\n       ".join(
    [f"CAST({_text_sql('row_id')} AS BIGINT) AS row_id"]
    + [
        (f"{_date_sql(c)} AS {c}" if c in ("order_date", "ship_date")
         else f"{_money_sql(c)} AS {c}" if c in MONEY_COLUMNS
         else f"CASE WHEN regexp_matches(trim(quantity), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity" if c == "quantity"
         else f"upper(substr({_text_sql(c)}, 1, 1)) || lower(substr({_text_sql(c)}, 2)) AS order_priority" if c == "order_priority"
         else f"{_text_sql(c)} AS {c}")
        for c in ORDER_TEXT_COLUMNS[1:]
    ]
    + ["landed_at"])

_TYPED_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY landed_at) AS rn
  FROM order_feed WHERE order_id IS NOT NULL AND trim(order_id) <> ''),
typed AS (
  SELECT {_TYPED_SELECT}
  FROM ranked WHERE rn = 1)
"""

ORDER_LINES_TYPED_SQL = f"WITH {_TYPED_CTE} SELECT * FROM typed"

ORDER_COUNT_BY_CUSTOMER_SQL = """
SELECT customer_id, COUNT(*) AS line_count FROM order_feed GROUP BY customer_id
"""

ORDER_MEASURES_DESCRIBE_SQL = f"""
WITH {_TYPED_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS value_count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev, "
    f"CAST(MIN({c}) AS DOUBLE) AS min_value, CAST(MAX({c}) AS DOUBLE) AS max_value FROM typed"
    for c in MEASURE_COLUMNS)

ORDER_SALES_GLOBAL_TOTAL_SQL = f"""
WITH {_TYPED_CTE}
SELECT COUNT(*) AS line_count, COUNT(sales) AS sales_count, SUM(sales) AS sales_sum, MAX(sales) AS sales_max
FROM typed
"""

ORDER_DAILY_MARKET_SALES_SQL = f"""
WITH {_TYPED_CTE}
SELECT market, order_date, COUNT(*) AS line_count, COUNT(DISTINCT order_id) AS order_count,
       SUM(sales) AS sales_total, CAST(SUM(quantity) AS BIGINT) AS quantity_total
FROM typed WHERE order_date IS NOT NULL GROUP BY market, order_date
"""

ORDER_TEXT_CASE_SQL = """
SELECT row_id, source_file, lower(customer_name) AS customer_name, upper(order_priority) AS order_priority
FROM order_feed
"""

ORDER_FILE_COUNTS_SQL = f"""
WITH d AS (SELECT source_file, landed_at, row_id, {_date_sql('order_date')} AS d FROM order_feed)
SELECT source_file, MIN(landed_at) AS landed_at, COUNT(*) AS line_count, COUNT(DISTINCT row_id) AS distinct_rows,
       MIN(d) AS min_order_date, MAX(d) AS max_order_date,
       CAST(CAST(timezone('UTC', MIN(landed_at)) AS DATE) - MIN(d) AS INTEGER) AS max_lag_days
FROM d GROUP BY source_file
"""

ORDER_FEED_QUARANTINE_SQL = """
SELECT *, 'missing order_id' AS reason FROM order_feed
WHERE order_id IS NULL OR trim(order_id) = ''
"""

ORDER_FEED_CSV_ROUNDTRIP_SQL = "SELECT * FROM order_feed"

ORDER_TABLE_PUBLISH_SQL = ORDER_LINES_TYPED_SQL

ORDER_RESEND_CHECK_SQL = """
WITH t AS (
  SELECT *, CASE WHEN source_file LIKE '%\\_resend.csv' ESCAPE '\\'
                 THEN left(source_file, length(source_file) - 11) || '.csv' ELSE source_file END AS original_file,
         source_file LIKE '%\\_resend.csv' ESCAPE '\\' AS resent
  FROM order_feed),
b AS (SELECT * FROM t WHERE original_file IN (SELECT original_file FROM t WHERE resent)),
l AS (
  SELECT original_file, COUNT(*) FILTER (WHERE NOT resent) AS o, COUNT(*) FILTER (WHERE resent) AS r
  FROM b GROUP BY original_file, row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
       segment, city, state, country, postal_code, market, region, product_id, category, sub_category,
       product_name, sales, quantity, discount, profit, shipping_cost, order_priority),
d AS (
  SELECT original_file, CAST(SUM(o) AS BIGINT) AS original_lines, CAST(SUM(r) AS BIGINT) AS resend_lines,
         CAST(SUM(greatest(o - r, 0)) AS BIGINT) AS only_in_original,
         CAST(SUM(greatest(r - o, 0)) AS BIGINT) AS only_in_resend
  FROM l GROUP BY original_file),
a AS (
  SELECT original_file, MIN(source_file) FILTER (WHERE resent) AS resend_file,
         MIN(landed_at) FILTER (WHERE NOT resent) AS original_landed_at,
         MIN(landed_at) FILTER (WHERE resent) AS resend_landed_at
  FROM b GROUP BY original_file)
SELECT a.resend_file, a.original_file, a.original_landed_at, a.resend_landed_at, d.original_lines,
       d.resend_lines, d.only_in_original, d.only_in_resend
FROM a JOIN d USING (original_file)
"""

ORDER_INGEST_RECONCILE_SQL = f"""
WITH lines AS (SELECT *, COALESCE(trim(order_id), '') = '' AS rejected FROM order_feed),
ranked AS (
  SELECT *, first_value(source_file) OVER w AS home, row_number() OVER w AS n FROM lines WHERE NOT rejected
  WINDOW w AS (PARTITION BY row_id ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
every AS (SELECT source_file, home, n, sales, FALSE AS rejected FROM ranked
          UNION ALL SELECT source_file, NULL, NULL, NULL, TRUE FROM lines WHERE rejected)
SELECT source_file, COUNT(*) AS landed_lines, COUNT(*) FILTER (WHERE rejected) AS rejected_lines,
       COUNT(*) FILTER (WHERE NOT rejected AND home IS DISTINCT FROM source_file) AS resent_lines,
       COUNT(*) FILTER (WHERE NOT rejected AND home IS NOT DISTINCT FROM source_file AND n > 1) AS repeated_lines,
       COUNT(*) FILTER (WHERE n = 1) AS published_lines,
       SUM({_money_sql('sales')}) FILTER (WHERE n = 1) AS published_sales
FROM every GROUP BY source_file
"""

_RULES = ["ship_date >= order_date", "quantity > 0", "sales IS NOT NULL", "discount BETWEEN 0 AND 1"]
_NOT_TRUE = [f"CAST(({r}) IS NOT TRUE AS INTEGER)" for r in _RULES]
ORDER_QUALITY_CHECKS_SQL = f"WITH {_TYPED_CTE} " + " UNION ALL ".join(
    f"SELECT {i + 1} AS rule_no, '{r}' AS rule, COUNT(*) FILTER (WHERE {r}) AS true_lines, "
    f"COUNT(*) FILTER (WHERE NOT ({r})) AS false_lines, COUNT(*) FILTER (WHERE ({r}) IS NULL) AS null_lines, "
    f"COUNT(*) FILTER (WHERE {_NOT_TRUE[i]} = 1 AND {' + '.join(_NOT_TRUE)} = 1) AS sole_failures FROM typed"
    for i, r in enumerate(_RULES))

ORDER_SALES_COMPLETENESS_SQL = f"""
WITH {_TYPED_CTE},
months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(date_trunc('month', landed_at) AS DATE) AS landed_month,
         COUNT(*) AS line_count, SUM(COALESCE(sales, 0)) AS sales_added
  FROM typed WHERE order_date IS NOT NULL GROUP BY ALL),
grown AS (SELECT *, SUM(sales_added) OVER (PARTITION BY order_month ORDER BY landed_month) AS sales_to_date FROM months)
SELECT *, sales_to_date / NULLIF(LAST_VALUE(sales_to_date) OVER (
  PARTITION BY order_month ORDER BY landed_month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share_of_final
FROM grown
"""

ORDER_PRODUCTS_TOGETHER_SQL = f"""
WITH {_TYPED_CTE},
held AS (SELECT DISTINCT order_id, product_id FROM typed WHERE product_id IS NOT NULL),
sold AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM held)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN sold x ON x.product_id = product_a JOIN sold y ON y.product_id = product_b
"""
