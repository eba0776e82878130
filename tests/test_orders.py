import re
from collections import defaultdict

import pytest

from tests.oracle import assert_matches_sql, bag
from tidewater.operators.quality import check_rules
from tidewater.plans import customers, layout, orders
from tidewater.sources.files import csv_lines_export, csv_lines_scan, parquet_by_value, parquet_scan

CASES = [
    (orders.order_lines_typed, orders.ORDER_LINES_TYPED_SQL),
    (orders.order_count_by_customer, orders.ORDER_COUNT_BY_CUSTOMER_SQL),
    (orders.order_measures_describe, orders.ORDER_MEASURES_DESCRIBE_SQL),
    (orders.order_sales_global_total, orders.ORDER_SALES_GLOBAL_TOTAL_SQL),
    (orders.order_daily_market_sales, orders.ORDER_DAILY_MARKET_SALES_SQL),
    (orders.order_text_case, orders.ORDER_TEXT_CASE_SQL),
    (orders.order_file_counts, orders.ORDER_FILE_COUNTS_SQL),
    (orders.order_feed_quarantine, orders.ORDER_FEED_QUARANTINE_SQL),
    (orders.order_feed_csv_roundtrip, orders.ORDER_FEED_CSV_ROUNDTRIP_SQL),
    (orders.order_table_publish, orders.ORDER_TABLE_PUBLISH_SQL),
    (layout.file_layout_audit, layout.FILE_LAYOUT_AUDIT_SQL),
    (orders.order_resend_check, orders.ORDER_RESEND_CHECK_SQL),
    (orders.order_ingest_reconcile, orders.ORDER_INGEST_RECONCILE_SQL),
    (orders.order_quality_checks, orders.ORDER_QUALITY_CHECKS_SQL),
    (orders.order_sales_completeness, orders.ORDER_SALES_COMPLETENESS_SQL),
    (orders.order_products_together, orders.ORDER_PRODUCTS_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_order_jobs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_failing_lines_are_set_aside_with_their_rules(spark, tmp_path):
    df = spark.createDataFrame([(1, 5), (2, -1), (3, None), (-4, -4)], "a int, b int")
    report = check_rules(df, ["a > 0", "b > 0"], f"{tmp_path}/lines").collect()
    assert [tuple(r) for r in report] == [(1, "a > 0", 3, 1, 0, 0), (2, "b > 0", 1, 2, 1, 2)]
    aside = spark.read.parquet(f"{tmp_path}/lines/outcome=failed").collect()
    assert {r.a: r.failed_rules for r in aside} == {2: ["b > 0"], 3: ["b > 0"], -4: ["a > 0", "b > 0"]}
    assert spark.read.parquet(f"{tmp_path}/lines/outcome=passed").count() == 1
    assert check_rules(df, [], f"{tmp_path}/unchecked").count() == 0


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_sales_by_location_match_a_search_per_line(spark, request, which):
    tables = request.getfixturevalue(which)
    versions = defaultdict(list)
    for r in customers.customer_scd2_apply(spark, tables).collect():
        versions[r.customer_id].append(r)
    want = defaultdict(lambda: [0, set(), None])
    for line in orders.order_lines_typed(spark, tables).select("customer_id", "order_date", "sales").collect():
        number = re.fullmatch("CU-([0-9]+)", line.customer_id or "")
        held = [v for v in versions[int(number[1])] if line.order_date and v.customer_effective_date <= line.order_date
                and (v.customer_expiration_date is None or line.order_date < v.customer_expiration_date)] if number else []
        place = ",".join(p.strip() for p in held[0].customer_loc.split(",")) if held and held[0].customer_loc is not None else None
        group = want[bool(held), place]
        group[0] += 1
        group[1] |= {line.customer_id} - {None}
        group[2] = group[2] if line.sales is None else (group[2] or 0.0) + line.sales
    got = customers.order_sales_by_location(spark, tables).collect()
    assert bag(got) == bag([(*key, n, len(ids), total) for key, (n, ids, total) in want.items()])


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_every_layout_holds_all_lines(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{tables}/order_feed.parquet").count()
    out = {r.layout: r for r in layout.read_partition_check(spark, tables).collect()}
    assert set(out) == {"large_csv", "tiny_parquet", "medium_parquet"}
    for r in out.values():
        assert r.row_count == rows and r.read_partitions >= r.total_bytes / r.split_bytes
    assert out["tiny_parquet"].file_count > out["medium_parquet"].file_count >= out["large_csv"].file_count


def test_large_csv_files_are_written_side_by_side(spark, tmp_path):
    lines = spark.range(0, 400_000, 1, 4).selectExpr("sha2(string(id), 512) as row_id", "concat('f', id % 3) as source_file")
    lines.write.parquet(f"{tmp_path}/order_feed.parquet")  # about 25 MB
    out = {r.layout: r for r in layout.read_partition_check(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert out["large_csv"].file_count == 2 and out["tiny_parquet"].file_count == 3
    assert {r.row_count for r in out.values()} == {400_000}


def test_csv_lines_restore_line_breaks(spark, tmp_path):
    texts = ["two\nlines", "back\\slash", "\\n", "\r\n", "", None, 'quo"te, comma', "\\"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").coalesce(1)
    csv_lines_export(df, f"{tmp_path}/csv")
    assert len(spark.read.text(f"{tmp_path}/csv").collect()) == len(texts) + 1
    assert [r.text for r in csv_lines_scan(spark, f"{tmp_path}/csv", df.schema).sort("id").collect()] == texts


def test_one_file_is_written_for_each_value(spark, tmp_path):
    rows = spark.range(40).selectExpr("id", "concat('f/', id % 8) as file")
    parquet_by_value(rows, "file", str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*/*.parquet"))) == 8
    back = parquet_scan(spark, str(tmp_path / "out"), rows.schema, recursive=True)
    assert bag(back.collect()) == bag(rows.collect())


def test_files_of_values_are_grouped_in_folders(spark, tmp_path):
    rows = spark.range(40).selectExpr("id", "concat('f/', id % 8) as file")
    parquet_by_value(rows, "file", str(tmp_path / "out"), groups=2)
    assert len(list((tmp_path / "out").glob("*/*/*.parquet"))) == 8 and len(list((tmp_path / "out").glob("landed_group=*"))) <= 2
    assert bag(parquet_scan(spark, str(tmp_path / "out"), rows.schema, recursive=True).collect()) == bag(rows.collect())
