import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tidewater.operators.projection import check_schema, load_rules, rule_filter
from tidewater.plans import stores

CASES = [
    (stores.store_totals_by_location, stores.STORE_TOTALS_BY_LOCATION_SQL),
    (stores.store_rule_filter, stores.STORE_RULE_FILTER_SQL),
    (stores.store_location_share, stores.STORE_LOCATION_SHARE_SQL),
    (stores.store_running_totals, stores.STORE_RUNNING_TOTALS_SQL),
    (stores.store_first_last, stores.STORE_FIRST_LAST_SQL),
    (stores.store_next_count, stores.STORE_NEXT_COUNT_SQL),
    (stores.store_global_total, stores.STORE_GLOBAL_TOTAL_SQL),
    (stores.store_counts_clean, stores.STORE_COUNTS_CLEAN_SQL),
    (stores.store_counts_filled, stores.STORE_COUNTS_FILLED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_store_jobs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_totals_add_every_store_of_a_location(spark):
    # one location with three stores, one with a negative correction, one that only lacks counts
    rows = [(store, "Harbour", "2024-03-01", 2**store) for store in (1, 2, 3)]
    rows += [(4, "Mill", "2024-03-01", 40), (4, "Mill", "2024-03-02", -15), (9, "Quay", "2024-03-01", None)]
    out = stores.location_totals(spark.createDataFrame(rows, stores.STORE_COUNTS_SCHEMA))
    assert dict(map(tuple, out.collect())) == {"Harbour": 14, "Mill": 25}


def test_good_counts_are_carried_over_bad_ones(spark, tmp_path):
    days = ["2024-01-01", "2024/01/02", "2024-01-02", "2024-01-02", "2024-01-03", "2024-02-30"]
    rows = [(1, " Mill ", d, c) for d, c in zip(days, [None, -4, 7, 2_000_000, None, 3])]
    spark.createDataFrame(rows, stores.STORE_COUNTS_SCHEMA).write.parquet(f"{tmp_path}/store_counts.parquet")
    out = stores.store_counts_filled(spark, str(tmp_path)).collect()
    got = [(str(r.count_date), r.item_count, r.first_good, r.last_good, r.day_last_good) for r in out]
    assert sorted(got, key=repr) == sorted([
        ("None", 3, 3, 3, 3), ("2024-01-01", None, 3, 3, 3), ("2024-01-02", -4, 3, 3, 7), ("2024-01-02", 7, 3, 7, 7),
        ("2024-01-02", 2_000_000, 3, 7, 7), ("2024-01-03", None, 3, 7, 7)], key=repr)


def test_rules_are_anded_and_null_drops(spark):
    df = spark.createDataFrame([("bolt", 3), ("nut", 0), ("screw", 9), (None, 5)], "part string, stock bigint")
    rules = "- stock > 0 or part = 'bolt'\n- part <> 'screw'\n"
    assert [tuple(r) for r in rule_filter(df, rules).collect()] == [("bolt", 3)]
    assert rule_filter(df, "[]").count() == 4
    assert rule_filter(df, None).count() == 4
    with pytest.raises(ValueError):
        load_rules("age > 1")


def test_rule_order_does_not_matter(spark, mid_dir):
    a = stores.store_rule_filter(spark, mid_dir, "- item_count >= 0\n- location != 'Etheth'\n")
    b = stores.store_rule_filter(spark, mid_dir, "- location != 'Etheth'\n- item_count >= 0\n")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_schema_check_strict_and_set(spark, mid_dir):
    out = stores.store_counts_schema_check(spark, mid_dir)
    rows = out.collect()
    assert len(rows) == 4 and all(r.same_type and r.same_position for r in rows)
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    check_schema(df, "b string, a int", strict=False)
    with pytest.raises(ValueError):
        check_schema(df, "b string, a int", strict=True)


def test_totals_do_not_overflow(spark):
    df = spark.createDataFrame([(1, "x", "2024-01-01", 1_500_000_000)] * 3, stores.STORE_COUNTS_SCHEMA)
    assert stores.location_totals(df).collect()[0].TotalItemCount == 4_500_000_000


def test_global_total_has_no_single_partition_window(spark, mid_dir):
    plan = stores.store_global_total(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert stores.store_global_total(spark, mid_dir).select(F.countDistinct("grand_total")).first()[0] == 1
