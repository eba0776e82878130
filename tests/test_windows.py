"""The two-level window operators against plain single-window SQL, on made-up rows with one hot
key, NULL keys in the order, NULL values and ties."""

import random

import pytest

from tests.oracle import bag
from tidewater.operators.windows import first_last, first_last_so_far, next_value, running_total


@pytest.fixture(scope="module")
def counts(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        store = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)
        date = None if rnd.random() < 0.05 else f"2024-01-{rnd.randint(1, 28):02d}"
        count = None if rnd.random() < 0.1 else rnd.randint(-3, 30)
        loc = rnd.choice(["A", "a ", None, "B"])
        rows.append((store, loc, date, count))
    df = spark.createDataFrame(rows, "store_id int, location string, count_date string, item_count int")
    df.createOrReplaceTempView("made_up_counts")
    return df


def test_running_totals(spark, counts):
    got = running_total(counts, "store_id", ["count_date", "item_count", "location"], "item_count", "rows", "r")
    got = running_total(got, "store_id", ["count_date"], "item_count", "range", "g")
    want = spark.sql("""
        SELECT *, SUM(item_count) OVER (PARTITION BY store_id ORDER BY count_date NULLS FIRST,
                   item_count NULLS FIRST, location NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) r,
                  SUM(item_count) OVER (PARTITION BY store_id ORDER BY count_date NULLS FIRST
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) g
        FROM made_up_counts""")
    assert bag(got.collect()) == bag(want.collect())


def test_first_last(spark, counts):
    order = ["count_date", "item_count", "location"]
    got = first_last(counts, "store_id", order, "item_count", first_as="f", last_as="l")
    got = first_last(got, "store_id", order, "item_count", ignore_nulls=True, first_as="fn", last_as="ln")
    want = spark.sql("""
        SELECT *, FIRST(item_count) OVER w f, LAST(item_count) OVER w l,
                  FIRST(item_count, true) OVER w fn, LAST(item_count, true) OVER w ln
        FROM made_up_counts
        WINDOW w AS (PARTITION BY store_id ORDER BY count_date NULLS FIRST, item_count NULLS FIRST,
                     location NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)""")
    assert bag(got.collect()) == bag(want.collect())


def test_first_last_so_far(spark, counts):
    got = first_last_so_far(counts, "store_id", "count_date", "item_count", first_as="f", last_as="l")
    got = first_last_so_far(got, "store_id", "count_date", "item_count", ignore_nulls=True, first_as="fn", last_as="ln")
    want = spark.sql("""
        SELECT store_id, location, count_date, item_count, (MIN(r) OVER w).item_count f, (MAX(r) OVER w).item_count l,
               (MIN(filled) OVER w).item_count fn, (MAX(filled) OVER w).item_count ln
        FROM (SELECT *, STRUCT(count_date, item_count) r, IF(item_count IS NULL, NULL, STRUCT(count_date, item_count)) filled FROM made_up_counts)
        WINDOW w AS (PARTITION BY store_id ORDER BY count_date NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")
    assert bag(got.collect()) == bag(want.collect())


@pytest.mark.parametrize("nulls", ["first", "last"])
def test_next_value(spark, counts, nulls):
    got = next_value(counts, "store_id", ["count_date"], "item_count", nulls=nulls, out="n", tiebreak=["location"])
    want = spark.sql(f"""
        SELECT *, LEAD(item_count) OVER (PARTITION BY store_id ORDER BY item_count NULLS {nulls.upper()},
                  count_date NULLS FIRST, location NULLS FIRST) n
        FROM made_up_counts""")
    assert bag(got.collect()) == bag(want.collect())


def test_combined_variants_equal_separate_calls(spark, counts):
    order = ["count_date", "item_count", "location"]
    both = running_total(counts, "store_id", order, "item_count", "rows", "r", range_out="g")
    apart = running_total(running_total(counts, "store_id", order, "item_count", "rows", "r"),
                          "store_id", ["count_date"], "item_count", "range", "g")
    assert bag(both.collect()) == bag(apart.collect())
    both = first_last(counts, "store_id", order, "item_count", first_as="f", last_as="l", non_null_as=("a", "b"))
    apart = first_last(first_last(counts, "store_id", order, "item_count", first_as="f", last_as="l"),
                       "store_id", order, "item_count", ignore_nulls=True, first_as="a", last_as="b")
    assert bag(both.collect()) == bag(apart.collect())
    both = next_value(counts, "store_id", ["count_date"], "item_count", "first", "x", ["location"], {"y": "last"})
    apart = next_value(next_value(counts, "store_id", ["count_date"], "item_count", "first", "x", ["location"]),
                       "store_id", ["count_date"], "item_count", "last", "y", ["location"])
    assert bag(both.collect()) == bag(apart.collect())
