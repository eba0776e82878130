"""Shared periods on small made-up intervals, and column profiles that add up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.intervals import shared_periods
from tidewater.plans import orders

HOUR = lambda n: None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)
LAST = 500


def by_the_hour(rows):
    """The periods found by asking for every hour who holds the key."""
    found = set()
    for key in {r[0] for r in rows}:
        held = [{who for k, who, a, z in rows if k == key and a <= t and (z is None or t < z)} for t in range(LAST + 1)]
        t = 0
        while t <= LAST:
            if len(held[t]) < 2:
                t += 1
                continue
            start = t
            while t <= LAST and len(held[t]) >= 2:
                t += 1
            for who in set().union(*held[start:t]):
                found.add((key, HOUR(start), None if t > LAST else HOUR(t), who, max(map(len, held[start:t]))))
    return found


def test_shared_periods_equal_an_hourly_count(spark):
    draw = random.Random(5)
    rows = [(draw.choice("aab"), f"f{draw.randrange(40)}", t := draw.randrange(400), draw.choice([t + draw.randrange(0, 9)] * 30 + [t - 3, t + 60])) for _ in range(150)]
    rows += rows[:20] + [("c", "x", 1, 5), ("c", "y", 5, 9), ("d", "x", 1, 4), ("d", "x", 3, 9), ("e", "x", 3, None), ("e", "y", 7, None), ("e", "z", 9, 10)]
    df = spark.createDataFrame([(k, who, HOUR(a), HOUR(z)) for k, who, a, z in rows], "k string, who string, a timestamp, z timestamp")
    out = [tuple(r) for r in shared_periods(df, "k", "who", "a", "z").collect()]
    assert len(out) == len(set(out)) and set(out) == by_the_hour(rows)
    assert {r[0] for r in out} == {"a", "b", "e"}


def test_no_intervals(spark):
    assert shared_periods(spark.createDataFrame([], "k string, who string, a timestamp, z timestamp"), "k", "who", "a", "z").count() == 0


def exact_profiles(feed, months):
    columns = feed.columns
    for month in months:
        seen = feed.filter(F.trunc("landed_at", "month") <= F.lit(month))
        row = seen.agg(F.count(F.lit(1)), *[F.count(c) for c in columns], *[F.count_distinct(c) for c in columns]).first()
        for k, c in enumerate(columns):
            yield (month, c), (row[0], row[0] - row[1 + k], row[1 + len(columns) + k])


def test_profiles_add_up_as_files_arrive(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    columns = [*orders.ORDER_TEXT_COLUMNS, "source_file", "landed_at"]
    feed = feed.select(*columns).withColumn("city", F.when(F.col("city") > "M", F.lit("")).otherwise(F.col("city")))  # empty text is a value
    middle = feed.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    landing, folder = f"{tmp_path}/landing", f"{tmp_path}/profiles"
    feed.filter(F.col("landed_at") <= F.lit(middle)).repartition(3, "source_file").write.mode("append").parquet(landing)
    orders.order_profiles_from_files(spark, landing, folder, max_files=2)
    feed.filter(F.col("landed_at") > F.lit(middle)).repartition(2, "source_file").write.mode("append").parquet(landing)
    got = {(r.landed_month, r.column_name): (r.row_count, r.null_count, r.approx_distinct) for r in orders.order_profiles_from_files(spark, landing, folder).collect()}
    months = sorted({month for month, _ in got})
    want = dict(exact_profiles(feed, [months[0], months[len(months) // 2], months[-1]]))
    assert len(got) == len(months) * len(columns)
    for key, (rows, nulls, distinct) in want.items():
        assert got[key][:2] == (rows, nulls)
        assert got[key][2] == pytest.approx(distinct, rel=0.1) and (got[key][2] == 0) == (distinct == 0)


def test_many_small_files_are_profiled_together(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    feed.limit(600).repartition(60).write.parquet(f"{tmp_path}/landing")
    out = orders.order_profiles_from_files(spark, f"{tmp_path}/landing", f"{tmp_path}/profiles")
    assert out.agg(F.max("row_count")).first()[0] == 600
    assert spark.read.parquet(f"{tmp_path}/profiles/profiles/log").count() == 1
