"""Streams that build on what earlier batches wrote: stops, restarts and failures change nothing."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import bag
from tests.test_customers import brute_force_apply
from tidewater.plans import customers, orders
from tidewater.streaming import batches

DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def failing_once(monkeypatch):
    """The third batch to finish fails after its output is written, and once more after it is listed."""
    run, calls = batches.FinishedBatches.run, []

    def interrupted(self, number, write):
        def stopped(folder):
            write(folder)
            calls.append(folder)
            if len(calls) == 3:
                raise OSError("made-up failure of the storage")

        run(self, number, stopped)
        if len(calls) == 5:
            calls.append("")
            raise OSError("made-up failure after the batch")

    monkeypatch.setattr(batches.FinishedBatches, "run", interrupted)


def until_done(job):
    """Run a job again until it no longer fails; the number of failures."""
    for failures in range(5):
        try:
            return job(), failures
        except Exception as e:
            assert "made-up" in str(e)
    raise AssertionError("never done")


LINES = [  # made up for the test: arrival day, file, row ids
    (0, "a", ["1", "1", "2", None]), (0, "b", ["1", "3"]), (14, "c", ["1", "2", "4"]), (15, "d", ["1", "3"]), (20, "e", ["1", "2", "5"]),
    (29, "f", ["1", "4"]), (30, "g", ["1", "1"])]


def lines_once(remember):
    last, out = {}, []
    for day, file, ids in LINES:
        for key in ids:
            if key and (key not in last or day - last[key] > remember):
                out.append((key, file, key in last))
                last[key] = day
    return sorted(out)


@pytest.mark.parametrize("max_files", [1, 3, 50])
def test_lines_are_published_once_while_remembered(spark, tmp_path, max_files):
    schema = orders.ORDER_FEED_SCHEMA
    names = [f.name for f in spark.createDataFrame([], schema).schema]
    row = lambda day, file, key: tuple({"row_id": key or "9", "order_id": "  " if key is None else "o", "source_file": file, "landed_at": DAY(day)}.get(c) for c in names)
    run = lambda: orders.order_lines_from_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), 14, max_files)
    for k, (day, file, ids) in enumerate(LINES):
        land(spark, str(tmp_path / "in"), [row(day, file, key) for key in ids], schema)
        if k in (0, 4):
            run()  # stopped and started again in between
    out = run()
    assert sorted((r.row_id, r.source_file, r.late_repeat) for r in out.collect()) == lines_once(14)
    assert run().count() == out.count()


def test_lines_survive_failures(spark, tmp_path, failing_once):
    names = [f.name for f in spark.createDataFrame([], orders.ORDER_FEED_SCHEMA).schema]
    for day, file, ids in LINES:
        rows = [tuple({"row_id": key, "order_id": "o", "source_file": file, "landed_at": DAY(day)}.get(c) for c in names) for key in ids if key]
        land(spark, str(tmp_path / "in"), rows, orders.ORDER_FEED_SCHEMA)
    out, failures = until_done(lambda: orders.order_lines_from_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), 14, 1))
    assert failures == 2 and sorted((r.row_id, r.source_file, r.late_repeat) for r in out.collect()) == lines_once(14)


def traced(dim, updates):
    """The history after each batch tells which batch opened and closed a version."""
    opened, closed, before = {}, {}, brute_force_apply(dim, [])
    for number in sorted({u[4] for u in updates}):
        after = brute_force_apply(dim, [u for u in updates if u[4] <= number])
        ends = {(k, e): x for k, _, e, x in before}
        for k, _, e, x in after:
            if (k, e) not in ends:
                opened[k, e] = number
            if x is not None and ends.get((k, e)) is None:
                closed[k, e] = number
        before = after
    return [(*v, opened.get((v[0], v[2])), closed.get((v[0], v[2]))) for v in before]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_streamed_history_equals_the_batch_job(spark, request, tmp_path, which, failing_once):
    tables = request.getfixturevalue(which)
    updates = spark.read.parquet(f"{tables}/customer_updates.parquet").filter("customer_id < 400")
    dim = spark.read.parquet(f"{tables}/customer_dim.parquet").filter("customer_id < 400")
    per_batch = defaultdict(list)
    for r in updates.collect():
        per_batch[(r.batch_id - 1) // 5].append(r)  # five weeks in one file
    run = lambda: customers.customer_history_from_files(spark, dim, str(tmp_path / "in"), str(tmp_path / "out"))
    for k, number in enumerate(sorted(per_batch)):
        land(spark, str(tmp_path / "in"), per_batch[number], customers.UPDATE_SCHEMA)
        if k == 1:
            until_done(run)
    land(spark, str(tmp_path / "in"), per_batch[max(per_batch)], customers.UPDATE_SCHEMA)  # sent twice
    out, _ = until_done(run)
    stored = [tuple(r) for r in dim.select(*customers.DIM_COLUMNS).collect()]
    sent = [tuple(r)[:5] for r in updates.select(*customers.DIM_COLUMNS, "batch_id").collect()]
    assert bag(out.collect()) == bag(traced(stored, sent))
    conflicts = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "out" / "history" / "batch-*" / "quarantine"))
    groups = updates.groupBy("batch_id", "customer_id", "customer_effective_date").agg(F.count_distinct(F.coalesce("customer_loc", F.lit("\0"))).alias("n"))
    assert conflicts.select("batch_id", "customer_id", "customer_effective_date").distinct().count() == groups.filter("n > 1").count()
