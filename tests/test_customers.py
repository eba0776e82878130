import datetime as dt
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, bag
from tidewater.operators.changes import scd2_apply
from tidewater.plans import customers

SQL_CASES = [
    (customers.customer_scd2_changes, customers.CUSTOMER_SCD2_CHANGES_SQL),
    (customers.customer_scd2_stage, customers.CUSTOMER_SCD2_STAGE_SQL),
    (customers.customer_update_conflicts, customers.CUSTOMER_UPDATE_CONFLICTS_SQL),
    (customers.customer_versions_union, customers.CUSTOMER_VERSIONS_UNION_SQL),
    (customers.customer_location_upsert, customers.CUSTOMER_LOCATION_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_customer_jobs_match_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), mid_dir, sql)


def brute_force_apply(dim_rows, update_rows):
    """Sequential reading of the type 2 rules, one update at a time."""
    history = defaultdict(list)
    for row in sorted(set(dim_rows), key=lambda r: (r[2], r[3] or dt.date.max, r[1] or "")):
        history[row[0]].append(list(row))
    for versions in history.values():
        for v in versions:
            later = [w[2] for w in versions if w[2] > v[2]]
            if v[3] is None and later:
                v[3] = min(later)
    batches = defaultdict(lambda: defaultdict(set))
    for k, loc, eff, _exp, b in update_rows:
        batches[b][(k, eff)].add(loc)
    for b in sorted(batches):
        for k, eff, loc in sorted((k, eff, next(iter(locs))) for (k, eff), locs in batches[b].items() if len(locs) == 1):
            versions = history[k]
            current = next((v for v in versions if v[3] is None), None)
            if any(eff <= v[2] or (v[3] is not None and eff < v[3]) for v in versions) or (current and current[1] == loc):
                continue
            if current:
                current[3] = eff
            versions.append([k, loc, eff, None])
    return [tuple(v) for versions in history.values() for v in versions]


def _load(tables_dir):
    con = duckdb.connect()
    dim = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/customer_dim.parquet')").fetchall()
    ups = con.execute("SELECT customer_id, customer_loc, customer_effective_date, customer_expiration_date, batch_id "
                      f"FROM read_parquet('{tables_dir}/customer_updates.parquet')").fetchall()
    return dim, ups


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_apply_matches_sequential_rules(spark, request, which):
    tables = request.getfixturevalue(which)
    dim, ups = _load(tables)
    got = customers.customer_scd2_apply(spark, tables).collect()
    assert bag(got) == bag(brute_force_apply(dim, ups))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_apply_laws(spark, request, which):
    mid_dir = request.getfixturevalue(which)
    out = customers.customer_scd2_apply(spark, mid_dir)
    rows = out.collect()
    per_key = defaultdict(list)
    for r in rows:
        per_key[r.customer_id].append(r)
    for versions in per_key.values():
        assert sum(v.customer_expiration_date is None for v in versions) <= 1
        spans = sorted((v.customer_effective_date, v.customer_expiration_date or dt.date.max) for v in versions)
        for (s1, e1), (s2, _e2) in zip(spans, spans[1:]):
            assert e1 <= s2
    # Re-applying any batch changes nothing.
    ups = spark.read.parquet(os.path.join(mid_dir, "customer_updates.parquet"))
    for b in (1, 15, 30):
        again = scd2_apply(out, ups.filter(F.col("batch_id") == b), customers.SPEC)
        assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_only_later_and_different_updates_open_a_version(spark):
    day = lambda month: dt.date(2023, month, 1)
    columns = "customer_id bigint, customer_loc string, customer_effective_date date, customer_expiration_date date"
    stored = spark.createDataFrame([(1, "north", day(3), None)], columns)
    updates = [  # made up for the test: batch, customer, location, month
        (1, 1, "north", 4),  # unchanged
        (1, 1, "south", 2),  # older than the stored version
        (2, 1, "south", 6), (3, 1, "south", 6),  # a move, sent twice
        (3, 1, None, 8), (4, 1, "south", 9),  # unknown for a month
        (2, 2, "west", 5), (4, 2, "west", 7),  # a new customer who stays
    ]
    rows = [(who, where, day(month), None, batch) for batch, who, where, month in updates]
    out = scd2_apply(stored, spark.createDataFrame(rows, columns + ", batch_id int"), customers.SPEC)
    assert bag(out.collect()) == bag([
        (1, "north", day(3), day(6)), (1, "south", day(6), day(8)), (1, None, day(8), day(9)), (1, "south", day(9), None),
        (2, "west", day(5), None)])


def test_open_version_followed_by_a_closed_one(spark):
    columns = "customer_id bigint, customer_loc string, customer_effective_date date, customer_expiration_date date"
    day = lambda year, month=1: dt.date(year, month, 1)
    stored = [  # made up for the test: customers 1 and 3 were loaded with a version too many
        (1, "a", day(2020), None), (1, "b", day(2021), day(2022)), (2, "a", day(2020), day(2023)),
        (3, "a", day(2019), day(2024)), (3, "b", day(2020), day(2021))]
    updates = [(who, "c", day(2021, 6), None, 1) for who in (1, 2, 3)] + [(who, "c", day(2023), None, 2) for who in (1, 2, 3)]
    out = scd2_apply(spark.createDataFrame(stored, columns), spark.createDataFrame(updates, columns + ", batch_id int"), customers.SPEC)
    assert bag(out.collect()) == bag([
        (1, "a", day(2020), day(2021)), (1, "b", day(2021), day(2022)), (1, "c", day(2023), None),
        (2, "a", day(2020), day(2023)), (2, "c", day(2023), None), *stored[3:]])


@pytest.mark.parametrize("job", [customers.customer_current_locations, customers.customer_location_as_of])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_lookups_give_one_row_per_key(spark, request, which, job):
    out = job(spark, request.getfixturevalue(which))
    assert out.count() == out.select("customer_id").distinct().count()


def test_change_diff_balances(spark, mid_dir):
    diff = customers.customer_dim_change_diff(spark, mid_dir)
    before = spark.read.parquet(os.path.join(mid_dir, "customer_dim.parquet"))
    after = customers.customer_scd2_apply(spark, mid_dir)
    n_before = diff.filter("side = 'before'").count()
    n_after = diff.filter("side = 'after'").count()
    assert before.count() - n_before == after.count() - n_after


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_integrity_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(customers.customer_dim_integrity(spark, tables), tables, customers.CUSTOMER_DIM_INTEGRITY_SQL)


def test_integrity_flags_made_up_problems(spark):
    from tidewater.operators.changes import history_integrity
    # made-up history: key 1 healthy, key 2 copied row, key 3 overlap and two open rows, key 4 inverted
    rows = [(1, "a", dt.date(2020, 1, 1), dt.date(2021, 1, 1)), (1, "b", dt.date(2021, 1, 1), None),
            (2, "a", dt.date(2020, 1, 1), None), (2, "a", dt.date(2020, 1, 1), None),
            (3, "a", dt.date(2020, 1, 1), None), (3, "b", dt.date(2020, 6, 1), None),
            (4, "a", dt.date(2020, 1, 1), dt.date(2019, 1, 1)), (4, "b", dt.date(2021, 1, 1), None)]
    dim = spark.createDataFrame(rows, "customer_id bigint, customer_loc string, customer_effective_date date, "
                                      "customer_expiration_date date")
    got = {r.customer_id: tuple(r)[1:] for r in history_integrity(dim, customers.SPEC).collect()}
    assert got == {2: (1, 1, 0, 0), 3: (0, 2, 1, 0), 4: (0, 1, 0, 1)}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_lookups_and_diff_match_sequential_rules(spark, request, which):
    from collections import Counter
    tables = request.getfixturevalue(which)
    dim, ups = _load(tables)
    after = brute_force_apply(dim, ups)
    current = [(k, loc, eff) for k, loc, eff, exp in after if exp is None]
    assert bag(customers.customer_current_locations(spark, tables).collect()) == bag(current)
    day = customers.DEFAULT_AS_OF
    as_of = [(k, loc, eff) for k, loc, eff, exp in after if eff <= day and (exp is None or day < exp)]
    assert bag(customers.customer_location_as_of(spark, tables).collect()) == bag(as_of)
    before_bag, after_bag = Counter(dim), Counter(after)
    diff = [("before", *r) for r, n in (before_bag - after_bag).items() for _ in range(n)]
    diff += [("after", *r) for r, n in (after_bag - before_bag).items() for _ in range(n)]
    assert bag(customers.customer_dim_change_diff(spark, tables).collect()) == bag(diff)


def part_of(row) -> str:
    return str(row[3].year) if row[3] else "current"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_publishing_rewrites_only_changed_parts(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    files = lambda: {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet") if "log" not in p.parts}
    report = {r.part: tuple(r)[1:] for r in customers.customer_dim_part_publish(spark, tables, str(tmp_path)).collect()}
    dim, ups = _load(tables)
    before, after = set(dim), set(brute_force_apply(dim, ups))
    count = lambda rows, part: sum(part_of(r) == part for r in rows)
    want = {p: (count(before, p), count(after, p), count(after - before, p), count(before - after, p)) for p in {part_of(r) for r in before | after}}
    assert report == {p: (*n, n[2] + n[3] > 0) for p, n in want.items()}
    assert {p for p, r in report.items() if not r[4]} and any(r[4] for r in report.values())
    # The same once more, by a new reader of the folder: nothing is written.
    stored, table = files(), customers.history_parts(spark, str(tmp_path), customers._dim(spark, tables).schema)
    assert bag(table.read().collect()) == bag(after)
    assert table.publish(table.read()).filter("rewritten").isEmpty() and files() == stored
    assert table.publish(table.read().filter("customer_expiration_date is not null")).filter("rewritten").first().part == "current"
    assert table.read().filter("customer_expiration_date is null").isEmpty()
