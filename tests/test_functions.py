import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions.compass import compass_abbr, compass_degrees, compass_point, compass_rows, compass_sector
from tidewater.functions.numeric import ratio
from tidewater.functions.text import clean_text, is_blank, parse_date_text, parse_int, parse_money
from tidewater.functions.time import days_open, millis_to_timestamp, utc_date
from tidewater.operators.audits import data_dictionary, file_layout_audit, partition_profile
from tidewater.operators.sets import table_diff, union_by_name
from tidewater.operators.windows import partition_total
from tidewater.sources.files import csv_roundtrip

# Headings and the abbreviations their sector must give; the first nine are the classic demo
# inputs, the rest are boundaries and their neighbours.
HEADINGS = [
    (200.0, "SSW"), (0.0, "N"), (360.0, "N"), (100.0, "EbS"), (2 * math.pi, "NbE"), (-15.0, "NbW"),
    (-360.0, "N"), (400.0, "NE"), (-600.0, "SEbE"), (5.625, "NbE"), (5.624999999999999, "N"),
    (354.375, "N"), (354.37499999999994, "NbW"), (16.875, "NNE"), (348.75, "NbW"), (-1e-20, "N"),
    (float("nan"), None), (float("inf"), None), (float("-inf"), None), (None, None),
]


def test_compass_examples(spark):
    df = spark.createDataFrame([(h,) for h, _ in HEADINGS], "h double")
    got = [r.a for r in df.select(compass_abbr("h").alias("a")).collect()]
    assert got == [a for _, a in HEADINGS]


def test_compass_matches_interval_lookup(spark):
    # Brute force: scan the 32 half-open sectors for every heading on a fine grid and its edges.
    rows = compass_rows()
    values = [i / 8 for i in range(-2880, 5760)] + [r[4] for r in rows] + [math.nextafter(r[4], -1) for r in rows]

    def brute(h):
        x = h - 360 * math.floor(h / 360)
        for i, p, a, w, mn, d, mx in rows:
            if (i == 0 and (x >= mn or x < mx)) or (i > 0 and mn <= x < mx):
                return a
    df = spark.createDataFrame([(v,) for v in values], "h double")
    got = {r.h: r.a for r in df.select("h", compass_abbr("h").alias("a")).collect()}
    assert all(got[v] == brute(v) for v in values)


def test_compass_centre_maps_back(spark):
    rows = compass_rows()
    df = spark.createDataFrame([(r[1], r[2], r[5]) for r in rows], "point string, abbr string, d double")
    out = df.select("d", compass_degrees("point").alias("a"), compass_degrees("abbr").alias("b"),
                    compass_point("d").alias("p"), compass_sector("d")["direction"].alias("c")).collect()
    assert all(r.a == r.d and r.b == r.d and r.c == r.d for r in out)
    assert [r.p for r in out] == [r[1] for r in rows]


@pytest.mark.parametrize("text,deg", [("north by east", 11.25), ("North_By_East", 11.25), ("  nbe ", 11.25),
                                      ("north-northeast", 22.5), ("north   northeast", 22.5), ("NNE", 22.5),
                                      ("variable", None), (None, None), ("", None), ("WbN", 281.25)])
def test_compass_names(spark, text, deg):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(compass_degrees("t")).first()[0] == deg


def test_text_parsing(spark):
    rows = [(" 2024-02-30 ", "1,200.50", " 7 ", "  x "), ("3/7/2024", "$12.5", "-3", " y　"),
            ("2024-1-5", "N/A", "3.0", "   "), ("12/31/2024", "12d", "", None), (None, None, None, "\n")]
    df = spark.createDataFrame(rows, "d string, m string, q string, t string")
    out = df.select(parse_date_text("d").alias("d"), parse_money("m").alias("m"), parse_int("q").alias("q"),
                    clean_text("t").alias("t"), is_blank("t").alias("b")).collect()
    assert [tuple(r) for r in out] == [
        (None, 1200.5, 7, "x", False), (dt.date(2024, 3, 7), 12.5, -3, "y", False),
        (None, None, None, None, True), (dt.date(2024, 12, 31), None, None, None, True),
        (None, None, None, None, True)]


def test_time_functions(spark):
    df = spark.createDataFrame([(1_700_000_000_999, dt.datetime(2024, 1, 1, 0, 0, 0, 900000), None),
                                (-1_500, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1, 12)),
                                (None, dt.datetime(2024, 12, 31, 12), None)],
                               "ms bigint, created timestamp, closed timestamp")
    out = df.select(millis_to_timestamp("ms").alias("a"), millis_to_timestamp("ms", keep_millis=True).alias("b"),
                    days_open("created", "closed", dt.datetime(2025, 1, 1)).alias("d"),
                    utc_date("created").alias("u")).collect()
    assert out[0].a == dt.datetime(2023, 11, 14, 22, 13, 20) and out[0].b == dt.datetime(2023, 11, 14, 22, 13, 20, 999000)
    assert out[1].a == dt.datetime(1969, 12, 31, 23, 59, 58) and out[1].d == -0.5
    assert out[0].d == 366.0 and out[2].a is None and out[2].d == 0.5
    assert out[0].u == dt.date(2024, 1, 1)


def test_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (None, 2.0), (3.0, 2.0), (1.0, -0.0)], "a double, b double")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, None, None, 1.5, None]


def test_table_diff_counts_multiplicity(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "k int, v string")
    got = sorted(map(tuple, table_diff(before, after).collect()), key=repr)
    assert got == sorted([("before", 1, "a"), ("after", 2, None), ("before", 3, "c"), ("after", 4, "d")], key=repr)


def test_partition_total_groups_nulls(spark):
    df = spark.createDataFrame([("x", 1), ("x", None), (None, 2), (None, 3), ("y", None)], "k string, v int")
    got = sorted(map(tuple, partition_total(df, "k", "v", out="t").collect()), key=repr)
    assert got == sorted([("x", 1, 1), ("x", None, 1), (None, 2, 5), (None, 3, 5), ("y", None, None)], key=repr)


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, "p")], "id int, status string")
    b = spark.createDataFrame([("q", 2)], "priority string, id int")
    got = {tuple(r) for r in union_by_name(a, b).collect()}
    assert got == {(1, "p", None), (2, None, "q")}


def test_data_dictionary_against_brute_force(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/order_feed.parquet")
    got = {r.column_name: r for r in data_dictionary(feed).collect()}
    rows = feed.collect()
    for i, name in enumerate(feed.columns):
        values = [r[i] for r in rows]
        assert got[name].position == i + 1
        assert got[name].null_count == sum(v is None for v in values)
        assert got[name].distinct_count == len({v for v in values if v is not None})


def test_layout_example(spark):
    files = spark.createDataFrame(
        [("big", "exports/a.csv", 2_647_733_632), ("big", "exports/_SUCCESS", 0), ("big", "exports/.a.csv.crc", 12),
         ("tiny", "t/part-1.parquet", 7_777), ("tiny", "t/part-1.parquet", 7_777), ("tiny", "t/empty.parquet", 0)],
        "dataset string, path string, size bigint")
    got = {r.dataset: r for r in file_layout_audit(files).collect()}
    assert got["big"].file_count == 1 and round(got["big"].est_partitions, 3) == 19.758
    assert got["tiny"].file_count == 2 and got["tiny"].min_size == 0 and got["tiny"].size_skew == 2.0


def test_partition_profile_laws(spark, mid_dir):
    feed = spark.read.parquet(f"{mid_dir}/order_feed.parquet")
    prof = partition_profile(feed).collect()
    assert len({r.partition_id for r in prof}) == len(prof)
    assert all(r.row_count > 0 and r.partition_id >= 0 for r in prof)
    assert sum(r.row_count for r in prof) == feed.count()


def test_csv_roundtrip_is_exact(spark, tmp_path):
    # Made-up values chosen to stress quoting: empty text, NULL, padding, quotes, commas, line breaks.
    rows = [("", None, "  lead", 'q"uote, comma', "line\nbreak", "é ñ 漢", "\\", "trail  ",
             dt.datetime(2024, 1, 1, 1, 2, 3, 456789))]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string, "
                                     "h string, t timestamp")
    back = csv_roundtrip(df, str(tmp_path / "csv"))
    assert back.collect() == df.collect()


def test_external_table_replaces_only_external(spark, tmp_path):
    from tidewater.sources.files import external_table, overwrite_table
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    overwrite_table(df, str(tmp_path / "t1"))
    assert external_table(spark, "tw_probe_ext", str(tmp_path / "t1")).count() == 1
    overwrite_table(df.union(df), str(tmp_path / "t1"))
    assert external_table(spark, "tw_probe_ext", str(tmp_path / "t1")).count() == 2
    df.write.saveAsTable("tw_probe_managed")
    with pytest.raises(ValueError):
        external_table(spark, "tw_probe_managed", str(tmp_path / "t1"))
    assert spark.table("tw_probe_managed").count() == 1
    spark.sql("DROP TABLE tw_probe_managed")


def test_scale_conf_bounds():
    from tidewater.session import scale_conf
    small = scale_conf(50 << 20, 8)
    big = scale_conf(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert int(scale_conf(1 << 40, 64)["spark.sql.shuffle.partitions"]) == 4096


def test_quarantine_reports_this_run(spark, tmp_path):
    from tidewater.operators.quality import quarantine
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, v string")
    out = str(tmp_path)
    first = quarantine(df, F.col("v").isNull(), "missing v", f"{out}/ok", f"{out}/bad1", f"{out}/r1")
    again = quarantine(df, F.col("v").isNull(), "missing v", f"{out}/ok", f"{out}/bad2", f"{out}/r2")
    assert tuple(first.report.first()) == (2, 1) and tuple(again.report.first()) == (2, 1)
    assert again.accepted.count() == 4 and again.rejected.first().reason == "missing v"


def test_small_operators(spark):
    from tidewater.operators.joins import left_join
    from tidewater.operators.projection import add_context, add_null_columns, service_status
    from tidewater.operators.sets import union_all
    from tidewater.sources.files import typed_table
    lookup = typed_table(spark, [("N", 0.0), ("E", 90.0)], [("abbr", "string", False), ("deg", "double")])
    assert lookup.schema.simpleString() == "struct<abbr:string,deg:double>" and not lookup.schema["abbr"].nullable
    inferred = typed_table(spark, [("pier B", 7)], ["stand", "gates"])
    assert inferred.schema.simpleString() == "struct<stand:string,gates:bigint>"
    widened = add_null_columns(lookup, {"retired": "date", "deg": "double"})
    assert widened.schema["retired"].dataType.simpleString() == "date" and widened.columns == ["abbr", "deg", "retired"]
    stamped = add_context(lookup, "site-a", dt.datetime(2025, 1, 1)).first()
    assert stamped.summary_date == dt.datetime(2025, 1, 1) and stamped.site_name == "site-a"
    other = spark.createDataFrame([("N", "north")], "code string, name string")
    joined = left_join(lookup, other, "abbr", right_on="code").collect()
    assert sorted((r.abbr, r.name) for r in joined) == [("E", None), ("N", "north")]
    assert union_all(lookup, lookup).count() == 4
    with pytest.raises(ValueError):
        union_all(lookup, other.select("code"))
    # made-up fleet rows: delivered, past due with a registration, past due with only a line break
    fleet = spark.createDataFrame(
        [("Delivered", None, None, None, None), ("Ordered", dt.date(2024, 1, 1), "REG1", None, None),
         ("Ordered", dt.date(2024, 1, 1), "\n", None, ""), ("Ordered", dt.date(2024, 1, 1), "\n", "", "OP")],
        "prod_status string, deliveryDate_actual date, currentRegistration string, originalOperator string, "
        "currentOperator string")
    got = [r.service_status for r in service_status(fleet, dt.date(2025, 1, 1)).collect()]
    assert got == ["In Service", "In Service", None, "In Service"]


def test_layout_audit_of_a_written_folder(spark, tmp_path):
    from tidewater.sources.files import list_files
    folder = tmp_path / "ds"
    spark.range(1000).repartition(4).write.parquet(str(folder))
    files = list_files(spark, str(folder)).withColumn("dataset", F.lit("ds"))
    listed = files.collect()
    assert all(r.size >= 0 and r.modified_at is not None for r in listed)
    audit = file_layout_audit(files.select("dataset", "path", "size")).first()
    data_files = [r for r in listed if not r.path.rsplit("/", 1)[-1].startswith(("_", "."))]
    assert audit.file_count == len(data_files) == 4
    assert audit.total_bytes == sum(r.size for r in data_files)
