"""Inputs at and beyond the limits of single operators."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators.changes import Scd2Spec, scd2_apply
from tidewater.operators.projection import load_rules
from tidewater.operators.vectors import sparse_to_dense_array
from tidewater.plans.customers import SPEC
from tidewater.sources.files import csv_scan


def test_index_beyond_the_vector_is_an_error(spark):
    rows = spark.createDataFrame([([0, 3], [1.0, 2.0])], "i array<int>, v array<double>")
    assert rows.select(sparse_to_dense_array("i", "v", 4)).first()[0] == [1.0, 0.0, 0.0, 2.0]
    with pytest.raises(Exception, match="outside a vector"):
        rows.select(sparse_to_dense_array("i", "v", 3)).collect()


def test_key_with_only_closed_versions(spark):
    dim = spark.sql("select 5L customer_id, 'AA,Old' customer_loc, date'2020-01-01' customer_effective_date, date'2022-01-01' customer_expiration_date")
    update = "select 5L customer_id, 'BB,New' customer_loc, date'{}' customer_effective_date, cast(null as date) customer_expiration_date, 1 batch_id, timestamp'2024-01-01' received_at"
    assert isinstance(SPEC, Scd2Spec)
    assert scd2_apply(dim, spark.sql(update.format("2021-06-01")), SPEC).count() == 1
    assert scd2_apply(dim, spark.sql(update.format("2022-01-01")), SPEC).filter(F.col("customer_expiration_date").isNull()).count() == 1


def test_plain_csv_is_read_in_parts(spark, tmp_path):
    path = tmp_path / "plain.csv"
    path.write_text("id,name\n" + "".join(f"{k},name {k}\n" for k in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        parts = csv_scan(spark, str(path), "id int, name string", line_breaks=False)
        assert parts.rdd.getNumPartitions() > 3 and parts.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rules_from_a_file(tmp_path):
    path = tmp_path / "rules.yaml"
    path.write_text("- a > 1\n- b is not null\n")
    assert load_rules(path) == load_rules(str(path)) == ["a > 1", "b is not null"]
