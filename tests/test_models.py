"""Predictions across folds and principal components, against numpy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators.models import principal_components
from tidewater.plans import features


def test_labels_are_predicted_by_models_that_have_not_seen_them(spark, mid_dir, tmp_path):
    rows = spark.read.parquet(f"{mid_dir}/feature_rows.parquet")
    out = {r.row_id: r for r in features.feature_label_model(spark, mid_dir).collect()}
    labels = Counter(r.label for r in out.values())
    assert len(out) == rows.count()
    right = sum(r.prediction == r.label for r in out.values())
    assert right >= labels.most_common(1)[0][1] + 0.2 * len(out)
    assert all(0.1 < n / len(out) < 0.3 for n in Counter(r.fold for r in out.values()).values())
    groups = {}
    for r in rows.collect():
        groups.setdefault((tuple(r.indices), tuple(r["values"])), set()).add((out[r.row_id].fold, out[r.row_id].prediction))
    assert all(len(found) == 1 for found in groups.values())
    # Other labels in one fold leave its own predictions as they are.
    changed = [k for k, r in out.items() if r.fold == 2]
    rows.withColumn("label", F.when(F.col("row_id").isin(changed), 2 - F.col("label")).otherwise(F.col("label"))).write.parquet(f"{tmp_path}/feature_rows.parquet")
    again = {r.row_id: r.prediction for r in features.feature_label_model(spark, str(tmp_path)).filter("fold = 2").collect()}
    assert again == {k: out[k].prediction for k in changed}


@pytest.mark.parametrize("shift", [0.0, 1000.0])
def test_components_equal_numpy(spark, tmp_path, shift):
    x = np.random.default_rng(3).normal(size=(300, 6)) @ np.diag([5, 3, 1, 0.5, 0.1, 0]) + shift
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    df = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(x)), *odd], "id long, v array<double>")
    out = principal_components(df, "id", "v", f"{tmp_path}/out", keep=0.95).orderBy("component").collect()
    want = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
    assert [r.variance for r in out] == pytest.approx(want.tolist(), rel=1e-8, abs=1e-9) and out[-1].variance == 0
    assert out[-1].cumulative_share == pytest.approx(1)
    n = sum(r.kept for r in out)
    assert sum(want[:n]) >= 0.95 * sum(want) > sum(want[: n - 1])
    written = np.array([r.coordinates for r in spark.read.parquet(f"{tmp_path}/out").collect()])
    assert written.shape == (300, n) and np.cov(written.T) == pytest.approx(np.diag(want[:n]), abs=1e-8)


def test_components_of_few_or_equal_vectors(spark, tmp_path):
    of = lambda name, rows: principal_components(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v", f"{tmp_path}/{name}").collect()
    assert of("none", []) == [] and of("one", [(1, [1.0, 2.0])]) == []
    assert [tuple(r) for r in of("equal", [(k, [0.1, 0.7]) for k in range(9)])] == [(1, 0.0, None, None, False), (2, 0.0, None, None, False)]
