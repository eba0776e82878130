import pytest
from pyspark.ml.linalg import Vectors

from tests.oracle import assert_matches_sql
from tidewater.operators.vectors import correlation_matrix, vector_stats
from tidewater.plans import features

CASES = [
    (features.feature_label_counts, features.FEATURE_LABEL_COUNTS_SQL),
    (features.vector_stats_of_rows, features.FEATURE_VECTOR_STATS_SQL),
    (features.feature_pearson_matrix, features.FEATURE_PEARSON_MATRIX_SQL),
    (features.feature_spearman_matrix, features.FEATURE_SPEARMAN_MATRIX_SQL),
    (features.feature_parquet_roundtrip, features.FEATURE_PARQUET_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_feature_jobs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql, digits=7)


def _vectors(spark):
    # dimension 1 falls as 0 rises, 2 never changes, 3 ties its two lowest values
    rows = [(Vectors.dense([1.0, 8.0, 0.0, 2.0]),), (Vectors.dense([2.0, 6.0, 0.0, 2.0]),), (Vectors.sparse(4, [0, 1, 3], [3.0, 4.0, 5.0]),)]
    return spark.createDataFrame(rows, ["features"])


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_correlations_worked_out_by_hand(spark, method):
    c = {(r.i, r.j): r.corr for r in correlation_matrix(_vectors(spark), "features", method).collect()}
    assert c[0, 1] == pytest.approx(-1) and c[0, 3] == pytest.approx(3**0.5 / 2) and c[3, 1] == pytest.approx(-(3**0.5) / 2)
    assert c[2, 0] is None and c[2, 3] is None and c[2, 2] == 1.0


def test_statistics_count_implicit_zeros(spark):
    stats = {r.dim: r for r in vector_stats(_vectors(spark)).collect()}
    assert [stats[d].mean for d in range(4)] == [2.0, 6.0, 0.0, 3.0]
    assert stats[2].num_nonzeros == 0 and stats[2].norm_l2 == 0.0


def test_spearman_ignores_increasing_changes(spark, mid_dir):
    from pyspark.sql import functions as F
    rows = spark.read.parquet(f"{mid_dir}/feature_rows.parquet")
    cubed = rows.withColumn("values", F.transform("values", lambda v: v * v * v + 3 * v))
    a = {(r.i, r.j): r.corr for r in features.correlation_matrix(features.labelled_vectors(rows), "features", "spearman").collect()}
    b = {(r.i, r.j): r.corr for r in features.correlation_matrix(features.labelled_vectors(cubed), "features", "spearman").collect()}
    for k, v in a.items():
        assert (v is None and b[k] is None) or abs(v - b[k]) < 1e-9
