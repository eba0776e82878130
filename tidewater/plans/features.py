"""Jobs over labelled sparse feature vectors (``feature_rows``).

``feature_rows`` holds ``row_id, label, num_features, indices, values``: zero-based ascending
indices of the non-zero values of a vector of width ``num_features``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.aggregates import count_by_key
from tidewater.operators.models import predict_across_folds, principal_components
from tidewater.operators.vectors import correlation_matrix, label_summary, sparse_to_dense_array, to_vector, vector_nonzeros, vector_stats
from tidewater.sources.files import libsvm_scan, parquet_roundtrip, read_table
from tidewater.sources.storage import run_folder

WIDTH = 24


def _rows(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "feature_rows")


def labelled_vectors(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """``row_id, label, features`` with ``features`` an MLlib vector of the given width."""
    return rows.select("row_id", "label", to_vector("indices", "values", width).alias("features"))


def feature_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label value."""
    return count_by_key(_rows(spark, tables_dir).select("label"), "label", out="row_count")


def feature_pearson_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 24 dimensions."""
    return correlation_matrix(labelled_vectors(_rows(spark, tables_dir)), "features", "pearson")


def feature_spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman rank correlation of every ordered pair of the 24 dimensions."""
    return correlation_matrix(labelled_vectors(_rows(spark, tables_dir)), "features", "spearman")


def feature_label_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's label as predicted from its vector by a model fitted on the other four of five folds."""
    rows = _rows(spark, tables_dir).select("row_id", "label", sparse_to_dense_array("indices", "values", WIDTH).alias("values"))
    return predict_across_folds(rows, "values", "label").select("row_id", "label", "fold", "prediction")


def embedding_components(spark: SparkSession, tables_dir: str, keep: float = 0.9, out_dir: str | None = None) -> DataFrame:
    """Principal components of the embeddings; coordinates on those kept are written to ``out_dir/coordinates``."""
    out_dir = out_dir or run_folder(spark, "embedding-components")
    return principal_components(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", f"{out_dir}/coordinates", keep)


def vectors_from_parquet(vectors: DataFrame, path: str) -> DataFrame:
    """Write labelled vectors to a new Parquet folder and read them back as sparse arrays."""
    back = parquet_roundtrip(vectors, path)
    idx, vals = vector_nonzeros("features")
    return back.select("row_id", "label", idx.alias("indices"), vals.alias("values"))


def feature_parquet_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled vectors written to Parquet and read back with the vector column intact."""
    out_dir = out_dir or run_folder(spark, "feature-parquet")
    return vectors_from_parquet(labelled_vectors(_rows(spark, tables_dir)), f"{out_dir}/vectors")


def libsvm_label_summary(spark: SparkSession, path: str, width: int = WIDTH) -> DataFrame:
    """Summary of the labels of a LIBSVM file read back as ``label, features`` (cached)."""
    return label_summary(libsvm_scan(spark, path, width))


def libsvm_vector_stats(spark: SparkSession, path: str, out_dir: str, width: int = WIDTH) -> DataFrame:
    """Per-dimension statistics of vectors read from LIBSVM text.

    The vectors are read once and cached; the label summary is written to ``out_dir/labels``;
    the vectors pass through Parquet unchanged before the statistics are taken.
    """
    vectors = libsvm_scan(spark, path, width)
    label_summary(vectors).write.mode("errorifexists").json(f"{out_dir}/labels")
    back = parquet_roundtrip(vectors.select("label", "features"), f"{out_dir}/vectors")
    return vector_stats(back, "features")


def vector_stats_of_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dimension statistics straight from ``feature_rows``."""
    return vector_stats(labelled_vectors(_rows(spark, tables_dir)), "features")


# Reference SQL (DuckDB) for the per-dimension statistics and correlations.
_DENSE_CTE = f"""
dense AS (
  SELECT r.row_id, d.dim,
         COALESCE(list_extract(r."values", list_position(r.indices, d.dim)), 0.0) AS x
  FROM feature_rows r CROSS JOIN (SELECT range AS dim FROM range({WIDTH})) d)
"""

FEATURE_LABEL_COUNTS_SQL = "SELECT label, COUNT(*) AS row_count FROM feature_rows GROUP BY label"

FEATURE_VECTOR_STATS_SQL = f"""
WITH {_DENSE_CTE}
SELECT CAST(dim AS INTEGER) AS dim, COUNT(*) AS row_count, AVG(x) AS mean,
       CASE WHEN COUNT(*) >= 2 THEN VAR_SAMP(x) END AS variance,
       COUNT(*) FILTER (WHERE x <> 0) AS num_nonzeros, MIN(x) AS min_value, MAX(x) AS max_value,
       SUM(abs(x)) AS norm_l1, sqrt(SUM(x * x)) AS norm_l2
FROM dense GROUP BY dim
"""

FEATURE_PEARSON_MATRIX_SQL = f"""
WITH {_DENSE_CTE},
pairs AS (
  SELECT a.dim AS i, b.dim AS j, CASE WHEN stddev_pop(a.x) = 0 OR stddev_pop(b.x) = 0 THEN NULL
                                      ELSE corr(a.x, b.x) END AS c
  FROM dense a JOIN dense b ON a.row_id = b.row_id GROUP BY a.dim, b.dim)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, CASE WHEN i = j THEN 1.0 ELSE c END AS corr FROM pairs
"""

FEATURE_SPEARMAN_MATRIX_SQL = f"""
WITH {_DENSE_CTE},
ranked AS (
  SELECT row_id, dim, rank() OVER (PARTITION BY dim ORDER BY x)
         + (COUNT(*) OVER (PARTITION BY dim, x) - 1) / 2.0 AS x
  FROM dense),
pairs AS (
  SELECT a.dim AS i, b.dim AS j, CASE WHEN stddev_pop(a.x) = 0 OR stddev_pop(b.x) = 0 THEN NULL
                                      ELSE corr(a.x, b.x) END AS c
  FROM ranked a JOIN ranked b ON a.row_id = b.row_id GROUP BY a.dim, b.dim)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, CASE WHEN i = j THEN 1.0 ELSE c END AS corr FROM pairs
"""

FEATURE_PARQUET_ROUNDTRIP_SQL = 'SELECT row_id, label, indices, "values" FROM feature_rows'

FEATURE_LIBSVM_LABEL_SUMMARY_SQL = """
SELECT COUNT(label) AS label_count, AVG(label) AS label_mean, STDDEV_SAMP(label) AS label_stddev,
       MIN(label) AS label_min, MAX(label) AS label_max
FROM feature_rows
"""
