"""Models over vector columns: cross-validated labels and principal components.

Models are fitted by MLlib. What reaches the driver is sized by the width of the vectors, never by their number.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.storage import stored

COMPONENTS = "component int, variance double, share double, cumulative_share double, kept boolean"


def predict_across_folds(rows: DataFrame, values: str, label: str, folds: int = 5) -> DataFrame:
    """The rows with ``fold`` and ``prediction``, each predicted by a model that has not seen its fold.

    ``values`` is an array of finite numbers, ``label`` a whole number from 0 on. A row's fold follows from its
    values, so rows with equal values share fold and prediction. ``prediction`` is NULL if there are no rows in other folds.
    """
    same = F.transform(values, lambda x: x + F.lit(0.0))  # -0.0 counts as 0.0
    dealt = stored(rows.withColumn("fold", F.pmod(F.xxhash64(same), F.lit(folds)).cast("int")), "folds")
    ready = dealt.withColumn("_features", array_to_vector(values))
    out = None
    for fold in range(folds):
        others, own = ready.filter(F.col("fold") != fold), ready.filter(F.col("fold") == fold)
        if others.head(1):
            model = LogisticRegression(featuresCol="_features", labelCol=label, predictionCol="prediction", rawPredictionCol="_raw", probabilityCol="_share").fit(
                others.select("_features", F.col(label).cast("double").alias(label)))
            own = model.transform(own)
        else:
            own = own.withColumn("prediction", F.lit(None).cast("double"))
        own = own.select(*dealt.columns, "prediction")
        out = own if out is None else out.union(own)
    return out


def principal_components(rows: DataFrame, key: str, values: str, folder: str, keep: float = 0.9) -> DataFrame:
    """``component, variance, share, cumulative_share, kept`` of the vectors in ``values``, by falling variance.

    The fewest first components whose shares of the variance reach ``keep`` are kept, and each vector's coordinates
    on them, from the mean, are written to ``folder`` as ``key, coordinates``. Vectors that are NULL or hold a NULL or
    non-finite value are left out, as are those not of the most frequent length (of the greater one on a tie).
    Fewer than two vectors have no components.
    """
    spark, v = rows.sparkSession, F.col(values).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = rows.select(F.col(key), v.alias("_v")).filter(F.col("_v").isNotNull() & F.forall("_v", finite))
    width = sound.groupBy(F.size("_v").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("d")).first()  # one row per length
    if width is None or width.n < 2 or width.d == 0:
        return spark.createDataFrame([], COMPONENTS)
    vectors = sound.filter(F.size("_v") == width.d)
    mean = vectors.select(Summarizer.mean(array_to_vector("_v")).alias("m")).first().m
    centred = stored(vectors.select(key, F.zip_with("_v", F.lit(mean.toArray().tolist()), lambda x, m: x - m).alias("_v")), "centred").withColumn("_x", array_to_vector("_v"))
    total = float(centred.select(Summarizer.variance(F.col("_x")).alias("s")).first().s.toArray().sum())
    size = float(mean.norm(2)) ** 2
    if total <= 1e-28 * size * width.d or total == 0:  # equal vectors, but for rounding of the mean
        return spark.createDataFrame([(k + 1, 0.0, None, None, False) for k in range(width.d)], COMPONENTS)
    model = PCA(k=width.d, inputCol="_x", outputCol="_y").fit(centred)
    shares = [float(s) if s >= 1e-12 else 0.0 for s in model.explainedVariance.toArray()]
    sums = list(accumulate(shares))
    kept = [before < keep for before in [0.0, *sums[:-1]]]
    model.transform(centred).select(key, F.slice(vector_to_array("_y"), 1, sum(kept)).alias("coordinates")).write.parquet(folder)
    return spark.createDataFrame([(k + 1, share * total, share, upto, own) for k, (share, upto, own) in enumerate(zip(shares, sums, kept))], COMPONENTS)
