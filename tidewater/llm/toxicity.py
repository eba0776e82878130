"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few toxic texts are ever labelled, and "not labelled toxic" does not mean clean. The classifier is
therefore trained on toxic examples against a sample of all documents, whose share of toxic ones is
known only as a class prior. The risk of calling a clean text toxic is estimated as the risk over
the sample less that of the toxic examples, and is kept from falling below zero, where a
flexible model would only be memorising (non-negative positive-unlabelled learning).

A text is described by which words and word beginnings it holds. Only those that are clearly more
or less frequent in toxic examples take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.storage import stored
from tidewater.llm.tasks import map_batches
from tidewater.llm.words import Texts, slices

BUCKET_BITS = 20
BEGINNINGS = (4, 5, 7)  # bytes
# The classifier is fitted on at most so many texts, chosen by a hash of their ids.
MAX_TOXIC, MAX_UNLABELLED = 6_000, 12_000
MAX_FEATURES = 1_024
THRESHOLD = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is set aside for testing: a quarter of all, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every word and word beginning, repeats included."""
    starts, ends, first = texts.spans()
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = [texts.fingerprints(starts, np.minimum(starts + n, ends)) + np.uint64(n << 44) for n in BEGINNINGS] + [texts.fingerprints(starts, ends)]
    return np.tile(owner, len(keys)), (np.concatenate(keys) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _distinct(texts: Texts, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket, once for each text; only buckets flagged in ``chosen``, if given."""
    owner, bucket = _features(texts)
    if chosen is not None:
        hit = chosen[bucket]
        owner, bucket = owner[hit], bucket[hit]
    key = np.unique(owner << BUCKET_BITS | bucket)
    return key >> BUCKET_BITS, key & (1 << BUCKET_BITS) - 1


def _training(documents: DataFrame, labels: DataFrame, max_toxic: int, max_unlabelled: int) -> tuple[DataFrame, DataFrame, float]:
    """``toxic boolean, text`` of all training texts and of those to fit on, and the share of toxic ones among labelled documents."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))  # other columns may have any name
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    by_hash = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    known = stored(usable.filter("toxic = 1").select("doc_id"), "toxic-ids")  # written so that its size is known
    open_to_all = documents.filter(F.col("doc_id").isNotNull() & ~held_out())
    every = open_to_all.join(known.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left").select(
        F.col("_id").isNotNull().alias("toxic"), F.col("text").cast("string").alias("text"))
    toxic = by_hash(known, max_toxic).withColumn("toxic", F.lit(True))
    others = by_hash(open_to_all.select("doc_id"), max_unlabelled).withColumn("toxic", F.lit(False))
    # Both lists are limited, so they may be sent to every task.
    picked = F.broadcast(toxic.union(others).withColumnRenamed("doc_id", "_id"))
    return every, stored(documents.join(picked, F.col("doc_id") == F.col("_id")).select("toxic", F.col("text").cast("string").alias("text")), "toxicity-sample"), float(prior)


def _counts(texts: DataFrame) -> np.ndarray:
    """For toxic texts and for all: how many hold each bucket; the last entry is their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (1 << BUCKET_BITS) + 1), np.int64)
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            for start, stop, some in slices(batch.column(1), lower=True):
                owner, bucket = _distinct(some)
                own = toxic[start:stop]
                for side, held in enumerate((bucket[own[owner]], bucket)):
                    np.add.at(counts[side], held, 1)
                counts[:, -1] += own.sum(), len(own)
        at = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], ["bucket", "toxic", "other"])

    tasks = map_batches(texts, run, "bucket long, toxic long, other long").groupBy("bucket").agg(F.sum("toxic"), F.sum("other"))
    out = np.zeros((2, (1 << BUCKET_BITS) + 1))
    seen = tasks.filter(f"`sum(toxic)` >= 5 or bucket = {1 << BUCKET_BITS}").toPandas().to_numpy()  # as many rows as buckets at most
    if len(seen):
        out[:, seen[:, 0].astype(np.int64)] = seen[:, 1:].T
    return out


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights, the intercept last, of a logistic classifier fitted by full-batch Adam."""
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32) for x in (toxic, unlabelled))
    w = np.zeros(toxic.shape[1], np.float32)
    w[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    m, v = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zp, zu = toxic @ w, unlabelled @ w
        p, u = sigmoid(zp), sigmoid(zu)
        # Gradients of: toxic taken for toxic; all taken for clean; toxic taken for clean.
        as_toxic = toxic.T @ (p - 1) / len(toxic)
        clean = unlabelled.T @ u / len(unlabelled) - prior * (toxic.T @ p) / len(toxic)
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gradient = prior * as_toxic + clean if clean_risk >= 0 else -clean
        gradient = gradient + decay * np.append(w[:-1], 0).astype(np.float32)
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient * gradient
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    # The risk hardly fixes the intercept; the scores of the sample average to the prior.
    rest, low, high = unlabelled[:, :-1] @ w[:-1], -30.0, 30.0
    for _ in range(50):
        w[-1] = (low + high) / 2
        low, high = (low, w[-1]) if sigmoid(rest + w[-1]).mean() > prior else (w[-1], high)
    return w


def train(documents: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_unlabelled: int = MAX_UNLABELLED) -> tuple[np.ndarray, float]:
    """A weight for each bucket, mostly zero, and the intercept.

    All training texts decide which words take part. The weights are fitted on ``max_toxic`` toxic and
    ``max_unlabelled`` other texts at most. Without any toxic example all weights are zero and every text scores 0.
    """
    every, sample, prior = _training(documents, labels, max_toxic, max_unlabelled)
    counts = _counts(every)
    sizes = counts[:, -1]
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if not sizes.all() or not 0 < prior < 1:
        return weights, 30.0 if prior == 1 else -30.0
    rates = counts[:, :-1] / sizes[:, None]
    pooled = counts[:, :-1].sum(axis=0) / sizes.sum()
    z = np.abs(rates[0] - rates[1]) / np.sqrt(pooled * (1 - pooled) * (1 / sizes[0] + 1 / sizes[1]) + 1e-12)
    chosen = np.sort(np.argsort(-z, kind="stable")[:MAX_FEATURES])
    chosen = chosen[z[chosen] > 4]
    flags = np.zeros(1 << BUCKET_BITS, bool)
    flags[chosen] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in slices(batch.column(1), lower=True):
                owner, bucket = _distinct(texts, flags)
                bounds = np.searchsorted(owner, np.arange(stop - start + 1))
                held = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.searchsorted(chosen, bucket).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), held], ["toxic", "held"])

    rows = map_batches(sample, run, "toxic boolean, held array<int>").toPandas()  # the limited sample
    matrix = np.zeros((len(rows), len(chosen)), np.float32)
    for k, held in enumerate(rows["held"]):
        matrix[k, held] = 1
    toxic = rows["toxic"].to_numpy(bool)
    order = np.lexsort((*matrix.T[: 8], toxic)) if len(chosen) else np.arange(len(rows))
    matrix, toxic = matrix[order], toxic[order]
    fitted = fit_non_negative(matrix[toxic], matrix[~toxic], prior)
    weights[chosen] = fitted[:-1]
    return weights, float(fitted[-1])


def with_scores(documents: DataFrame, model: tuple[np.ndarray, float], name: str = "score") -> DataFrame:
    """The documents with a score between 0 and 1 of each whole text; null scores as empty."""
    weights, intercept = model
    columns, at = documents.columns, documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = weights != 0
        for batch in batches:
            scores = [np.zeros(0)]
            for start, stop, texts in slices(batch.column(at).cast(pa.string()), lower=True):
                owner, bucket = _distinct(texts, flags)
                total = np.bincount(owner, weights[bucket], minlength=stop - start) + intercept
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*columns, name])

    return map_batches(documents, run, T.StructType([*documents.schema.fields, T.StructField(name, T.DoubleType())]))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row, by a classifier trained on the others' labels."""
    narrow = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = with_scores(narrow, train(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    name = "_score"
    while name in documents.columns:
        name += "_"
    return with_scores(documents, train(documents, labels), name).filter(F.col(name) < THRESHOLD).drop(name)
