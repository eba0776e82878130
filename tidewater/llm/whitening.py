"""Whitening embeddings by their leading principal components.

The components are found by subspace iteration with Chebyshev filters. The covariance matrix is
never formed: every step of the filter's recurrence is one pass in which tasks multiply their
centred vectors with a narrow block of directions and add up the products. A filter damps all
eigenvalues between two bounds and lifts those above; QR and a Rayleigh-Ritz step then turn the
block into estimates whose residuals certify them. Only blocks of ``width x directions`` numbers
reach the driver.

Entries are rounded to whole 64ths first, so that sums over any number of vectors are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.tasks import map_batches

COMPONENTS, GUARD = 32, 16
# Steps of a filter at most, filters at most, Lanczos steps, and the logarithm of how differently a filter may lift components.
DEGREE, TURNS, PROBES, RANGE = 10, 100, 12, math.log(1e6)
STEPS = 64


def prepared(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, x``: entries as whole numbers of 64ths, rounded down.

    Rows are left out if their vector is null or has an entry that is null or not finite. Vectors
    shorter than the longest are filled up with zeros.
    """
    entries = F.col(f"`{vector}`").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("c")).filter(F.col("c").isNotNull() & usable)
    whole = stored(rows.select("vec_id", F.transform("c", lambda c: F.floor(c * STEPS)).cast("array<long>").alias("x")), "vectors")
    low, high = whole.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if low == high:
        return whole
    return whole.select("vec_id", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(high) - F.size("x"))).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1)


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, tasks: int) -> np.ndarray:
    """The sum of ``part(x)`` over all batches of vectors. With many tasks, a few others add up their sums first."""

    def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        added = None
        for own in arrays:
            added = own if added is None else added + own
        if added is not None:
            yield pa.RecordBatch.from_arrays([pa.array([added.tobytes()], pa.binary())], ["sums"])

    none = part(np.zeros((1, width), np.int64))
    sums = map_batches(vectors.select("x"), lambda batches: total(part(_matrix(b.column(0))) for b in batches if b.num_rows), "sums binary")
    if tasks > 64:
        again = lambda batches: total(np.frombuffer(s.as_py(), none.dtype) for b in batches for s in b.column(0))
        sums = map_batches(sums.repartition(math.isqrt(tasks)), again, "sums binary")
    return np.sum([np.frombuffer(r.sums, none.dtype) for r in sums.collect()], axis=0).reshape(none.shape)


def _lowest(product: Callable[[np.ndarray], np.ndarray], width: int, draw: np.random.Generator) -> float:
    """A few Lanczos steps: about where the spectrum starts, with the estimate's error taken off."""
    q = np.linalg.qr(draw.standard_normal((width, 1)))[0]
    basis, images = [q], []
    for _ in range(min(PROBES, width)):
        images.append(product(basis[-1]))
        rest = images[-1]
        for _ in range(2):
            for b in basis:
                rest = rest - b * (b.T @ rest).item()
        size = float(np.linalg.norm(rest))
        if size <= 1e-10 * float(np.linalg.norm(images[-1])) or len(images) == min(PROBES, width):
            break
        basis.append(rest / size)
    q, image = np.hstack(basis[: len(images)]), np.hstack(images)
    values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
    return max(0.0, float(values[0] - np.linalg.norm(image @ turn[:, 0] - values[0] * (q @ turn[:, 0]))))


def leading_components(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, guard: int = GUARD) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without negative ones.

    ``product`` multiplies the matrix with a block of columns. ``guard`` more directions than wanted are
    carried along; the filter damps what lies below the smallest of them. It ends when residuals
    are down to rounding errors.
    """
    draw = np.random.Generator(np.random.PCG64(5))
    size = min(width, wanted + guard)
    block = np.linalg.qr(draw.standard_normal((width, size)))[0]
    floor, before = _lowest(product, width, draw) if size < width else 0.0, math.inf
    for _ in range(TURNS):
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = float(np.linalg.norm(image - block * values, axis=0)[:wanted].max())
        scale = max(float(values[0]), np.finfo(float).tiny)
        if residual <= 4e-15 * scale or (residual <= 1e-11 * scale and residual > before / 2):
            return values[:wanted], block[:, :wanted]
        before = residual
        if values[-1] <= floor:  # the estimate was too high
            floor = 0.0
        middle, half = (values[-1] + floor) / 2, max((values[-1] - floor) / 2, 1e-15 * scale)
        # Steep spectra need few steps; more would let the first component drown the last.
        lift = [math.acosh(max(1.0, (values[k] - middle) / half)) for k in (0, wanted - 1)]
        degree = int(np.clip(RANGE / max(lift[0] - lift[1], 1e-9), 1, DEGREE))
        # Chebyshev polynomials by their recurrence, scaled to stay near 1 at the largest eigenvalue.
        ratio = first = half / (values[0] - middle) if values[0] > middle else 1.0
        older, newer = block, (image - middle * block) * (ratio / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - ratio)
            older, newer = newer, (product(newer) - middle * newer) * (2 * following / half) - older * (ratio * following)
            ratio = following
        block = np.linalg.qr(newer)[0]
    raise ArithmeticError(f"components not found to full precision in {TURNS} turns; residual {residual:g}")


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for each usable vector.

    ``n`` counts the vectors used; ``deviation`` is the sum over all entries of
    ``(n * entry - sum of entries) ** 2``, exact; ``whitened`` holds the vector's coordinates on the components,
    scaled to unit variance; ``explained`` is each component's share of the whole variance;
    ``identity_error`` says how far the coordinates' covariance, measured on all vectors, is from the identity at most.
    Components without variance are left out; if none has any, there are no rows. Repeated rows count
    as often as they occur.
    """
    vectors = prepared(embeddings, vector)
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    width, tasks = vectors.select(F.size("x").alias("width"), F.spark_partition_id().alias("task")).agg(F.max("width"), F.count_distinct("task")).first()
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    over_all = partial(_added, vectors, width=width, tasks=tasks)
    *sums, n = over_all(lambda x: np.append(x.sum(axis=0), len(x))).tolist()
    sums = np.array(sums)
    mean = sums / n
    variance = float(over_all(lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) / n
    if not variance:
        return vectors.sparkSession.createDataFrame([], schema)

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return over_all(part) / n

    values, found = leading_components(product, width, min(components, width))
    real = values > 1e-12 * values[0]
    values, scaled, size = values[real], found[:, real] / np.sqrt(values[real]), int(real.sum())
    explained = values / variance

    def moments(x: np.ndarray) -> np.ndarray:
        own = np.hstack([(x - mean) @ scaled, np.ones((len(x), 1))])
        return own.T @ own

    second = over_all(moments) / n
    centre = second[size, :size]
    error = float(np.abs(second[:size, :size] - np.outer(centre, centre) - np.eye(size)).max())
    bound = math.isqrt((2**63 - 1) // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            far = n * int(np.abs(x).max()) + int(np.abs(sums).max()) > bound
            away = (x.astype(object) if far else x) * n - sums
            fixed = lambda rows: pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, size), pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.full(len(x), n)), pa.array([int(d) for d in (away * away).sum(axis=1)], pa.decimal128(38, 0)),
                fixed((x - mean) @ scaled), fixed(np.tile(explained, (len(x), 1))), pa.array(np.full(len(x), error))], names)

    names = ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]
    return map_batches(vectors, run, schema)
