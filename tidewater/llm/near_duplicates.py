"""Near duplicates by MinHash, with candidates checked by odd sketches and then in full.

A document's set holds its distinct shingles of five words. MinHash samples of the set are cut
into bands; documents that agree in a whole band are candidates. All samples of a set are also
folded into a parity bitmap, its odd sketch: the number of bits in which two sketches differ
tells closely how many samples differ, which rules out most chance candidates for a few machine
instructions. What remains is confirmed on the full sets.

Documents with equal sets are taken as one from the start. Within a band's group, documents are
first compared with one of them only; further pairs are formed only between documents that are
then still in different components, so that a large group of copies costs as many comparisons as
it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storage import checkpoint, stored
from tidewater.llm.tasks import map_batches
from tidewater.llm.words import Texts, mix, slices, windows

WIDTH = 5
# Bands have 5 samples each. There are so many that of pairs just similar enough, 1 in 2 million shares no band.
ROWS, MISSED = 5, 1 / 2_000_000
# Odd sketches fold more samples than the bands use, so that they estimate within 0.016.
SAMPLES, SKETCH_WORDS = 512, 16
GROUP = 256
# Bits of the map that tells which texts to keep: 4 MB at most, however many documents there are.
MAP_BITS = 1 << 25

_draw = np.random.Generator(np.random.PCG64(11))
_FACTORS = _draw.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, SAMPLES, dtype=np.uint32)


def band_count(percent: int) -> int:
    """How many bands a similarity needs: 25 for 85 %, 37 for 80 %. Below 67 % the samples do not suffice and more pairs are missed."""
    shared = (percent / 100) ** ROWS
    return min(SAMPLES // ROWS, math.ceil(math.log(MISSED) / math.log(1 - shared))) if shared < 1 else 1


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's distinct shingles, ascending, in one array, and their bounds.

    A text of one to four words has one shingle, the whole sequence of its words.
    """
    starts, ends, first = texts.spans()
    words, counts = texts.fingerprints(starts, ends), np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    every = windows(words, WIDTH)
    inside = np.flatnonzero(owner[: len(every)] == owner[WIDTH - 1 :]) if len(every) else np.zeros(0, np.int64)
    keys, owners = [every[inside]], [owner[inside]]
    for n in range(1, WIDTH):
        short = np.flatnonzero(counts == n)
        if len(short):
            keys.append(windows(words, n)[first[short]] + np.uint64(n))
            owners.append(short)
    key, own = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((key, own)) if len(keys) > 1 else None
    if order is None:
        bounds = np.searchsorted(own, np.arange(len(counts) + 1))
        for a, z in zip(bounds, bounds[1:]):
            key[a:z].sort()
    else:
        key, own = key[order], own[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
    return key[new], np.searchsorted(own[new], np.arange(len(counts) + 1))


def _signatures(texts: Texts, n_bands: int) -> list[np.ndarray]:
    """For each text: set size, two halves of the set's key, band keys and odd sketch."""
    sets, bounds = shingle_sets(texts)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    n, at = len(sizes), bounds[:-1][full]
    keys = np.zeros((n, 2), np.uint64)
    bands = np.zeros((n, n_bands), np.uint64)
    sketch = np.zeros((n, SKETCH_WORDS), np.uint64)
    if len(full):
        keys[full, 0] = np.add.reduceat(mix(sets), at)
        keys[full, 1] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), at)
        small = (sets >> np.uint64(32)).astype(np.uint32)
        for k in range(SAMPLES):
            lowest = np.minimum.reduceat(small * _FACTORS[k] + _SHIFTS[k], at).astype(np.uint64)
            sample = mix(lowest + np.uint64(k << 32))
            if k < n_bands * ROWS:
                bands[full, k // ROWS] = bands[full, k // ROWS] * np.uint64(0xD6E8FEB86659FD93) + sample
            bit = sample % np.uint64(64 * SKETCH_WORDS)
            sketch[full, (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))
        bands[full] = mix(bands[full] + np.arange(n_bands, dtype=np.uint64))
    return [sizes, keys[:, 0], keys[:, 1], bands, sketch]


def signatures(documents: DataFrame, percent: int) -> DataFrame:
    """``doc_id, n, k1, k2, bands, sketch`` of each document, with bands for finding pairs of that similarity."""
    n_bands = band_count(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1]), pa.int32()), pa.array(x.view(np.int64).ravel()))
        for batch in batches:
            for start, stop, texts in slices(batch.column(1), lower=True):
                n, k1, k2, bands, sketch = _signatures(texts, n_bands)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(n.astype(np.int64)), pa.array(k1.view(np.int64)), pa.array(k2.view(np.int64)), fixed(bands), fixed(sketch)],
                    ["doc_id", "n", "k1", "k2", "bands", "sketch"])

    narrow = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(narrow, run, "doc_id long, n long, k1 long, k2 long, bands array<long>, sketch array<long>")


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sizes and odd sketches allow the similarity, with five standard deviations to spare."""
    samples, bits, similarity = SAMPLES, 64 * SKETCH_WORDS, percent / 100
    lowest = similarity - 5 * math.sqrt(similarity * (1 - similarity) / samples)
    most = bits / 2 * (1 - math.exp(-4 * samples * (1 - lowest) / bits))
    differing = sum((F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_WORDS)), F.lit(0))
    fits = 100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")
    return fits & (differing <= math.ceil(most))


def _texts_of(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id, text`` of all the nodes, and of a few other documents by chance.

    Every task looks ids up in one small map of bits, so the other texts are left where they are
    instead of being shuffled.
    """
    place = "pmod(xxhash64({}), {})".format
    own, other = place("node", MAP_BITS), place("doc_id", MAP_BITS)
    marks = nodes.groupBy(F.expr(f"{own} div 64").alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, int({own} % 64)))").alias("bits"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(F.broadcast(marks), F.expr(f"{other} div 64 = word AND bit_get(bits, int({other} % 64)) = 1"), "left_semi")


def _own_shingles(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, own``: how many shingles of each node ``node, n`` no other of the nodes has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for start, stop, some in slices(batch.column(2), lower=True):
                sets, bounds = shingle_sets(some)
                counts = np.diff(bounds)
                fits = np.repeat(counts == sizes[start:stop], counts)  # of rows that share an id, the one that was compared
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[start:stop], counts)[fits]), pa.array(sets[fits].view(np.int64))], ["node", "shingle"])

    rows = nodes.join(texts, F.col("node") == F.col("doc_id")).select("node", "n", "text")
    alone = map_batches(rows, run, "node long, shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("times"), F.min("node").alias("node")).filter("times = 1")
    return alone.groupBy("node").agg(F.count(F.lit(1)).alias("own"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets are similar enough.

    Each group of pairs with the same ``a`` is cut into parts of about ``GROUP``; the text of ``a``
    comes first in its part and is then held against one text after another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, centres = None, []
        for batch in batches:
            found = []
            ids = [c.to_pylist() for c in batch.columns[:3]]
            for start, stop, some in slices(batch.column(3), lower=True):
                sets, bounds = shingle_sets(some)
                for k in range(start, stop):
                    a, cut, b = (c[k] for c in ids)
                    own = sets[bounds[k - start] : bounds[k - start + 1]]
                    if (a, cut) != part:
                        part, centres = (a, cut), []
                    if b is None:
                        centres.append(own.copy())
                        continue
                    for centre in centres:
                        common = len(np.intersect1d(centre, own, assume_unique=True))
                        if 100 * common >= percent * (len(centre) + len(own) - common):
                            found.append((a, b))
                            break
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    counts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts"))
    cut = pairs.join(counts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("cut"))
    members = cut.join(texts, F.col("b") == F.col("doc_id")).select("a", "cut", "b", "text")
    centres = cut.select("a", "cut").distinct().join(texts, F.col("a") == F.col("doc_id")).select("a", "cut", F.lit(None).cast("long").alias("b"), "text")
    together = members.union(centres).repartition("a", "cut").sortWithinPartitions("a", "cut", F.col("b").asc_nulls_first())
    return map_batches(together, run, "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row.

    Two documents are linked if their sets overlap in at least ``percent`` % of their union.
    ``component_id`` is the smallest id that links lead to; that document is kept. Documents
    without words are linked with nothing. Rows with the same id count as one document; a row
    without an id is compared with nothing and kept, without a component.
    """
    own = stored(signatures(documents, percent), "signatures")
    filled = own.filter("n > 0 and doc_id is not null")
    sets = checkpoint(filled.groupBy("k1", "k2").agg(F.min("doc_id").alias("node")))
    nodes = checkpoint(filled.join(sets, ["k1", "k2"]).filter("doc_id = node").select("node", "n", "bands", "sketch"))
    sketches = nodes.select("node", "n", "sketch")
    bands = nodes.select("node", F.explode("bands").alias("band"))

    # In each band's group, the member whose groups are largest overall stands in the middle: most
    # copies are closer to what they were made from than to each other.
    groups = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(bands.join(groups, "band"), "bands")
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = (shared.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", (-F.col("node")).alias("minus"))).alias("top"))
               .select("band", F.col("top.weight").alias("weight"), (-F.col("top.minus")).alias("first")))
    votes = shared.select("band", "node").join(centres, "band").filter("node <> first").groupBy("node", "first").agg(F.count(F.lit(1)).alias("votes"), F.max("weight").alias("weight"))
    nearest = votes.groupBy("node").agg(F.max(F.struct("weight", "votes", (-F.col("first")).alias("minus"))).alias("best")).select(
        (-F.col("best.minus")).alias("a"), F.col("node").alias("b"))
    texts = stored(_texts_of(shared, documents), "texts")

    def likely(pairs: DataFrame) -> DataFrame:
        a, b = (sketches.select(F.struct("n", "sketch").alias(x), F.col("node").alias(f"_{x}")) for x in ("x", "y"))
        return pairs.join(a, F.col("a") == F.col("_x")).join(b, F.col("b") == F.col("_y")).filter(_alike("x", "y", percent)).select("a", "b")

    links = checkpoint(_confirmed(likely(nearest), texts, percent))
    stars = connected_components(links)

    # What is left: pairs that share a band but not yet a component.
    placed = shared.select("band", "node").join(stars, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    open_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("band")
    details = nodes.join(_own_shingles(placed.join(open_bands, "band").select("node").distinct().join(sketches.select("node", "n"), "node"), texts), "node", "left")
    rest = checkpoint(placed.join(open_bands, "band").join(details, "node").select(
        "band", F.struct("node", "component", "n", "sketch", "bands", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common")).alias("x")))
    others = rest.withColumnRenamed("x", "y")
    # Two sets cannot share what one of them has alone.
    possible = (100 + percent) * F.least("x.common", "y.common") >= percent * (F.col("x.n") + F.col("y.n"))
    first_shared = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("band")  # forms each pair once
    pairs = (rest.join(others, "band")
             .filter((F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component")) & possible & _alike("x", "y", percent) & first_shared)
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    tested = nearest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = checkpoint(_confirmed(checkpoint(pairs.join(tested, ["a", "b"], "left_anti")), texts, percent))
    components = connected_components(stars.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)) if more.head(1) else stars

    found = sets.join(components, "node", "left").select("k1", "k2", F.coalesce("component", "node").alias("component"))
    placed_rows = filled.join(found, ["k1", "k2"]).select("doc_id", "n", "component")
    alone = own.filter("n = 0 or doc_id is null").select("doc_id", "n", F.col("doc_id").alias("component"))
    return placed_rows.union(alone).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id.

    All columns are kept. Rows are left out by their id, so rows that share an id stay or go together.
    """
    dropped = near_duplicates(documents, percent).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["_dropped"], "left_anti")
