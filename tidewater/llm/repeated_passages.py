"""Removing passages of 100 bytes or more that occur earlier in the corpus.

Two equal strings of 100 bytes are equal suffix prefixes, so they would stand side by side in a
suffix array. Sorting every suffix of a corpus moves many times its size, so suffixes are
sampled: each window of 100 bytes points to the smallest fingerprint of 50 bytes within it. Equal
windows point to equal places, so it is enough to sort the sampled places:

1. Sort them by fingerprint, then by all the bytes that their windows cover. Where these are the
   same as at an earlier place, every window there is a repeat; places that occur once have none.
2. For the few places that share the sample but not all bytes around it, sort the windows
   themselves and mark those that come earlier.

What is found is kept in files of the shared folder, sorted by document, which the tasks that read
the texts map into memory. The texts themselves are shuffled only if ids are missing or repeated:
then they are sorted once, to give each row a number of its own.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.language_model import BLOBS, _by_part, _pack, _part, _unpack
from tidewater.llm.storage import checkpoint, map_file, new_file, stored
from tidewater.llm.tasks import map_batches
from tidewater.llm.words import Texts, mix, slices
from tidewater.sources.storage import run_folder

LENGTH = 100
SAMPLE = 50
# Memory bounds: how many places or windows a task gathers before it sends them on, and of about how many bytes of
# text the places are compared in one task, or the spans lie in one file.
HELD, COMPARED_BYTES, FILE_BYTES = 500_000, 8 << 20, 512 << 20
OPEN_FILES = 512
BLOB_SCHEMA = pa.schema([("part", pa.int32()), ("size", pa.int64()), ("blob", pa.binary())])
SPANS = ("<u8", "<u4", "<u4")


def sampled_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that point to the same place.

    Returns the index of the text, the first and the last window's start, the place's fingerprint
    and that of all bytes from the first window's start to the last one's end.
    """
    size = len(texts.data)
    none = np.zeros(0, np.int64)
    if size < LENGTH:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    places = np.arange(size - SAMPLE + 1)
    marks = texts.fingerprints(places, places + SAMPLE)
    bits = np.uint64(size.bit_length())
    lowest = (marks >> bits << bits) | places.astype(np.uint64)  # of equal ones, the first
    width, reach = 1, LENGTH - SAMPLE + 1
    while width * 2 <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: size - LENGTH + 1], lowest[reach - width :][: size - LENGTH + 1])
    point = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    counts = np.maximum(np.diff(texts.offsets) - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(owner)) + np.repeat(texts.offsets[:-1] - np.cumsum(counts) + counts, counts)
    if not len(starts):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    own = point[starts]
    first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(first[1:], len(own)) - 1
    low, high, own = starts[first], starts[last], own[first]
    around = mix(texts.fingerprints(low, high + LENGTH) + (own - low).astype(np.uint64))
    return owner[first], low, high, mix(marks[own]), around  # the smallest fingerprints, spread again over all numbers


def _cut(part: np.ndarray, *columns: np.ndarray, rising: bool = False) -> Iterator[pa.RecordBatch]:
    """One row for each part of columns that are sorted by part; the first column may be sorted within it."""
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else []
    for a, z in zip(cuts, cuts[1:]):
        head = np.diff(columns[0][a:z], prepend=np.uint64(0)) if rising else columns[0][a:z]
        yield pa.RecordBatch.from_pylist([{"part": int(part[a]), "size": int(z - a), "blob": _pack(head, *(c[a:z] for c in columns[1:]))}], BLOB_SCHEMA)


def _spans(parts: int, docs: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spans as rows for the part of their document, joined where they touch."""
    order = np.lexsort((low, docs))
    docs, low, high = docs[order], low[order].astype(np.int64), high[order].astype(np.int64)
    docs, low, high = _joined(docs, low, high)
    part = (docs % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    yield from _cut(part[order], docs[order], low[order].astype(np.uint32), high[order].astype(np.uint32), rising=True)


def _joined(docs: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans that overlap or touch; they are sorted by document and start."""
    if not len(docs):
        return docs, low, high
    new = np.concatenate([[True], docs[1:] != docs[:-1]])
    text = np.cumsum(new) - 1
    step = int(high.max()) + 1
    reach = np.maximum.accumulate(high + text * step) - text * step  # furthest end so far in the document
    first = np.flatnonzero(new | np.concatenate([[True], low[1:] > reach[:-1]]))
    return docs[first], low[first], reach[np.append(first[1:], len(docs)) - 1]


def _settled(parts: int, docs: np.ndarray, low: np.ndarray, end: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, list[pa.RecordBatch]]:
    """Which rows are to be sent on, by ascending first key, and the spans of the others.

    Of rows with equal keys, only the earliest can matter to other tasks; all later ones are repeats. So
    a passage that very many documents share is no load for the task that compares it. The spans
    travel with the rows, under the part numbers -1, -2 and so on.
    """
    order = np.argsort(keys[0])
    same = keys[0][order][1:] == keys[0][order][:-1]
    shared = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
    shared = shared[np.lexsort((low[shared], _order(docs[shared]), *[k[shared] for k in reversed(keys)]))]
    later = shared[1:][np.all([k[shared][1:] == k[shared][:-1] for k in keys], axis=0)]
    first = np.ones(len(order), bool)
    first[later] = False
    spans = [pa.RecordBatch.from_arrays([pa.array([-1 - batch.column(0)[0].as_py()], pa.int32()), *batch.columns[1:]], schema=BLOB_SCHEMA)
             for batch in _spans(parts, docs[later], low[later], end[later])]
    return order[first[order]], spans


class SpanFiles:
    """Spans by document, from sorted files that are opened when they are first needed."""

    def __init__(self, files: tuple, parts: int):
        self.parts, self.files = parts, {part: (path, size) for part, path, size in files}
        self.open = functools.lru_cache(OPEN_FILES)(self._open)

    def _open(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        path, size = self.files[part]
        data = map_file(path)
        return data[: 8 * size].view(np.uint64), data[8 * size :].view(np.uint32).reshape(2, size)

    def of(self, doc: int) -> np.ndarray:
        """Starts and ends of the document's spans."""
        own = doc % (1 << 64)
        if own % self.parts not in self.files:
            return np.zeros((2, 0), np.int64)
        docs, spans = self.open(own % self.parts)
        key = np.uint64(own)
        return spans[:, np.searchsorted(docs, key, "left") : np.searchsorted(docs, key, "right")].astype(np.int64)


def _filed(blobs: DataFrame, folder: str) -> tuple:
    """Write spans to one file for each part; the list of files has a row for each part."""

    def merge(part: int, held: list) -> Iterator[pa.RecordBatch]:
        pieces = [_unpack(blob, size, *SPANS) for size, blob in held]
        docs = np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in pieces])
        low, high = (np.concatenate([p[k] for p in pieces]).astype(np.int64) for k in (1, 2))
        order = np.lexsort((low, docs))
        docs, low, high = _joined(docs[order], low[order], high[order])
        with new_file(folder) as (path, out):
            for x in (docs, low.astype(np.uint32), high.astype(np.uint32)):
                out.write(x.tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "size": len(docs)}], pa.schema([("part", pa.int32()), ("path", pa.string()), ("size", pa.int64())]))

    return tuple(sorted(tuple(r) for r in _by_part(blobs, merge, "part int, path string, size long").collect()))


def _order(docs: np.ndarray) -> np.ndarray:
    """Document ids as signed numbers, for comparisons."""
    return docs.view(np.int64)


def _numbered(documents: DataFrame) -> DataFrame:
    """``doc_id, text, row``, where ``row`` tells all rows apart and is in their order.

    It is the id where ids do that. Otherwise rows with the same id are ordered by a hash of their
    texts, and those without an id come last.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not rows.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 or doc_id is null").head(1):
        return rows.withColumn("row", F.col("doc_id"))
    # The last column deals out equal rows, so that many copies are not sorted in one task.
    ordered = rows.withColumns({"_hash": F.xxhash64("text"), "_copy": F.monotonically_increasing_id()}).orderBy(F.col("doc_id").asc_nulls_last(), "_hash", "_copy")
    return stored(ordered.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered")


def find_repeats(texts: DataFrame) -> tuple[tuple, int]:
    """Files with the spans of each text that repeat an earlier string, and their number of parts.

    ``texts`` has a number for each row, which tells it apart and gives the order, and its text.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder, least = run_folder(spark, "repeats"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges, parts = max(least, size // COMPARED_BYTES), max(least, size // FILE_BYTES)  # of fingerprints, and of documents

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            docs, low, high, marks, around = (np.concatenate([h[k] for h in held]) for k in range(5))
            order, spans = _settled(parts, docs, low, high + LENGTH, marks, around)
            yield from spans
            yield from _cut(_part(marks[order], ranges), marks[order], around[order], docs[order], low[order].astype(np.uint32), (high - low)[order].astype(np.uint8), rising=True)

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for start, _, texts in slices(batch.column(1)):
                owner, low, high, marks, around = sampled_runs(texts)
                held.append((ids[start + owner], low - texts.offsets[owner], high - texts.offsets[owner], marks, around))
                size += len(owner)
                if size > HELD:
                    yield from rows()
                    held, size = [], 0
        if held:
            yield from rows()

    def compare_runs(part: int, held: list) -> Iterator[pa.RecordBatch]:
        if part < 0:
            yield from (pa.RecordBatch.from_pylist([{"part": -1 - part, "size": size, "blob": blob, "kind": 0}], BLOB_SCHEMA.append(pa.field("kind", pa.int32()))) for size, blob in held)
            return
        pieces = [_unpack(blob, size, "<u8", "<u8", "<u8", "<u4", "u1") for size, blob in held]
        marks = np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in pieces])
        order = np.argsort(marks)
        same = marks[order][1:] == marks[order][:-1]
        keep = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        marks = marks[keep]
        around, docs, low, more = (np.concatenate([p[k] for p in pieces])[keep] for k in (1, 2, 3, 4))
        order = np.lexsort((low, _order(docs), around, marks))
        marks, around, docs, low, more = (x[order] for x in (marks, around, docs, low, more))
        high = low.astype(np.int64) + more
        new_mark = np.concatenate([[True], marks[1:] != marks[:-1]])[: len(marks)]
        new = new_mark | np.concatenate([[True], around[1:] != around[:-1]])[: len(marks)]
        group = np.cumsum(new_mark) - 1
        several = np.bincount(group, new)[group] > 1 if len(group) else np.zeros(0, bool)
        for kind, chosen, ends in ((0, ~new, high + LENGTH), (1, new & several, high + 1)):
            for batch in _spans(parts, docs[chosen], low[chosen], ends[chosen]):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([kind], pa.int32())], [*batch.schema.names, "kind"])

    runs = checkpoint(_by_part(map_batches(texts, sample, BLOBS), compare_runs, BLOBS + ", kind int", ranges))
    unsettled = _filed(runs.filter("kind = 1").drop("kind"), folder)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, held, size = SpanFiles(unsettled, parts), [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            keys, docs, low = (np.concatenate([h[k] for h in held]) for k in range(3))
            order, spans = _settled(parts, docs, low, low + LENGTH, keys)
            yield from spans
            yield from _cut(_part(keys[order], ranges), keys[order], docs[order], low[order].astype(np.uint32), rising=True)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for start, stop, some in slices(batch.column(1)):
                spans = [index.of(doc) for doc in ids[start:stop]]
                counts = [s.shape[1] for s in spans]
                if not sum(counts):
                    continue
                owner = np.repeat(np.arange(len(spans)), counts)
                low, high = np.concatenate(spans, axis=1)
                sizes = high - low
                owner = np.repeat(owner, sizes)
                at = np.arange(len(owner)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                places = at + some.offsets[owner]
                held.append((some.fingerprints(places, places + LENGTH), np.array(ids[start:stop], np.int64).view(np.uint64)[owner], at))
                size += len(at)
                if size > HELD:
                    yield from rows()
                    held, size = [], 0
        if held:
            yield from rows()

    def compare_windows(part: int, held: list) -> Iterator[pa.RecordBatch]:
        if part < 0:
            yield from (pa.RecordBatch.from_pylist([{"part": -1 - part, "size": size, "blob": blob}], BLOB_SCHEMA) for size, blob in held)
            return
        pieces = [_unpack(blob, size, "<u8", "<u8", "<u4") for size, blob in held]
        keys = np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in pieces])
        docs, low = (np.concatenate([p[k] for p in pieces]) for k in (1, 2))
        order = np.lexsort((low, _order(docs), keys))
        again = order[1:][keys[order][1:] == keys[order][:-1]]
        yield from _spans(parts, docs[again], low[again], low[again].astype(np.int64) + LENGTH)

    found = _by_part(map_batches(texts, windows, BLOBS), compare_windows, BLOBS, ranges)
    return _filed(runs.filter("kind = 0").drop("kind").union(found), folder), parts


def remove_repeats(documents: DataFrame, with_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if asked for, the kept bytes as ``kept``.

    Every byte is removed that lies in a string of 100 bytes which also starts earlier: in a document
    with a smaller id, or further up in the same one. Texts count as UTF-8 bytes, null as none.
    Rows that share an id are each a document of their own, in an order that their texts give; rows
    without an id come after all others.
    """
    rows = _numbered(documents)
    files, parts = find_repeats(rows.select("row", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SpanFiles(files, parts)
        for batch in batches:
            ids = batch.column(2).to_pylist()
            for start, stop, texts in slices(batch.column(1)):
                rows = []
                for doc, a, z in zip(ids[start:stop], texts.offsets, texts.offsets[1:]):
                    low, high = index.of(doc)
                    data = texts.data[a:z]
                    kept = b"".join(data[x:y].tobytes() for x, y in zip([0, *high.tolist()], [*low.tolist(), len(data)]))
                    rows.append((len(data), len(data) - len(kept), len(low), hashlib.sha256(kept).hexdigest(), kept))
                columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())[: 4 + with_text])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *columns], names[: 5 + with_text])

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    return map_batches(rows, run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
