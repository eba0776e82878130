"""Dropping lines that an earlier document already has.

Each line's key is hashed where its text is read. The hashes are range-partitioned and sorted
together with document and position, so that one pass over each partition meets every key's first
document before the others. What comes out is not text but, for each document that loses lines,
a compressed bitmap of the lines that stay.

A very common line may fill several partitions. The keys at the edges of all partitions, two for
each, tell where such a key began.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import checkpoint, stored
from tidewater.llm.tasks import map_batches
from tidewater.llm.words import BLANK, Texts, mix, powers, slices

MIN_CHARS = 10
WITHOUT_ID = 2**63 - 1
_OTHER_CODES = np.random.Generator(np.random.PCG64(23)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
KEY = ["high", "low"]


def line_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and the index of each text's first line (with the total at the end)."""
    breaks = np.flatnonzero(texts.data == 10)
    before = np.searchsorted(breaks, texts.offsets)
    first = before + np.arange(len(before))
    line = np.arange(len(breaks)) + np.repeat(np.arange(len(before) - 1), np.diff(before))
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    starts[first[:-1]], ends[first[1:] - 1] = texts.offsets[:-1], texts.offsets[1:]
    ends[line], starts[line + 1] = breaks, breaks + 1
    return starts, ends, first


def _line_keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, ...]:
    """For each line that is long enough: its text, its number in it, and its key's hash in two halves."""
    starts, ends, first = line_bounds(texts)
    filled = np.flatnonzero(~BLANK[texts.data])
    low, high = np.searchsorted(filled, starts), np.searchsorted(filled, ends)
    line = np.flatnonzero(low < high)
    starts, ends = filled[low[line]], filled[high[line] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    long = chars[ends] - chars[starts] >= min_chars
    line, starts, ends = line[long], starts[long], ends[long]
    up, down = powers(len(texts.data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_OTHER_CODES[texts.data] * up[: len(texts.data)])])
    owner = np.searchsorted(first, line, "right") - 1
    return owner, line - first[owner], texts.fingerprints(starts, ends), mix((sums[ends] - sums[starts]) * down[starts])


def _versions(documents: DataFrame) -> DataFrame:
    """``doc_id, text, doc, version``: rows without an id get the largest; a hash of the text tells rows that share an id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumns(
        {"doc": F.coalesce("doc_id", F.lit(WITHOUT_ID)), "version": F.xxhash64("text")})


def _new_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both halves of the keys of sorted rows, and where a key differs from the row before."""
    high, low = (batch.column(k).to_numpy() for k in (0, 1))
    return high, low, np.flatnonzero((high[1:] != high[:-1]) | (low[1:] != low[:-1])) + 1


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of a partition, each with its first document there."""
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, new = _new_keys(batch)
        for at in {0, int(new[-1]) if len(new) else 0}:
            own = (int(high[at]), int(low[at]), batch.column(2)[at].as_py())
            first = first or own
            if last is None or own[:2] != last[:2]:
                last = own
    if first:
        yield pa.RecordBatch.from_pylist([dict(zip((*KEY, "doc"), edge)) for edge in sorted({first, last})], pa.schema([(c, pa.int64()) for c in (*KEY, "doc")]))


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc, version, bitmap`` for each document that loses lines; see ``unpack_bitmap``.

    A line's key is the line without white space at its ends and with A-Z in lower case. Keys of
    ``min_chars`` code points or more stay in the document with the smallest id only, and there in
    all places. Rows that share an id count as one document, and so do all rows without an id,
    which come last.
    """
    rows = _versions(documents).select("text", "doc", "version")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = (batch.column(k).to_numpy() for k in (1, 2))
            for start, _, texts in slices(batch.column(0), lower=True):
                owner, line, high, low = _line_keys(texts, min_chars)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (high.view(np.int64), low.view(np.int64), doc[start + owner], version[start + owner], line)], names)

    names = [*KEY, "doc", "version", "line"]
    lines = stored(map_batches(rows, keys, "high long, low long, doc long, version long, line long"), "line-keys")
    ordered = checkpoint(lines.repartitionByRange(*names).sortWithinPartitions(*names))
    edges = map_batches(ordered, _edges, "high long, low long, doc long").groupBy(KEY).agg(F.min("doc").alias("doc"), F.count(F.lit(1)).alias("n"))
    begun = {(r.high, r.low): r.doc for r in edges.filter("n > 1").collect()}  # at most one key for each partition

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, holder = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, new = _new_keys(batch)
            doc = batch.column(2).to_numpy()
            key = (int(high[0]), int(low[0]))
            if key != last:
                holder = begun.get(key, int(doc[0])) if last is None else int(doc[0])
            holders = np.concatenate([[holder], doc[new]])
            again = np.flatnonzero(doc != np.repeat(holders, np.diff([0, *new, len(doc)])))
            last, holder = (int(high[-1]), int(low[-1])), int(holders[-1])
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(again)) for k in (2, 3, 4)], names[2:])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = [_pack_bitmap(lines.values.to_numpy()) for lines in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bitmaps, pa.binary())], ["doc", "version", "bitmap"])

    dropped = map_batches(ordered, later, "doc long, version long, line long")
    return map_batches(dropped.groupBy("doc", "version").agg(F.collect_list("line").alias("lines")), pack, "doc long, version long, bitmap binary")


def _pack_bitmap(dropped: np.ndarray) -> bytes:
    keep = np.ones(int(dropped.max()) + 1, bool)
    keep[dropped] = False
    packed = np.packbits(keep)
    return len(keep).to_bytes(8, "little") + pa.compress(packed, "zstd", asbytes=True)


def unpack_bitmap(bitmap: bytes | None, lines: int) -> np.ndarray:
    """Which of a document's lines stay. Without a bitmap all do, as do those after its end."""
    keep = np.ones(lines, bool)
    if bitmap is not None:
        size = int.from_bytes(bitmap[:8], "little")
        packed = np.frombuffer(pa.decompress(bitmap[8:], (size + 7) // 8, "zstd", asbytes=True), np.uint8)
        keep[:size] = np.unpackbits(packed, count=size).astype(bool)
    return keep


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, with_text: bool = False) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` for each row and, if asked for, what is left as ``kept``.

    Texts are cut at line feeds; a null or empty text is one empty line. Which lines go is said at
    ``keep_bitmaps``; the others are joined again by line feeds.
    """
    rows, bitmaps = _versions(documents), keep_bitmaps(documents, min_chars)
    names = ["doc_id", "n_lines", "n_dropped", "kept_sha256", "kept"][: 4 + with_text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, bitmap in zip(batch.column(1), batch.column(2)):
                text, bitmap = text.as_py(), bitmap.as_py()
                count, kept = text.count("\n") + 1, text
                if bitmap is not None:
                    stay = unpack_bitmap(bitmap, count)
                    kept = "\n".join(line for line, keep in zip(text.split("\n"), stay) if keep)
                    found.append((count, count - int(stay.sum()), hashlib.sha256(kept.encode()).hexdigest(), kept))
                else:
                    found.append((count, 0, hashlib.sha256(text.encode()).hexdigest(), text))
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string())[: 3 + with_text])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    marked = rows.join(bitmaps, ["doc", "version"], "left").select("doc_id", "text", "bitmap")
    return map_batches(marked, run, "doc_id long, n_lines long, n_dropped long, kept_sha256 string" + ", kept string" * with_text)
