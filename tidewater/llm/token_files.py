"""Token ids of a corpus as binary files, in ascending order of ``doc_id``.

A file holds the ids of some consecutive documents in one array, each document followed by an end
id. Where documents end, and their ``doc_id``s, are Elias-Fano coded, so that the index takes
a few bits for each document and any document can be read on its own:

    ids | document ends | document ids | footer (see ``FOOTER``)

Documents are sorted by Spark into ranges, and every task writes the files of its range.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import elias_fano
from tidewater.llm.bpe import tokenizer_file
from tidewater.llm.pieces import piece_encoder
from tidewater.llm.storage import checkpoint, map_file, open_for_writing
from tidewater.llm.tasks import map_batches
from tidewater.llm.words import slices
from tidewater.sources.storage import run_folder

FOOTER = "<8sBqqq"  # mark, bytes of an id, bytes of all ids, of the ends, documents without doc_id
MARK = b"TOKENS01"
SLICE_BYTES = 1 << 23  # many words of a longer stretch of text are the same
FILES = "part int, path string, n_docs long, n_tokens long"


def write_token_files(documents: DataFrame, folder: str, path: str | None = None, end_id: int = 0) -> DataFrame:
    """Write the files and return a table of them: ``part, path, n_docs, n_tokens``.

    ``part`` gives the order of the files. A null text is a document with just the end id; rows
    without a ``doc_id`` come first; repeated rows are all written. ``path`` must be readable by
    all workers, ``folder`` by everyone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file(path))
        lengths, names, unnamed, out, name = [], [], 0, None, f"{folder}/{uuid.uuid4().hex}.tokens"
        for batch in batches:
            for start, stop, _ in slices(batch.column(1), limit=SLICE_BYTES):
                out = out or open_for_writing(name)
                encoded, counts = encoder(batch.column(1).slice(start, stop - start), end_id)
                out.write(encoded)
                lengths.append(counts)
                ids = batch.column(0).slice(start, stop - start)
                unnamed += ids.null_count
                names.append(ids.drop_null().to_numpy(zero_copy_only=False).astype(np.int64))
        if out is None:
            return
        ends = np.cumsum(np.concatenate(lengths))
        packed = elias_fano.pack(ends)
        out.write(packed)
        out.write(elias_fano.pack(np.concatenate(names)))
        out.write(struct.pack(FOOTER, MARK, encoder.dtype.itemsize, int(ends[-1]) * encoder.dtype.itemsize, len(packed), unnamed))
        out.close()
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": name, "n_docs": len(ends), "n_tokens": int(ends[-1])}],
                                         pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return checkpoint(map_batches(ordered, run, FILES))


class TokenFile:
    """One file, memory-mapped: ``len``, ``doc_ids``, ``bounds`` and the ``ids`` of documents."""

    def __init__(self, path: str):
        data = map_file(path)
        mark, width, ids, ends, self.unnamed = struct.unpack(FOOTER, bytes(data[-struct.calcsize(FOOTER) :]))
        if mark != MARK:
            raise ValueError(f"not a token file: {path}")
        self.ids = data[:ids].view(f"<u{width}")
        self.ends = elias_fano.Sequence(data[ids:])
        self.names = elias_fano.Sequence(data[ids + ends :])

    def __len__(self) -> int:
        return len(self.ends)

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Where documents ``start`` to ``stop`` begin in ``ids``, and where the last one ends."""
        ends = self.ends.read(max(0, start - 1), stop)
        return ends if start else np.concatenate([[0], ends])

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        none = max(0, min(stop, self.unnamed) - start)
        return [None] * none + self.names.read(max(0, start - self.unnamed), max(0, stop - self.unnamed)).tolist()

    def __getitem__(self, i: int) -> np.ndarray:
        a, z = self.bounds(i, i + 1)
        return self.ids[a:z]


def read_token_files(files: DataFrame, chunk: int = 1024) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it; the checksum is that of the document's
    ids as little-endian unsigned 32-bit integers. ``files`` has one row for each file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(path)
                for at in range(0, len(file), chunk):
                    stop = min(at + chunk, len(file))
                    bounds = file.bounds(at, stop)
                    sums = [zlib.crc32(file.ids[a:z].astype("<u4")) for a, z in zip(bounds, bounds[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids(at, stop), pa.int64()), pa.array(bounds[:-1] + offset), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    spread = placed.repartition(max(1, files.count()))
    return map_batches(spread, run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_through_files(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write a new set of token files in the shared folder and report its documents."""
    return read_token_files(write_token_files(documents, run_folder(documents.sparkSession, "tokens"), path))
