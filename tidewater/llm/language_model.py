"""A word-level language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs of neighbouring words; every table is kept as sorted arrays in files
of the shared folder, which the workers that score texts map into memory. Nothing of the model's
size passes through the driver, and a worker's memory does not grow with the corpus.

Words are numbered in the order of their fingerprints. Pairs are dealt to tasks by the place
that they would have if words followed one another at random, so a frequent word's many pairs
are spread over several tasks while the files stay sorted as a whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import checkpoint, map_file, new_file
from tidewater.llm.tasks import map_batches
from tidewater.llm.words import Texts, slices
from tidewater.sources.storage import run_folder

END = np.uint64(1)  # the fingerprint that stands for the end of a text, and for what precedes its start
FLUSH = 3_000_000
BLOBS = "part int, size long, blob binary"
FILES = "part int, path string, size long, total long, n1 long, n2 long, n3 long, n4 long"


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is set aside for testing: a seventh of all, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def _pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns of equal length byte plane by byte plane."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def _unpack(blob: bytes, size: int, *types: str) -> list[np.ndarray]:
    widths = [np.dtype(t).itemsize for t in types]
    data = np.frombuffer(pa.decompress(blob, size * sum(widths), "zstd", asbytes=True), np.uint8)
    bounds = np.cumsum([0, *widths]) * size
    return [np.ascontiguousarray(data[a:z].reshape(w, size).T).view(t).ravel() for a, z, w, t in zip(bounds, bounds[1:], widths, types)]


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words with ``END`` after each text, and where each text's tokens start (and end)."""
    starts, ends, first = texts.spans()
    n = len(first) - 1
    return np.insert(texts.fingerprints(starts, ends), first[1:], END), first + np.arange(n + 1)


class Words:
    """The numbered words: sorted fingerprints and running counts, in one file for each range."""

    def __init__(self, files: list[tuple], parts: int):
        self.parts = parts
        self.hashes, self.sums = [np.zeros(0, np.uint64)] * parts, [np.zeros(1, np.uint64)] * parts
        sizes, totals = np.zeros(parts + 1, np.int64), np.zeros(parts + 1, np.int64)
        for part, path, size, total in files:
            data = map_file(path)
            self.hashes[part], self.sums[part] = data[: 8 * size].view(np.uint64), data[8 * size :].view(np.uint64)
            sizes[part + 1], totals[part + 1] = size, total
        self.starts, self.totals = np.cumsum(sizes), np.cumsum(totals)
        self.size, self.total = int(self.starts[-1]), int(self.totals[-1])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For ascending fingerprints: number (-1 if unknown), count, and count of all words before."""
        ids, counts, before = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        bounds = np.searchsorted(_part(hashes, self.parts), np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(bounds)):
            a, z = bounds[part], bounds[part + 1]
            known, sums = self.hashes[part], self.sums[part]
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes[a:z]), len(known) - 1)
                hit = np.flatnonzero(known[at] == hashes[a:z])
                at = at[hit]
                ids[a + hit] = at + self.starts[part]
                counts[a + hit] = (sums[at + 1] - sums[at]).astype(np.int64)
                before[a + hit] = sums[at].astype(np.int64) + self.totals[part]
        return ids, counts, before


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The range that a fingerprint belongs to, rising with it."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


@lru_cache(maxsize=1)
def _words(files: tuple, parts: int) -> Words:
    return Words(list(files), parts)


def _counted(documents: DataFrame, keys: Callable[[Texts], np.ndarray], part_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Count keys within each task, and cut the sorted result into one row for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size, limit = 0, FLUSH

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _add_up(*(np.concatenate([h[k] for h in held]) for k in (0, 1)))

        def rows(found: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            part = part_of(found)
            cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
            for a, z in zip(cuts, cuts[1:]):
                blob = _pack(np.diff(found[a:z], prepend=np.uint64(0)), counts[a:z].astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array([part[a]], pa.int32()), pa.array([z - a], pa.int64()), pa.array([blob], pa.binary())], ["part", "size", "blob"])

        for batch in batches:
            for _, _, texts in slices(batch.column(0), lower=True):
                own = keys(texts)
                held.append(_add_up(own, np.ones(len(own), np.int64)))
                size += len(held[-1][0])
                if size > limit:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > limit // 2:
                        yield from rows(*held[0])
                        held, size = [], 0
        if held:
            yield from rows(*merged())

    return map_batches(documents, run, BLOBS)


def _by_part(blobs: DataFrame, merge: Callable, schema: str, tasks: int | None = None) -> DataFrame:
    """Call ``merge(part, [(size, blob), ...])``, which yields Arrow batches, once for each part.

    Spark chooses the number of tasks, unless ``tasks`` is given to keep what each of them reads small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            for own, size, blob in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != part and held:
                    yield from merge(part, held)
                    held = []
                part = own
                held.append((size, blob))
        if held:
            yield from merge(part, held)

    return map_batches((blobs.repartition(tasks, "part") if tasks else blobs.repartition("part")).sortWithinPartitions("part"), run, schema)


def _merge_counts(held: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    pieces = [_unpack(blob, size, "<u8", "<u8") for size, blob in held]
    return _add_up(np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in pieces]), np.concatenate([p[1] for p in pieces]))


def _row(part: int, path: str, size: int, total: int, counts: np.ndarray) -> dict:
    """A file's entry, with how many counts are 1, 2, 3 and 4."""
    return {"part": int(part), "path": path, "size": int(size), "total": int(total)} | {f"n{k}": int((counts == k).sum()) for k in range(1, 5)}


FILE_SCHEMA = pa.schema([("part", pa.int32()), ("path", pa.string()), *((n, pa.int64()) for n in ("size", "total", "n1", "n2", "n3", "n4"))])


def _discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many counts are 1 to 4."""
    n1, n2, n3, n4 = (max(1, x) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


def _narrow(facts: np.ndarray) -> np.ndarray:
    """Facts of words as 32-bit numbers. Only how many tokens follow a word can need more; it takes two."""
    return np.column_stack([facts[:, :2], facts[:, 1] >> np.uint64(32), facts[:, 2:]]).astype(np.uint32)


def _wide(narrow: np.ndarray) -> np.ndarray:
    """What ``_narrow`` was given, as floats."""
    facts = narrow[:, [0, 1, 3, 4, 5]].astype(np.float64)
    facts[:, 1] += narrow[:, 2] * 2.0**32
    return facts


class Model:
    """The whole model, mapped from its files."""

    def __init__(self, spec: dict):
        self.words = _words(spec["words"], spec["parts"])
        self.facts = [np.zeros((0, 6), np.uint32)] * spec["parts"]
        for part, path, size in spec["facts"]:
            self.facts[part] = map_file(path).view(np.uint32).reshape(size, 6)
        self.pairs = []
        for _, path, size, large in spec["pairs"]:
            data = map_file(path)
            keys = data[: 8 * size].view(np.uint64)
            self.pairs.append((keys, data[8 * size : 9 * size], data[9 * size : 9 * size + 8 * large].view(np.uint64), data[9 * size + 8 * large :].view(np.uint64)))
        self.firsts = np.array([p[0][0] for p in self.pairs], np.uint64)
        self.pair_discounts, self.word_discounts = _discounts(spec["pair_counts"]), _discounts(spec["word_counts"])
        self.kinds = spec["kinds"]
        # Share of the lowest level left to all words alike, one unknown word included.
        counts = np.array(spec["word_counts"][:2] + [self.words.size - sum(spec["word_counts"][:2])])
        self.rest = float(self.word_discounts[1:] @ counts) / max(1, self.kinds) / (self.words.size + 1)

    def word_facts(self, ids: np.ndarray) -> np.ndarray:
        """Of ascending word numbers: kinds of words before it; total, and kinds seen once, twice and more often, after it."""
        out = np.zeros((len(ids), 5), np.float64)
        bounds = np.searchsorted(ids, self.words.starts)
        for part in np.flatnonzero(np.diff(bounds)):
            a, z = bounds[part], bounds[part + 1]
            out[a:z] = _wide(self.facts[part][ids[a:z] - self.words.starts[part]])
        return out

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """Counts of ascending pairs, 0 if never seen."""
        out = np.zeros(len(keys), np.float64)
        bounds = np.append(np.searchsorted(keys, self.firsts), len(keys))
        for k in np.flatnonzero(np.diff(bounds)):
            a, z = bounds[k], bounds[k + 1]
            known, small, places, large = self.pairs[k]
            at = np.minimum(np.searchsorted(known, keys[a:z]), len(known) - 1)
            hit = np.flatnonzero(known[at] == keys[a:z])
            counts = small[at[hit]].astype(np.float64)
            over = np.flatnonzero(counts == 255)
            counts[over] = large[np.searchsorted(places, at[hit][over])]
            out[a + hit] = counts
        return out

    def score(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, add-one score and the model's log10 probability."""
        tokens, bounds = _tokens(texts)
        distinct, at = np.unique(tokens, return_inverse=True)
        ids, counts, _ = self.words.find(distinct)
        known = np.flatnonzero(ids >= 0)
        facts = np.zeros((len(distinct), 5))
        facts[known] = self.word_facts(ids[known])
        kinds = facts[:, 0]
        low = np.maximum(kinds - self.word_discounts[np.minimum(kinds, 3).astype(np.int64)], 0) / max(1, self.kinds) + self.rest
        follows = np.maximum(facts[:, 1], 1)
        weight = np.where(facts[:, 1] > 0, facts[:, 2:] @ self.pair_discounts[1:] / follows, 1.0)

        previous = np.empty_like(at)
        previous[1:] = at[:-1]
        previous[bounds[:-1]] = np.searchsorted(distinct, END)
        both = np.flatnonzero((ids[at] >= 0) & (ids[previous] >= 0))
        keys, back = np.unique(ids[previous[both]].astype(np.uint64) << np.uint64(32) | ids[at[both]].astype(np.uint64), return_inverse=True)
        seen = np.zeros(len(at))
        seen[both] = self.pair_counts(keys)[back]
        above = np.maximum(seen - self.pair_discounts[np.minimum(seen, 3).astype(np.int64)], 0) / follows[previous]
        logs = np.log10(above + weight[previous] * low[at])
        base = np.log10((counts + 1) / (self.words.total + self.words.size + 1))
        total = lambda x: np.add.reduceat(x, bounds[:-1])
        return np.diff(bounds), total((counts > 0).astype(np.int64)[at]), total(base[at]), total(logs)


@lru_cache(maxsize=1)
def _model(spec: str) -> Model:
    loaded = json.loads(spec)
    loaded["words"] = tuple(map(tuple, loaded["words"]))
    return Model(loaded)


def train(documents: DataFrame) -> dict:
    """Count the documents and return the list of the model's files with a few totals."""
    spark = documents.sparkSession
    folder, parts = run_folder(spark, "language-model"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("text").cast("string").alias("text"))

    def merge_words(part: int, held: list) -> Iterator[pa.RecordBatch]:
        hashes, counts = _merge_counts(held)
        with new_file(folder) as (path, out):
            out.write(hashes.tobytes())
            out.write(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint64).tobytes())
        yield pa.RecordBatch.from_pylist([_row(part, path, len(hashes), counts.sum(), counts)], FILE_SCHEMA)

    counted = _counted(texts, lambda t: _tokens(t)[0], lambda keys: _part(keys, parts))
    files = sorted((r.part, r.path, r.size, r.total) for r in checkpoint(_by_part(counted, merge_words, FILES)).collect())  # one row for each part
    words = tuple(files)
    size = sum(f[2] for f in files)
    if size >= 1 << 32:
        raise ValueError(f"{size} distinct words; word numbers have 32 bits")

    def pair_keys(texts: Texts) -> np.ndarray:
        tokens, bounds = _tokens(texts)
        distinct, at = np.unique(tokens, return_inverse=True)
        ids = _words(words, parts).find(distinct)[0].astype(np.uint64)
        current = ids[at]
        previous = np.empty_like(current)
        previous[1:] = current[:-1]
        previous[bounds[:-1]] = ids[np.searchsorted(distinct, END)]
        return previous << np.uint64(32) | current

    def place(keys: np.ndarray) -> np.ndarray:
        table = _words(words, parts)
        left, right = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        before, after = _running(table, left)
        within, _ = _running(table, right)
        at = (before + (after - before) * (within / table.total)) / table.total
        return np.minimum((at * parts).astype(np.int64), parts - 1)

    def merge_pairs(part: int, held: list) -> Iterator[pa.RecordBatch]:
        keys, counts = _merge_counts(held)
        large = np.flatnonzero(counts >= 255)
        with new_file(folder) as (path, out):
            for x in (keys, np.minimum(counts, 255).astype(np.uint8), large.astype(np.uint64), counts[large].astype(np.uint64)):
                out.write(x.tobytes())
        yield pa.RecordBatch.from_pylist([_row(part, path, len(keys), len(large), counts) | {"word_part": -1, "blob": None}], PAIR_SCHEMA)
        # What the pairs say of their words, to be added up over all parts.
        left, right = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
        rows = np.unique(np.concatenate([left, right]))
        facts = np.zeros((len(rows), 5), np.uint64)
        facts[:, 0] = np.bincount(np.searchsorted(rows, right), minlength=len(rows))
        at = np.searchsorted(rows, left)
        facts[:, 1] = np.bincount(at, counts.astype(np.float64), minlength=len(rows))
        for k, kind in enumerate((counts == 1, counts == 2, counts > 2)):
            facts[:, 2 + k] = np.bincount(at[kind], minlength=len(rows))
        bounds = np.searchsorted(rows, _words(words, parts).starts.astype(np.uint64))
        for p in np.flatnonzero(np.diff(bounds)):
            a, z = bounds[p], bounds[p + 1]
            blob = _pack(np.diff(rows[a:z], prepend=np.uint64(0)).astype(np.uint32), *facts[a:z].T)
            yield pa.RecordBatch.from_pylist([{"word_part": int(p), "size": int(z - a), "blob": blob}], PAIR_SCHEMA)

    starts = np.cumsum([0, *np.bincount([f[0] for f in files], [f[2] for f in files], minlength=parts)]).astype(np.int64)

    def merge_facts(part: int, held: list) -> Iterator[pa.RecordBatch]:
        facts = np.zeros((starts[part + 1] - starts[part], 5), np.uint64)
        for n, blob in held:
            ids, *columns = _unpack(blob, n, "<u4", *["<u8"] * 5)
            facts[np.cumsum(ids, dtype=np.int64) - starts[part]] += np.stack(columns, axis=1)
        with new_file(folder) as (path, out):
            out.write(_narrow(facts).tobytes())
        yield pa.RecordBatch.from_pylist([_row(part, path, len(facts), 0, facts[:, 0])], FILE_SCHEMA)

    merged = checkpoint(_by_part(_counted(texts, pair_keys, place), merge_pairs, FILES + ", word_part int, blob binary"))
    pairs = sorted(merged.filter("word_part < 0").drop("blob").collect())  # one row for each part
    facts = sorted(_by_part(merged.filter("word_part >= 0").select(F.col("word_part").alias("part"), "size", "blob"), merge_facts, FILES).collect())
    return {
        "parts": parts, "words": words, "facts": [(f.part, f.path, f.size) for f in facts], "pairs": [(p.part, p.path, p.size, p.total) for p in pairs],
        "kinds": sum(p.size for p in pairs), "pair_counts": [sum(p[f"n{k}"] for p in pairs) for k in range(1, 5)],
        "word_counts": [sum(f[f"n{k}"] for f in facts) for k in range(1, 5)]}


PAIR_SCHEMA = pa.schema([*FILE_SCHEMA, ("word_part", pa.int32()), ("blob", pa.binary())])


def _running(table: Words, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens come before each word in the order of numbers, and before the next word."""
    part = np.searchsorted(table.starts, ids, "right") - 1
    before, after = np.zeros(len(ids)), np.zeros(len(ids))
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(table.parts + 1))
    for p in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[p] : bounds[p + 1]]
        at = ids[own] - table.starts[p]
        before[own], after[own] = table.sums[p][at] + np.float64(table.totals[p]), table.sums[p][at + 1] + np.float64(table.totals[p])
    return before, after


def score_documents(documents: DataFrame, model: dict) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each whole text."""
    spec, total = json.dumps(model, default=int), sum(w[3] for w in model["words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = _model(spec)
        for batch in batches:
            for start, stop, texts in slices(batch.column(2), lower=True):
                n, known, base, score = loaded.score(texts)
                own = [batch.column(k).slice(start, stop - start) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(n), pa.array(known), pa.array(np.full(len(n), total)), pa.array(base), pa.array(score)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    return map_batches(rows, run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_by_own_model(documents: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and score them all.

    A null text counts as empty: just the end of a text. Without any training documents,
    all words are unknown and equally likely.
    """
    return score_documents(documents, train(documents.filter(~held_out())))
