"""Ranked lexical search over an index whose documents are grouped by length.

A score depends on a document's length only through a whole number, its normaliser. Documents with
the same normaliser form a stratum, and within it a term's postings are grouped by how often the term
occurs. A term's part of the score is then the same for a whole group: it is computed once for
each count, not for each posting. The highest count in a stratum bounds what the stratum can add to any
score, so strata are visited from the highest bound down, and skipped once they cannot reach the best
documents found so far.

Each task builds strata of its own documents. No term, however common, is gathered in one place, and the index is
written without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tasks import map_batches
from tidewater.llm.words import LOWER, Texts, slices
from tidewater.sources.storage import run_folder

TOP = 20
# Queries searched for at once, and terms that a task gathers before it writes them as strata.
BLOCK, FLUSH = 256, 2_000_000
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_TERM_BYTES = np.where(_LETTERS, LOWER, 0x20).astype(np.uint8)
# A row of the index can hold megabytes, so it is written in small row groups and few rows are in memory at once.
ROW_GROUP, READING = 32 << 20, {
    "spark.sql.parquet.columnarReaderBatchSize": "16", "spark.sql.execution.arrow.maxRecordsPerBatch": "512", "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}
STRATA = "m long, doc_ids array<long>, terms array<long>, counts array<int>, sizes array<int>, places array<int>"


@dataclass(frozen=True)
class Index:
    """``strata``: one row for each stratum and task; ``documents``: how many documents have a term.

    A row holds its documents' ids, ascending, and runs of postings, sorted by term and falling count:
    ``terms``, ``counts`` and ``sizes`` say for each run what occurs how often in how many documents, whose
    places in ``doc_ids`` follow one another in ``places``. The table belongs to a session of its own, which reads few rows at once.
    """

    strata: DataFrame
    documents: int


def term_fingerprints(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all terms, and the index of each text's first one (with the total at the end).

    A term is a run of ASCII letters, digits and characters beyond ASCII; only A-Z is lower-cased.
    """
    plain = Texts(_TERM_BYTES[texts.data], texts.offsets)
    starts, ends, first = plain.spans()
    return plain.fingerprints(starts, ends), first


def normalisers(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """75 plus 25 times each length over the average one, rounded down."""
    distinct, at = np.unique(lengths, return_inverse=True)
    return np.array([75 + 25 * n * documents // terms for n in distinct.tolist()], np.int64)[at]


def impacts(counts: np.ndarray, m: int) -> np.ndarray:
    """What a term adds to a score, before its weight, if it occurs that often."""
    return 1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 12 * m)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _strata(ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, m: np.ndarray) -> pa.RecordBatch:
    """Strata of some documents, whose terms follow one another in ``terms``."""
    order = np.lexsort((ids, m))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    levels, first = np.unique(m[order], return_index=True)
    doc = np.repeat(place, lengths)
    stratum_of = np.searchsorted(first, np.arange(len(order)), "right") - 1
    order_of_terms = np.lexsort((doc, terms, stratum_of[doc]))
    doc, terms = doc[order_of_terms], terms[order_of_terms]
    new_term = np.concatenate([[True], (terms[1:] != terms[:-1]) | (stratum_of[doc[1:]] != stratum_of[doc[:-1]])])
    at = np.flatnonzero(new_term | np.concatenate([[True], doc[1:] != doc[:-1]]))
    count, doc, terms, group = np.diff(np.append(at, len(doc))), doc[at], terms[at], np.cumsum(new_term)[at]
    highest = int(count.max())
    by_count = np.argsort(group * (highest + 1) + highest - count, kind="stable")
    count, doc, terms, group = count[by_count], doc[by_count], terms[by_count], group[by_count]
    run = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (count[1:] != count[:-1])]))
    stratum, bounds = stratum_of[doc], np.arange(len(levels) + 1)
    lists = lambda values, cuts, kind: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))
    cuts = np.searchsorted(stratum[run], bounds)
    return pa.RecordBatch.from_arrays([
        pa.array(levels), lists(ids[order], np.append(first, len(order)), pa.int64()), lists(terms[run].view(np.int64), cuts, pa.int64()),
        lists(count[run], cuts, pa.int32()), lists(np.diff(np.append(run, len(doc))), cuts, pa.int32()),
        lists(doc - first[stratum], np.searchsorted(stratum, bounds), pa.int32())], ["m", "doc_ids", "terms", "counts", "sizes", "places"])


def build_index(documents: DataFrame) -> Index:
    """Index whole texts. Null texts and texts without a term are in no stratum, nor are rows without an id.

    Rows that share an id are each a document of their own.
    """
    rows = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = total = 0
        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                lengths = np.diff(Texts(_TERM_BYTES[texts.data], texts.offsets).spans()[2])
                filled, total = filled + int((lengths > 0).sum()), total + int(lengths.sum())
        yield pa.RecordBatch.from_arrays([pa.array([filled]), pa.array([total])], ["documents", "terms"])

    filled, total = map_batches(rows.select("text"), measure, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def strata() -> pa.RecordBatch:
            ids, lengths, terms = (np.concatenate([h[k] for h in held]) for k in range(3))
            return _strata(ids, lengths, terms, normalisers(lengths, filled, total))

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, stop, texts in slices(batch.column(1)):
                terms, first = term_fingerprints(texts)
                lengths = np.diff(first)
                if len(terms):
                    held.append((ids[start:stop][lengths > 0], lengths[lengths > 0], terms))
                    size += len(terms)
                if size > FLUSH:
                    yield strata()
                    held, size = [], 0
        if held:
            yield strata()

    folder, reader = run_folder(rows.sparkSession, "search-index"), rows.sparkSession.newSession()
    map_batches(rows, gather, STRATA).write.option("parquet.block.size", ROW_GROUP).parquet(folder)
    for name, value in READING.items():
        reader.conf.set(name, value)
    return Index(reader.read.schema(STRATA).parquet(folder), filled or 0)


class Queries:
    """A block of queries: their distinct terms, and for each term the queries that have it."""

    def __init__(self, texts: list[str | None]):
        column = pa.array(texts, pa.string())
        owned = []
        for start, _, some in slices(column):
            terms, first = term_fingerprints(some)
            owned += [(t, start + k) for k in range(len(first) - 1) for t in terms[first[k] : first[k + 1]].tolist()]
        entries = sorted(Counter(owned).items())
        self.size = len(texts)
        self.terms, first = np.unique(np.array([t for (t, _), _ in entries], np.uint64), return_index=True)
        self.query = np.array([q for (_, q), _ in entries], np.int64)
        self.times = np.array([n for _, n in entries], np.int64)
        self.first = np.append(first, len(entries))

    def entries(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For some terms: their places in ``found``, repeated, and the entries of ``query`` and ``times``."""
        sizes = self.first[found + 1] - self.first[found]
        return np.repeat(np.arange(len(found)), sizes), _runs(self.first[found], sizes)


class Stratum:
    """One row of the index, and which of the queries' terms it has."""

    def __init__(self, row: dict, queries: Queries):
        self.m, self.ids = int(row["m"]), row["doc_ids"]
        terms, self.counts, self.places = row["terms"].view(np.uint64), row["counts"], row["places"]
        self.ends = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
        low, high = np.searchsorted(terms, queries.terms), np.searchsorted(terms, queries.terms, "right")
        self.found = np.flatnonzero(low < high)
        self.low, self.high = low[self.found], high[self.found]

    def frequencies(self) -> np.ndarray:
        """How many documents have each term found."""
        return self.ends[self.high] - self.ends[self.low]

    def bounds(self, queries: Queries, weights: np.ndarray) -> np.ndarray:
        """For each query, a score that no document here exceeds."""
        most = impacts(self.counts[self.low], self.m) * weights[self.found]
        term, entry = queries.entries(self.found)
        out = np.zeros(queries.size, np.int64)
        np.add.at(out, queries.query[entry], most[term] * queries.times[entry])
        return out

    def scores(self, queries: Queries, weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Scores of all documents here, one row for each of the wanted queries."""
        row = np.full(queries.size, -1)
        row[wanted] = np.arange(len(wanted))
        term, entry = queries.entries(self.found)
        chosen = row[queries.query[entry]] >= 0
        term, entry = term[chosen], entry[chosen]
        runs = self.high - self.low
        run = _runs(self.low, runs)
        distinct, at = np.unique(self.counts[run], return_inverse=True)
        gain = np.repeat(impacts(distinct, self.m)[at], self.ends[run + 1] - self.ends[run])
        sizes = self.frequencies()
        start = np.cumsum(sizes) - sizes
        places = self.places[_runs(self.ends[self.low], sizes)]
        posting = _runs(start[term], sizes[term])
        out = np.zeros(len(wanted) * len(self.ids), np.int64)
        factor = np.repeat(weights[self.found][term] * queries.times[entry], sizes[term])
        np.add.at(out, np.repeat(row[queries.query[entry]] * len(self.ids), sizes[term]) + places[posting], gain[posting] * factor)
        return out.reshape(len(wanted), len(self.ids))


def _read(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[list[Stratum]]:
    for batch in batches:
        rows = zip(*([v.as_py() for v in c] if k == 0 else [v.values.to_numpy() for v in c] for k, c in enumerate(batch.columns)))
        yield [Stratum(dict(zip(batch.schema.names, row)), queries) for row in rows]


class Best:
    """The highest-scoring documents of each query so far; equal scores by ascending id."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.held, self.more = [np.zeros(0, np.int64)] * 3, []

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        self.more.append((query, doc, score))
        if sum(len(m[0]) for m in self.more) > 4 * self.top * len(self.least):
            self.settle()

    def settle(self) -> None:
        query, doc, score = (np.concatenate([h, *(m[k] for m in self.more)]) for k, h in enumerate(self.held))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        first = np.searchsorted(query, np.arange(len(self.least)))
        rank = np.arange(len(query)) - first[query]
        keep = rank < self.top
        last = rank == self.top - 1
        self.least[query[last]] = score[last]
        self.held, self.more = [query[keep], doc[keep], score[keep]], []


def _search_block(index: Index, texts: list[str | None], top: int) -> DataFrame:
    """``query, doc_id, score, rank`` for the queries of one block, numbered from 0."""
    queries = Queries(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(queries.terms), np.int64)
        for strata in _read(batches, queries):
            for stratum in strata:
                found[stratum.found] += stratum.frequencies()
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["term", "n"])

    frequencies = np.zeros(len(queries.terms), np.int64)
    for r in map_batches(index.strata, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():  # terms of one block
        frequencies[r.term] = r.n
    weights = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) for n in frequencies.tolist()], np.int64)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.size, top)
        for strata in _read(batches, queries):
            bounds = [s.bounds(queries, weights) for s in strata]
            for k in sorted(range(len(strata)), key=lambda k: -int(bounds[k].max(initial=0))):
                wanted = np.flatnonzero(bounds[k] >= best.least)
                if not len(wanted):
                    continue
                scores = strata[k].scores(queries, weights, wanted)
                least = best.least[wanted]
                if scores.shape[1] > top:
                    least = np.maximum(least, np.partition(scores, -top, axis=1)[:, -top])
                query, place = np.nonzero(scores >= least[:, None])
                best.add(wanted[query], strata[k].ids[place], scores[query, place])
        best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(h) for h in best.held], ["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return map_batches(index.strata, visit, "query long, doc_id long, score long").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search(index: Index, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``top`` documents with a score above 0, best first.

    The items' texts are the queries. They are read and searched for in blocks of bounded size. An item without terms finds
    nothing; items that share an id are searched for one by one.
    """
    spark, folder = items.sparkSession, run_folder(items.sparkSession, "search-results")
    schema = "item_id long, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator()
    while block := list(islice(rows, BLOCK)):
        names = index.strata.sparkSession.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], "query long, item_id long")
        found = _search_block(index, [text for _, text in block], top)
        found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
