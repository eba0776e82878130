"""Ranked search, repeated lines and whitening against plain readings of their rules."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import SCHEMA, documents, odd_texts, words
from tidewater.llm import ranked_search, repeated_lines, whitening
from tidewater.llm.tasks import map_batches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def ranked(texts: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    docs = [(i, own) for i, t in texts if i is not None and (own := terms(t))]
    n_docs, total = len(docs), sum(sum(own.values()) for _, own in docs)
    rows = []
    for item, query in queries:
        found = []
        for i, own in docs:
            m = 75 + 25 * sum(own.values()) * n_docs // total
            score = 0
            for term, times in terms(query).items():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in other for _, other in docs) + 1)))
                score += times * weight * (1_000_000_000 * own[term] // (1000 * own[term] + 12 * m))
            if score > 0:
                found.append((-score, i))
        rows += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:top])]
    return sorted(rows, key=repr)


@pytest.fixture
def small_batches(spark, monkeypatch):
    """Several strata files and batches for each task even on small tables."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(ranked_search, "FLUSH", 500)
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_search_ranks_as_the_formula_says(spark, small_batches):
    pool = [f"t{k}" for k in range(40)] + ["é1", "Straße", "日本"]
    texts = [(k, " ".join(pool[(k * k + j * (k % 7 + 1)) % len(pool)] for j in range(3 + k % 30))) for k in range(150)]
    texts += [(200 + k, "t1 T2-t3 t3") for k in range(30)] + [(300, None), (301, " ,;! "), (None, "t1 t1"), (302, words(4, 20_000))]
    queries = [(1, "T1 t2 t3 t3"), (2, "日本 straße É1 STRAßE"), (3, None), (4, "nowhere"), (5, texts[7][1]), (5, "t9"), (None, "t11 t12"), (6, "t1 " * 500)]
    items = spark.createDataFrame(queries, "item_id long, text string")
    index = ranked_search.build_index(documents(spark, texts).repartition(5))
    got = [tuple(r) for r in ranked_search.search(index, items, 7).collect()]
    assert sorted(got, key=repr) == ranked(texts, queries, 7)


def test_search_without_documents_or_items(spark):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(none), items).count() == 0
    assert ranked_search.search(ranked_search.build_index(documents(spark, odd_texts())), items.limit(0)).count() == 0


def kept_lines(texts: list[tuple]) -> list[tuple]:
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    order = lambda i: math.inf if i is None else i
    first = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), math.inf), order(i))
    rows = []
    for i, text in texts:
        lines = (text or "").split("\n")
        stay = [line for line in lines if len(key(line)) < 10 or first[key(line)] == order(i)]
        rows.append((i, len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest(), "\n".join(stay)))
    return sorted(rows, key=repr)


def test_repeated_lines_stay_in_the_first_document(spark):
    common = "A line that is nearly everywhere"
    texts = [(k, f"line {k // 2} of some text\n  {common.upper() if k % 3 else common}\t\nshort\n{common}\nélan {k % 5} vital\n") for k in range(60)]
    texts += [*odd_texts()[3:], (99, "\n\n"), (99, f"x\n{common}"), (98, f"twice here only\n\x0btwice here only\r\n{words(8, 9)}"), (None, f"{common}\nonly without an id"), (None, "only without an id")]
    got = repeated_lines.drop_repeated_lines(documents(spark, texts).repartition(6), with_text=True)
    assert sorted(map(tuple, got.collect()), key=repr) == kept_lines(texts)


def test_a_common_line_fills_several_partitions(spark):
    texts = [(k, f"this line is in every text\nbut {k} is not") for k in range(3000)]
    got = repeated_lines.drop_repeated_lines(documents(spark, texts).repartition(4))
    assert {(r.doc_id, r.n_dropped) for r in got.collect()} == {(k, int(k > 0)) for k in range(3000)}


def test_bitmaps_keep_what_follows_them():
    packed = repeated_lines._pack_bitmap(np.array([0, 3]))
    assert repeated_lines.unpack_bitmap(packed, 6).tolist() == [False, True, True, False, True, True]
    assert repeated_lines.unpack_bitmap(None, 2).all()


def test_repeated_lines_of_an_empty_table(spark):
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


VECTORS = "vec_id long, embedding array<float>, x string, n int"


def test_whitening_equals_a_plain_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    data = (draw.standard_normal((400, 60)) * np.linspace(0.3, 0.1, 60) + 5).astype(np.float32)
    data[:, 7] = 0.5  # an entry that never varies
    data[5] = data[4]
    rows = [(k, v.tolist(), "x", None) for k, v in enumerate(data)]
    odd = [(900, None, None, 1), (901, [float("nan")] * 60, "x", 1), (902, [None, *[0.0] * 59], "x", 1), (903, [float("-inf")] * 60, "x", 1)]
    got = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(5)).collect()}
    x = np.floor(data.astype(float) * 64)
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / 400)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    want = away @ vectors / np.sqrt(values)
    assert sorted(got) == list(range(400))
    found = np.array([got[k].whitened for k in range(400)])
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-8
    assert np.allclose(got[0].explained, values / np.trace(away.T @ away / 400), rtol=1e-9) and 0 <= got[0].identity_error < 1e-9
    exact = [sum((400 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]
    assert [int(got[k].deviation) for k in range(400)] == exact


@pytest.mark.parametrize("spectrum", [np.linspace(1, 0.9, 90), 0.8 ** np.arange(90), np.r_[np.ones(40), np.zeros(50)], np.r_[100, np.ones(80), np.zeros(9)]])
def test_components_of_flat_steep_and_deficient_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((90, 90)))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors = whitening.leading_components(lambda block: matrix @ block, 90, 32)
    assert np.allclose(values, spectrum[:32], atol=1e-12 * spectrum[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * spectrum[0]


def far_entry() -> int:
    return math.floor(float(np.float32(3e12)) * 64)


def test_few_rows_of_the_search_index_are_read_at_once(spark, monkeypatch):
    monkeypatch.setitem(ranked_search.READING, "spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = spark.createDataFrame([(n, "word " * n) for n in range(1, 40)], "doc_id long, text string").coalesce(1)
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]) for b in batches)
    read = [r.n for r in map_batches(ranked_search.build_index(texts).strata, sizes, "n long").collect()]
    assert sum(read) > 20 and max(read) <= 2
