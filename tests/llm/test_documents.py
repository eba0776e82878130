"""Each operator against a plain reading of its rules on small, odd tables."""

from __future__ import annotations

import gc
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, odd_texts, words
from tidewater.llm import bpe, exact_duplicates, host_rules, language_model, mixture, near_duplicates, pieces, repeated_passages, tasks, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, odd_texts()).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.tokenizer_file())


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text: str | None) -> set:
    w = WORD.findall(lower(text or ""))
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_duplicates_match_all_pairs(docs):
    got, sets = by_id(near_duplicates.near_duplicates(docs)), {i: shingles(t) for i, t in odd_texts() if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for i, own in sets.items():
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(own), group[i], group[i] == i)
    assert got[None].kept


def test_near_duplicates_chain_keeps_every_link(spark):
    # Each text differs from the next in one place, the first and last in many.
    base = words(9, 200).split()
    chain = []
    for k in range(12):
        chain.append((k, " ".join(base)))
        base[k * 16 + 5] = f"new{k}"
    got = by_id(near_duplicates.near_duplicates(documents(spark, chain)))
    assert {r.component_id for r in got.values()} == {0}


def test_texts_are_picked_without_shuffling_them(spark):
    rows = documents(spark, [(k - 500, f"text {k}") for k in range(5000)] + [(7, "again"), (None, "x")])
    nodes = spark.createDataFrame([(k,) for k in range(-500, 4500, 7)] + [(7,), (7,)], "node long")
    picked = near_duplicates._texts_of(nodes, rows)
    got = [tuple(r) for r in picked.collect()]
    want = [(r.doc_id, r.text) for r in rows.collect() if r.doc_id is not None and ((r.doc_id + 500) % 7 == 0 or r.doc_id == 7)]
    assert set(want) <= set(got) and len(want) <= len(got) <= len(want) + 5
    with_text = [line for line in picked._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(with_text) == 1 and "broadcast" in with_text[0]


def test_corpus_keeps_one_of_two_documents_that_overlap_by_four_fifths(spark):
    base = words(12, 204).split()
    other = [*base[:184], *words(13, 20).split()]
    a, b = shingles(" ".join(base)), shingles(" ".join(other))
    assert 0.81 < len(a & b) / len(a | b) < 0.83
    rows = documents(spark, [(1, " ".join(base)), (2, " ".join(other)), (3, words(14, 200))])
    assert sorted(r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, rows, "").collect()) == [1, 3]
    assert near_duplicates.near_duplicates(rows).filter("kept").count() == 3
    clashing = near_duplicates.drop_near_duplicates(rows.withColumn("_dropped", F.lit(7)), percent=80)
    assert sorted((r.doc_id, r._dropped) for r in clashing.collect()) == [(1, 7), (3, 7)]


def test_lower_similarities_get_more_bands():
    for percent in (70, 80, 85, 95):
        assert (1 - (percent / 100) ** near_duplicates.ROWS) ** near_duplicates.band_count(percent) <= near_duplicates.MISSED


def test_exact_duplicates(docs):
    got, same = by_id(exact_duplicates.find_exact_duplicates(docs, hash_all=True)), {}
    for i, t in odd_texts():
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    for text, ids in same.items():
        first = min((i for i in ids if i is not None), default=None)
        for i in ids:
            assert tuple(got[i]) == (i, first, len(ids), i == first, hashlib.sha256(text.encode()).hexdigest())


def test_dropping_exact_duplicates_keeps_one_of_repeated_rows(spark):
    rows = documents(spark, [(1, "a b"), (1, "a b"), (2, "a  b"), (3, "c"), (None, "c")])
    kept = exact_duplicates.drop_exact_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_host_measures(docs):
    got = by_id(host_rules.judge_documents(docs))
    for i, text in odd_texts():
        text = text or ""
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        spans = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = {k + j for k in range(len(w) - 7) if spans[tuple(w[k : k + 8])] > 1 for j in range(8)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == want
        assert got[i].base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_bad_host_loses_its_documents(spark):
    # Host "bad" fails in nine of ten documents, "good" in none.
    rows = [(k, words(k, 3 if k % 2 and k % 20 != 1 else 80)) for k in range(400)]
    got = by_id(host_rules.judge_documents(documents(spark, rows, lambda i: "bad" if i % 2 else "good")))
    assert not any(got[k].kept for k in range(1, 400, 2)) and all(got[k].kept for k in range(0, 400, 2))


def test_bpe_equals_the_library(docs, tokenizer):
    got = by_id(bpe.round_trips(docs, with_ids=True))
    for i, text in odd_texts():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert list(got[i].ids) == ids and got[i].n_tokens == len(ids)
        assert got[i].decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_bpe_leaves_no_vocabulary_in_workers(docs):
    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "BytePairs" for x in gc.get_objects())]})

    assert len(bpe.round_trips(docs).collect()) == len(odd_texts())
    assert {r.n for r in tasks.map_batches(docs.sparkSession.range(0, 64, 1, 16), held, "n long").collect()} == {0}


def test_batches_are_limited_by_bytes(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    rows = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    got = tasks.map_batches(rows, sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in got) == 40 and max(r.bytes for r in got) < 10 << 20


def test_token_files(docs, tokenizer, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path))
    rows = token_files.read_token_files(files).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *sorted(i for i, _ in odd_texts() if i is not None)]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    texts, first = dict(odd_texts()), token_files.TokenFile(files.orderBy("part").first().path)
    for k, i in enumerate(first.doc_ids(0, len(first))):
        assert list(first[k]) == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]


def test_words_are_encoded_once_whatever_follows_them(tokenizer):
    encoder = pieces.PieceEncoder(bpe.tokenizer_file())
    texts = ["x Zorbling. Zorbling, Zorbling's Zorbling", None, "a Zorbling\n\n  b", "Zorbling <|endoftext|>  Zorbling ", "x Zorblingю. é\u0301 Zorbling2"]
    ids, counts = encoder(pa.array(texts), 7)
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]
    assert np.frombuffer(ids, encoder.dtype).tolist() == sum(want, []) and counts.tolist() == [len(w) for w in want]
    assert sorted(encoder.known.to_pylist()) == sorted(["Zorbling", "Zorblingю.", "é\u0301", "b"])


def test_mixture_meets_targets(spark):
    rows = documents(spark, [(k, words(k, 5 + k % 40)) for k in range(900)], lambda i: None if i % 9 == 0 else "big" if i % 3 else "small")
    plan = mixture.mixing_plan(rows).collect()
    assert sorted(map(tuple, plan)) == sorted(map(tuple, mixture.mixing_plan(rows.repartition(7)).collect()))
    total = sum(r["size"] for r in plan)
    by_source = {s: [r for r in plan if r.source == s] for s in ("big", "small", None)}
    sizes = {s: sum(r["size"] for r in own) for s, own in by_source.items()}
    # Weights 1, 2, 3; the source without a name is small and stops at three times its size.
    third = 3 * sizes[None]
    targets = {None: third, "big": (total - third) / 3, "small": (total - third) * 2 / 3}
    for s, own in by_source.items():
        assert own[0].target == pytest.approx(targets[s])
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(targets[s], rel=0.05)
        assert max(r.copies for r in own) <= 3
    assert mixture.mix_documents(rows).count() == sum(r.copies for r in plan)


def test_mixture_counts_repeated_rows_as_one_document(spark):
    rows = [(k % 200, words(k % 200, 20)) for k in range(260)] + [(1, "another text of this id"), (None, "x y"), (None, "x y")]
    table = documents(spark, rows, lambda i: "one" if i % 2 else "two")
    mixed = Counter((r.doc_id, r.text) for r in mixture.mix_documents(table).collect())
    once = Counter((r.doc_id, r.text) for r in mixture.mix_documents(documents(spark, sorted(set(rows), key=repr), lambda i: "one" if i % 2 else "two")).collect())
    assert mixed == once and max(mixed.values()) <= 3


def test_repeated_passages(docs):
    got, seen = by_id(repeated_passages.remove_repeats(docs, with_text=True)), set()
    for i, text in sorted((x for x in odd_texts() if x[0] is not None)):
        data = (text or "").encode()
        covered = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                covered.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        kept = bytes(b for k, b in enumerate(data) if k not in covered)
        assert bytes(got[i].kept) == kept and got[i].n_spans == sum(k - 1 not in covered for k in covered)


def test_repeated_passages_among_rows_that_share_or_lack_an_id(spark):
    a, b, c = (words(k, 60) for k in (21, 22, 23))
    rows = documents(spark, [(1, a), (1, a), (1, b), (2, b), (3, c), (None, c), (None, a), (4, c + "." + c)]).repartition(3)
    got = sorted((r.doc_id or 9, r.n_bytes - r.n_removed) for r in repeated_passages.remove_repeats(rows).collect())
    assert got == sorted([(1, len(a)), (1, 0), (1, len(b)), (2, 0), (3, len(c)), (9, 0), (9, 0), (4, 1)])


def test_language_model_beats_the_baseline_on_held_out_texts(spark):
    texts = [(k, " ".join(f"w{(k + j * j) % 11} x{(k + j * j) % 11}" for j in range(30))) for k in range(80)]
    held = [r for r in language_model.score_by_own_model(documents(spark, texts)).collect() if r.held_out]
    assert held and sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)


def test_a_word_may_be_followed_by_more_tokens_than_32_bits_count():
    facts = np.array([[3, 2**40 + 7, 1, 2, 4], [0, 5, 0, 0, 2**32 - 1]], np.uint64)
    assert (language_model._wide(language_model._narrow(facts)) == facts).all()


@pytest.mark.parametrize("run", [
    near_duplicates.near_duplicates, exact_duplicates.find_exact_duplicates, exact_duplicates.drop_exact_duplicates, host_rules.judge_documents,
    bpe.round_trips, token_files.documents_through_files, mixture.mixing_plan, mixture.mix_documents, repeated_passages.remove_repeats, language_model.score_by_own_model])
def test_empty_table(empty, run):
    assert run(empty).count() == 0


def test_language_model_reads_odd_texts(docs):
    got = by_id(language_model.score_by_own_model(docs))
    for i, text in odd_texts():
        assert got[i].n_tokens == len(WORD.findall(text or "")) + 1 and math.isfinite(got[i].score)
