"""Quality rules judged per host.

Every document is measured and held against a few rules. Failures are counted by host (the
``source`` column), each host's failure rates are shrunk towards those of all hosts with a beta
prior fitted to the hosts themselves, and hosts with a high shrunk rate lose all their documents.
A host with three documents is thus not condemned for two bad ones, while one with thousands is
judged almost by its own rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tasks import map_batches
from tidewater.llm.words import BLANK, mix, slices, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
LETTER_START = (np.arange(256) & 0xC0) != 0x80
WINDOW = 8

# Conditions under which a document fails a rule.
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
# A document that fails one of these is dropped whatever its host is like.
OWN_RULES = ("too_short", "repetitive")


def measure(texts) -> np.ndarray:
    """The measures of a few texts, one row for each text; exact up to 64-bit fingerprints.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line of the text.
    ``n_repeat_words`` counts words in windows of eight words found twice or more in the text.
    """
    n, offsets = len(texts.offsets) - 1, texts.offsets
    out = np.zeros((n, len(MEASURES)), np.int64)
    if not len(texts.data):
        return out
    starts, ends, first = texts.spans()
    out[:, 0] = np.diff(first)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[offsets])

    out[:, 1] = per_text(LETTER_START[texts.data] & ~BLANK[texts.data])
    out[:, 2] = per_text(SYMBOL[texts.data])

    breaks = np.flatnonzero(texts.data == 10)
    line_starts = np.union1d(breaks + 1, offsets[:-1])
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(texts.data)), len(texts.data))
    line_ends = line_ends - (texts.data[line_ends - 1] == 10)
    full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[full], line_ends[full]
    owner = np.searchsorted(offsets, line_starts, "right") - 1
    lines = mix(texts.fingerprints(line_starts, line_ends) + owner.astype(np.uint64))
    order = np.argsort(lines)
    again = order[1:][lines[order][1:] == lines[order][:-1]]
    out[:, 3] = np.bincount(owner[again], minlength=n)

    if len(starts) >= WINDOW:
        owner = np.repeat(np.arange(n), np.diff(first))
        keys = windows(texts.fingerprints(starts, ends), WINDOW)
        inside = np.flatnonzero(owner[: len(keys)] == owner[WINDOW - 1 :])
        keys = mix(keys[inside] + owner[inside].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, inside[twice], 1)
        np.add.at(change, inside[twice] + WINDOW, -1)
        out[:, 4] = np.bincount(owner[np.cumsum(change)[:-1] > 0], minlength=n)
    return out


def document_measures(documents: DataFrame) -> DataFrame:
    """``doc_id, source`` and the measures of each document's whole text; a null text measures 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(texts) for _, _, texts in slices(batch.column(2))]
            rows = np.concatenate(parts) if parts else np.zeros((0, len(MEASURES)), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(rows[:, k]) for k in range(len(MEASURES)))],
                ["doc_id", "source", *MEASURES])

    narrow = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return map_batches(narrow, run, "doc_id long, source string, " + ", ".join(f"{m} long" for m in MEASURES))


def host_verdicts(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """``source, n_docs, worst_rate, host_kept``: one row for each host, null being a host too.

    Per rule, the prior's mean is the failure rate over all documents and its strength follows
    from how much the hosts' rates vary beyond chance (method of moments, at least one
    pseudo-document). ``worst_rate`` is the highest shrunk rate of any rule.
    """
    failures = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]
    counts = measured.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), *failures)
    tall = counts.select("source", "n_docs", F.explode(F.create_map(*[x for name in RULES for x in (F.lit(name), F.col(name))])).alias("rule", "failed"))
    # Moments of the rates, weighted by documents: one row for each rule.
    rate = F.col("failed") / F.col("n_docs")
    moments = tall.groupBy("rule").agg(
        F.sum("n_docs").alias("n"), F.count(F.lit(1)).alias("hosts"), (F.sum("failed") / F.sum("n_docs")).alias("mean"),
        (F.sum(F.col("n_docs") * rate * rate) / F.sum("n_docs")).alias("square"))
    variance = F.greatest(F.lit(0.0), F.col("square") - F.col("mean") * F.col("mean"))
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(variance - chance * F.col("hosts") / F.col("n"), F.lit(1e-6))
    prior = moments.select("rule", "mean", F.greatest(F.lit(1.0), chance / beyond - 1).alias("strength"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))
    return (tall.join(F.broadcast(prior), "rule").groupBy("source")
            .agg(F.first("n_docs").alias("n_docs"), F.max(shrunk).alias("worst_rate"))
            .withColumn("host_kept", F.col("worst_rate") <= max_rate))


def judge_documents(documents: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for each document.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their words in repeated
    windows. ``kept`` is false for these and for every document
    of a host whose shrunk failure rate for some rule is over ``max_rate``. Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    measured = document_measures(documents)
    hosts = host_verdicts(measured, max_rate).select(F.col("source").alias("host"), "worst_rate", "host_kept")
    failed = F.expr(" or ".join(f"({RULES[name]})" for name in OWN_RULES))
    return (measured.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True)))
            .select("doc_id", *MEASURES, "base_failed", "kept", "source", "worst_rate"))
