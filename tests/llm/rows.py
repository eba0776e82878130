"""Small tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, score double"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


def documents(spark, texts: list[tuple], source=lambda i: f"s{i % 3}"):
    """Rows ``(doc_id, text)`` with extra columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, t, None, None if i is None else source(i), len(t or ""), "x", 1.0) for i, t in texts], SCHEMA)


def odd_texts() -> list[tuple]:
    """Nulls, empty and blank texts, repeats, ties, one very long text and special strings."""
    base = words(1, 120)
    near = base.split()
    near[60] = "changed"
    return [(0, base), (1, base.replace(" ", "  \n")), (2, " ".join(near)), (3, None), (4, ""), (5, " \t\n"), (6, "one two"), (7, "One  two"),
            (8, words(2, 30_000)), (9, "a b <|endoftext|> 日本語 🙂  <|endoftext|>  x"), (10, words(3, 40) + " ### $$$"), (11, base), (None, words(4, 50)),
            (12, "same line here\n" * 30), (13, "z" * 500), (-5, words(5, 60))]
