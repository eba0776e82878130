"""Byte-pair encoding by backtracking, and decoding with an offset table.

Merging pairs in order of their rank gives the one sequence of tokens in which every two
neighbours are compatible, that is, would come out again if just their bytes were encoded. So the
encoder takes the longest token at each place, found with an Aho-Corasick automaton, and falls back to a
shorter one, or a step back, where neighbours are not compatible. No place is given up twice,
which keeps the time linear in the length.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.tasks import map_batches
from tidewater.llm.words import slices

# The split pattern of byte-level BPE with 50,257 tokens.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beyond these characters, what counts as a letter depends on the version of Unicode.
NEWER = regex.compile(r"[^\u0000-ɏ]")
NEVER = 1 << 40
# Memory bounds for each task; what is forgotten is worked out again.
MAX_WORDS, MAX_PAIRS = 1_000_000, 500_000


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files.

    Printable Latin-1 characters stand for themselves, all other bytes for U+0100 onwards.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Words(dict):
    """Ids of the words met so far, as bytes; others are worked out when they are asked for."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self.encode(word.encode())).tobytes()
        return ids


class BytePairs:
    """A vocabulary read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        vocabulary = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocabulary.values(), *added.values()]) + 1
        self.bytes: list[bytes] = [b""] * size
        self.id: dict[bytes, int] = {}
        for token, i in vocabulary.items():
            if token not in added:
                self.bytes[i] = bytes([alphabet[c] for c in token])
                self.id[self.bytes[i]] = i
        for token, i in added.items():
            self.bytes[i] = token.encode()
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (*pair, rank))
        self.special = {s: i for s, i in added.items() if s}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.around = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.automaton = ahocorasick.Automaton()
        for token, i in self.id.items():
            if len(token) == 1 or i in self.parts:
                self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.sizes = [len(b) for b in self.bytes]
        self.shorter = [self._longest_start(b) for b in self.bytes]
        self.fits: dict[int, bool] = {}
        self.words = Words(self.encode_pre_token)
        self.edges: tuple[dict, dict] = ({}, {})
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.blob = np.frombuffer(b"".join(self.bytes), np.uint8)

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts at the token's left (0) or right (1) edge, smallest first, each with the
        rank of the merge that takes it up."""
        if token not in self.edges[side]:
            out, taken = [(token, NEVER)], self.parts.get(token)
            while taken:
                out.append((taken[side], taken[2]))
                taken = self.parts.get(taken[side])
            self.edges[side][token] = out[::-1]
        return self.edges[side][token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge would ever join parts of the two tokens."""
        key = left << 32 | right
        if key not in self.fits:
            if len(self.fits) > MAX_PAIRS:
                self.fits.clear()
            self.fits[key] = self._compatible(self.edge(left, 1), self.edge(right, 0))
        return self.fits[key]

    def _compatible(self, lefts: list[tuple[int, int]], rights: list[tuple[int, int]]) -> bool:
        i = j = 0
        while True:
            (left, left_rank), (right, right_rank) = lefts[i], rights[j]
            rank = self.rank.get((left, right), NEVER)
            # Of equal pairs that overlap, the one further left is merged.
            if rank < left_rank and rank <= right_rank and rank < NEVER:
                return False
            if left_rank == right_rank == NEVER:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1

    def _longest_start(self, own: bytes) -> int | None:
        """The longest other token that a token's bytes begin with."""
        for n in range(len(own) - 1, 0, -1):
            i = self.id.get(own[:n])
            if i is not None and (n == 1 or i in self.parts):
                return i
        return None

    def encode_pre_token(self, raw: bytes) -> list[int]:
        """Token ids of bytes that are merged as a whole."""
        text, sizes, fits, find = raw.decode("latin-1"), self.sizes, self.fits, self.automaton.iter_long
        tokens: list[int] = []
        given_up: set[int] = set()
        at, size = 0, len(text)
        while at < size:
            for _, token in find(text, at):
                break
            while True:
                end = at + sizes[token]
                if end not in given_up:
                    if not tokens:
                        break
                    fit = fits.get(tokens[-1] << 32 | token)
                    if self.compatible(tokens[-1], token) if fit is None else fit:
                        break
                token = self.shorter[token]
                while token is None:
                    given_up.add(at)
                    last = tokens.pop()
                    at -= sizes[last]
                    token = self.shorter[last]
            tokens.append(token)
            at = end
        return tokens

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        if self.around is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join([np.uint32(self.special[s]).tobytes() if s in self.special else self._encode_plain(s)
                         for s in self.around.split(text)])

    def _encode_plain(self, text: str) -> bytes:
        words = [text[a:z] for _, (a, z) in self.splitter.pre_tokenize_str(text)] if NEWER.search(text) else PRE_TOKENS.findall(text)
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the place where each id's bytes start (and end)."""
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        places = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.offsets[ids] - places[:-1], lengths)
        source += np.arange(places[-1])
        return self.blob[source], places


def tokenizer_file(path: str | None = None) -> str:
    """The given file, or the byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.lru_cache(maxsize=2)
def _vocabulary(path: str) -> BytePairs:
    return BytePairs(path)


def encode(texts: list[str], path: str | None = None) -> list[np.ndarray]:
    """Token ids of each text."""
    return [np.frombuffer(_vocabulary(tokenizer_file(path)).encode(text), "<u4") for text in texts]


def decode(ids: np.ndarray, path: str | None = None) -> str:
    """The text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    return _vocabulary(tokenizer_file(path)).decode(np.asarray(ids, np.int64))[0].tobytes().decode("utf-8", "replace")


def round_trips(documents: DataFrame, path: str | None = None, with_ids: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if asked for, ``ids``.

    Each whole text is encoded and decoded again. A null text counts as empty and has no tokens.
    Repeated rows are encoded each for itself. ``path`` must be readable by all workers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Belongs to the task: workers are used again, and would hold the vocabulary and all words met during other work.
        pairs = None
        for batch in batches:
            pairs = pairs or BytePairs(tokenizer_file(path))
            for start, stop, _ in slices(batch.column(1)):
                encoded = [pairs.encode(text or "") for text in batch.column(1).slice(start, stop - start).to_pylist()]
                counts = np.array([len(ids) // 4 for ids in encoded])
                data, places = pairs.decode(np.frombuffer(b"".join(encoded), "<u4").astype(np.int64))
                bounds = places[np.concatenate([[0], np.cumsum(counts)])]
                decoded = [data[a:z].tobytes() for a, z in zip(bounds, bounds[1:])]
                columns = [batch.column(0).slice(start, stop - start), pa.array(counts, pa.int64()),
                           pa.array([hashlib.sha256(x).hexdigest() for x in encoded]),
                           pa.array([hashlib.sha256(x.decode("utf-8", "replace").encode()).hexdigest() for x in decoded])]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in encoded], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, schema)
