"""Encoding texts with the tokenizers library, each distinct piece once.

A space followed by a visible character always begins a new pre-token, so the ids of a text are
the ids of its pieces in a row, and most pieces of a corpus are words seen before. Letters and
the sign after them are never in one pre-token either, so a word is encoded once whatever
punctuation follows it.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Spaces that may not begin a pre-token: before other white space or at the end.
IRREGULAR = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)"
CUT = re.compile(r" (?=\S)")
# Letters, in every version of Unicode, up to an ASCII character that is none.
WORD = r"^(?P<word>[A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<tail>[\x00-@\[-`{-\x7f](?s:.*))\z"
MAX_WORDS = 1_000_000  # a memory bound for each worker; what is forgotten is encoded again


def _places(later: pa.BooleanArray) -> np.ndarray:
    """Where each item is once those marked have been moved behind the others."""
    return np.argsort(np.argsort(later.to_numpy(zero_copy_only=False), kind="stable"))


class PieceEncoder:
    """Ids of whole texts by a byte-level BPE tokenizer, without added special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.known, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())  # words without the space before them

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[pa.Buffer, np.ndarray]:
        """Ids of all texts in a row, each text followed by the end id, and the number of ids of each.

        Ids are little-endian integers of the smallest width that holds them; null counts as empty.
        """
        pieces = self._cut(texts.fill_null(""))
        counts = pieces.value_lengths().to_numpy()
        ends, flat = np.cumsum(counts), pieces.flatten()
        first = np.zeros(len(flat), bool)
        first[ends - counts] = True
        later = flat.filter(pa.array(~first)).dictionary_encode()
        end = pa.array([np.array([end_id], self.dtype).tobytes()], pa.large_binary())
        ids = [self._after_space(later.dictionary.cast(pa.string())), self._whole(flat.filter(pa.array(first)).to_pylist()), end]
        codes = np.empty(len(flat), np.int64)
        codes[~first] = later.indices.to_numpy()
        codes[first] = len(ids[0]) + np.arange(len(texts))
        joined = pa.concat_arrays(ids).take(pa.array(np.insert(codes, ends, len(ids[0]) + len(texts))))
        _, offsets, data = joined.buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])]
        return data.slice(0, int(bounds[-1])), np.diff(bounds) // self.dtype.itemsize

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """Each text's pieces without the space before them; a text with a special token is left whole."""
        whole = functools.reduce(pc.or_, (pc.match_substring(texts, s) for s in self.special), pa.array(np.zeros(len(texts), bool)))
        odd = pc.or_(whole, pc.match_substring_regex(texts, IRREGULAR))
        plain = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
        if not pc.any(odd).as_py():
            return plain
        others = [[text] if special else CUT.split(text) for text, special in zip(texts.filter(odd).to_pylist(), whole.filter(odd).to_pylist(), strict=True)]
        return pa.concat_arrays([plain, pa.array(others, plain.type)]).take(pa.array(_places(odd)))

    def _whole(self, texts: list[str]) -> pa.LargeBinaryArray:
        return pa.array([np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], pa.large_binary())

    def _after_space(self, pieces: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of each piece with a space before it."""
        cut = pc.extract_regex(pieces, WORD)
        words = pc.coalesce(pc.struct_field(cut, "word"), pieces).dictionary_encode()
        tails = pc.fill_null(pc.struct_field(cut, "tail"), "").dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices), self._whole(tails.dictionary.to_pylist()).take(tails.indices)
        return pc.binary_join_element_wise(*ids, pa.scalar(b"", pa.large_binary()))

    def _words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of each distinct word with a space before it, remembered for the next texts."""
        places = pc.fill_null(pc.index_in(words, self.known), -1).to_numpy().copy()
        new = words.filter(pa.array(places < 0))
        inner = pc.match_substring(new, " ")
        simple, others = new.filter(pc.invert(inner)), new.filter(inner)
        places[places < 0] = len(self.known) + _places(inner)
        self.known = pa.concat_arrays([self.known, simple, others])
        self.ids = pa.concat_arrays([self.ids, self._joined(simple), self._whole([" " + p for p in others.to_pylist()])])
        found = self.ids.take(pa.array(places))
        if len(self.known) > MAX_WORDS:
            self.known, self.ids = words, found
        return found

    def _joined(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """Encode words in a few texts; each begins at a token that starts with a space."""
        bounds = pa.array([*range(0, len(words), 4096), len(words)], pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ").to_pylist()
        encoded = (self.tokenizer.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids for text in texts)
        ids = np.concatenate([np.zeros(0, self.dtype), *(np.array(ids, self.dtype) for ids in encoded)])
        at = np.append(np.flatnonzero(self.spaced[ids]), len(ids))
        if len(at) != len(words) + 1:
            raise ValueError("the tokenizer does not begin a new token at each space")
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(at * self.dtype.itemsize), pa.py_buffer(ids)])


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)
