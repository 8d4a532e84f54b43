"""Vectorized tokenization of texts into words and character n-grams, as arrays of 64-bit hashes.

A character table maps code points to code points. It folds case and replaces every word
separator with a space.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from offerrank.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    slice_by_size,
    mix,
    run_offsets,
)

_SPACE = ord(" ")
# Small enough to limit a task's arrays to tens of megabytes.
TEXT_CHUNK_BYTES = 1_000_000
# Per-row overhead, so chunks of very short texts are also bounded in size.
_BYTES_PER_ROW = 500


@cache
def ascii_folded() -> np.ndarray:
    """Return a character table that splits on ASCII whitespace and lowercases only A to Z."""
    char_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    char_table[ord("\t") : ord("\r") + 1] = _SPACE
    char_table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    return char_table


@cache
def non_blanks() -> np.ndarray:
    """Return a character table that lowercases and splits on any Unicode whitespace."""
    return _build_char_table(lambda char: not char.isspace())


@cache
def letters() -> np.ndarray:
    """Return a character table that lowercases and keeps only letters and combining marks."""
    return _build_char_table(lambda char: unicodedata.category(char)[0] in "LM")


@cache
def letters_and_digits() -> np.ndarray:
    """Return a character table like `letters` that also treats digits as word characters."""
    return _build_char_table(lambda char: unicodedata.category(char)[0] in "LMN")


def _build_char_table(is_word_char: Callable[[str], bool]) -> np.ndarray:
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if is_word_char(char) else _SPACE for char in chars),
        np.uint32,
    )


@lru_cache(maxsize=1)
def _hash_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `count` powers of the hash base and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN_GAMMA)), np.cumprod(np.full(count, inverse))


class TokenizedTexts:
    """The words of a batch of texts, in order. `per_text` holds the word count of each text."""

    def __init__(self, texts: Sequence[str], char_table: np.ndarray):
        self._chars = char_table.take(
            np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
        )
        boundaries = np.flatnonzero(np.diff(self._chars != _SPACE)) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self.per_text = np.diff(
            np.searchsorted(
                self._starts, run_offsets([len(text) + 1 for text in texts])
            )
        )

        # Prefix sums of a polynomial hash allow any span to be hashed in constant time.
        n_chars = len(self._chars)
        powers, self._inverse_powers = _hash_base_powers(
            max(n_chars, 2 * TEXT_CHUNK_BYTES)
        )
        self._sums = np.zeros(n_chars + 1, np.uint64)
        np.cumsum(powers[:n_chars] * self._chars, out=self._sums[1:])

    def hashes(self) -> np.ndarray:
        return self._span_hashes(self._starts, self._ends)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unique word hashes, the index of one occurrence of each, and every word's index into the hashes."""
        codes, hashes = pd.factorize(self.hashes())
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        return hashes, word_indices, codes

    def grams(
        self, word_indices: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return character n-gram hashes and per-word counts for the given words, padded with a space on each side."""
        counts = np.maximum(
            self._ends[word_indices] - self._starts[word_indices] + 3 - ngram_size, 0
        )
        starts = concat_ranges(self._starts[word_indices] - 1, counts)
        return self._span_hashes(starts, starts + ngram_size), counts

    def spelled(self, word_indices: np.ndarray) -> list[str]:
        """Return the words at `word_indices` as strings, normalized by the character table."""
        starts = self._starts[word_indices]
        chars = self._chars[
            concat_ranges(starts, self._ends[word_indices] - starts + 1)
        ]
        return chars.tobytes().decode("utf-32-le").split(" ")[:-1]

    def _span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomials = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return mix(polynomials * GOLDEN_GAMMA + (ends - starts).view(np.uint64))


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, texts) chunks of about one megabyte, without splitting any text."""
    for row_slice in slice_by_size(
        byte_lengths(texts) + _BYTES_PER_ROW, TEXT_CHUNK_BYTES
    ):
        yield row_slice, as_strings(texts[row_slice])


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def as_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to the replacement character."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
