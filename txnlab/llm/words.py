"""Vectorized character classification and word tokenization for batches of texts."""

from __future__ import annotations

import sys
import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np

from txnlab.llm.arrays import mix64, lengths_to_offsets, get_parent_indices

# Unicode assigns no letters, digits or punctuation beyond its first four planes.
_CODE_POINT_LIMIT = 4 << 16


class CharKind(IntEnum):
    """Character class. Uncased letters are classified as lowercase."""

    SYMBOL = 0
    SPACE = 1
    PUNCTUATION = 2
    DIGIT = 3
    MARK = 4
    LOWER = 5
    UPPER = 6


def _classify_character(character: str) -> CharKind:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return CharKind.UPPER
    return (
        CharKind.SPACE
        if character.isspace()
        else _KIND_BY_CATEGORY.get(category[0], CharKind.SYMBOL)
    )


_KIND_BY_CATEGORY = {
    "L": CharKind.LOWER,
    "M": CharKind.MARK,
    "N": CharKind.DIGIT,
    "P": CharKind.PUNCTUATION,
}


@cache
def kinds() -> np.ndarray:
    """Return a lookup table from code point to ``CharKind``."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    table[:_CODE_POINT_LIMIT] = np.frombuffer(
        bytes(map(_classify_character, map(chr, range(_CODE_POINT_LIMIT)))), np.uint8
    )
    return table


@cache
def folded_alphabet(least: CharKind = CharKind.DIGIT) -> np.ndarray:
    """Return a lookup table that lowercases characters of kind >= ``least`` and maps others to 0."""
    table = np.where(
        kinds() >= least, np.arange(len(kinds()), dtype=np.uint32), np.uint32(0)
    )
    uppercase_codes = np.flatnonzero(kinds() == CharKind.UPPER)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


@cache
def ascii_alphabet() -> np.ndarray:
    """Return a lookup table that maps ASCII whitespace to 0 and case-folds A-Z.

    All other characters remain distinct.
    """
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[list(b" \t\n\v\f\r")] = 0
    return table


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of code points, padding each with a newline at both ends."""
    joined = "".join(f"\n{text}\n" for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(np.array([len(text) + 2 for text in texts]))


class TokenizedTexts:
    """Texts tokenized into words: maximal runs of characters that ``alphabet`` does not map to 0.

    By default, words consist of lowercased letters and digits. ``offsets`` delimits the words of
    each text, and ``owners`` holds the text index of each word.
    """

    def __init__(self, texts: list[str], alphabet: np.ndarray | None = None) -> None:
        codes, self._text_starts = to_code_points(texts)
        normalized_codes = (folded_alphabet() if alphabet is None else alphabet).take(
            codes
        )
        is_word_char = normalized_codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.owners = get_parent_indices(self.offsets)
        # A word's hash is the sum of the hashes of its (position, character) pairs, so a single
        # cumulative sum gives the hash of any word or word prefix.
        anchors = np.concatenate([[0], self._starts])
        positions = np.arange(len(codes)) - np.repeat(
            anchors, np.diff(anchors, append=len(codes))
        )
        positions <<= 32
        positions |= normalized_codes
        self._sums = np.cumsum(mix64(positions))

    def hashes(self, max_letters: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_letters`` characters."""
        ends = (
            np.minimum(self._ends, self._starts + max_letters)
            if max_letters
            else self._ends
        )
        return self._sums[ends - 1] - self._sums[self._starts - 1]

    def spans(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[start, end)`` code point offsets of the given words within their texts."""
        text_starts = self._text_starts[self.owners[word_indices]] + 1
        return (
            self._starts[word_indices] - text_starts,
            self._ends[word_indices] - text_starts,
        )
