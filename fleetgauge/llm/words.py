"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from fleetgauge.llm.batches import (
    lengths_to_offsets,
    to_code_points,
    decode_lowercase,
    lengths_to_parent_indices,
    mix64,
)

_HASH_BASE = 0x9E3779B97F4A7C15
# Kana and CJK unified ideographs, which are written without spaces.
_CJK_RANGE = slice(0x3040, 0xA000)
_SEPARATOR, _LETTER, _WORD = range(3)


class Words:
    """Words extracted from a binary text column: lowercased alphanumeric runs and individual CJK characters.

    ``bounds`` holds each text's offset in the flattened word sequence, and ``text_numbers`` each word's row index.
    """

    def __init__(self, column: pa.Array):
        texts = decode_lowercase(column)
        code_points = to_code_points(f" {' '.join(texts)} ")
        char_class_lookup = np.char.isalnum(
            np.arange(code_points.max() + 1, dtype="<u4").view("<U1")
        ).astype(np.uint8)
        char_class_lookup[_CJK_RANGE] *= _WORD
        char_classes = char_class_lookup[code_points]
        is_boundary = (char_classes[1:] != _LETTER) | (char_classes[:-1] != _LETTER)
        self._starts = np.flatnonzero(is_boundary & (char_classes[1:] != _SEPARATOR))
        self.lengths = (
            np.flatnonzero(is_boundary & (char_classes[:-1] != _SEPARATOR))
            - self._starts
        )
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.text_numbers = lengths_to_parent_indices(np.diff(self.bounds))
        # A word's polynomial hash is the difference of two prefix sums, normalized to position zero.
        self._sums = np.cumsum(
            code_points * _compute_powers(_HASH_BASE, len(code_points))
        )
        self._shifts = _compute_powers(pow(_HASH_BASE, -1, 1 << 64), len(code_points))[
            self._starts
        ]

    def hashes(self, max_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_chars`` characters if given."""
        lengths = (
            self.lengths if max_chars is None else np.minimum(self.lengths, max_chars)
        )
        return mix64(
            (self._sums[self._starts + lengths] - self._sums[self._starts])
            * self._shifts
        )


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
