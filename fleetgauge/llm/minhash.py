"""Line similarity over character shingles: MinHash LSH for candidate generation and exact Jaccard for verification."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from fleetgauge.llm.batches import (
    lengths_to_offsets,
    to_code_points,
    decode_lowercase,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)

# Characters stripped from both ends of a line before comparison.
WHITESPACE_CHARS = " \t\r"

_EMPTY = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class LineSimilarity:
    """Lines are similar if the Jaccard similarity of their lowercased character shingles is at least ``threshold``.

    A line shorter than the shingle size counts as one shingle. With the default bands, a pair becomes a candidate with
    probability 0.9995 at similarity 0.8, 0.999996 at 0.85, and 0.000003 at 0.1. False positives only affect runtime,
    but grow quadratically with corpus size, so a much larger corpus needs more bands and more rows per band.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 32
    rows_per_band: int = 7

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Return one hash per signature band for each line."""
        signatures = self.signatures(lines)
        weighted = signatures * (mix64(np.arange(1, signatures.shape[1] + 1)) | 1)
        return mix64(
            weighted.reshape(len(lines), self.rows_per_band, self.bands).sum(axis=1)
        )

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute one-permutation MinHash signatures: hash each shingle once into a bin and keep each bin's minimum.

        An empty bin copies the first non-empty bin in its own probe sequence, which is the same for all lines
        (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
        """
        num_bins = self.bands * self.rows_per_band
        code_points, lengths = self._characters(lines)
        hashes = np.zeros(lengths.sum(), np.uint32)
        for offset in range(self.shingle_chars):
            hashes ^= code_points[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
        hashes *= np.uint32(0x85EBCA6B)
        hashes &= _EMPTY - 1
        self._repeat_last_shingles(hashes, lengths)
        min_hashes = np.full(len(lines) * num_bins, _EMPTY)
        flat_indices = np.repeat(np.arange(0, len(min_hashes), num_bins), lengths) + (
            (hashes >> 16) * num_bins >> 16
        )
        np.minimum.at(min_hashes, flat_indices, hashes)

        signatures = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY)
        bins = empty_indices % num_bins
        for probe_offsets in self._probing_steps:
            signatures[empty_indices] = probed_hashes = min_hashes.take(
                empty_indices + probe_offsets.take(bins)
            )
            if not len(unfilled := np.flatnonzero(probed_hashes == _EMPTY)):
                break
            empty_indices = empty_indices.take(unfilled)
            bins = bins.take(unfilled)
        return signatures.reshape(len(lines), num_bins)

    def similar_pairs(
        self, lines: pa.Array, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs (i, j) of all similar lines with i < j < stops[i], comparing shingles exactly.

        Lines with too many shingles unique to them in this batch cannot meet the threshold and are pruned up front.
        This handles templated lines, which fill a bucket without being similar, in linear time.
        """
        shingles, offsets = self._shingle_sets(lines)
        sizes = np.diff(offsets)
        is_shared = np.bincount(shingles) > 1
        is_candidate = (
            np.add.reduceat(is_shared[shingles], offsets[:-1], dtype=np.int32) / sizes
            >= self.threshold
        )
        indices = np.flatnonzero(is_candidate)
        shingles = shingles[is_candidate.repeat(sizes)]
        sizes = sizes[is_candidate]
        offsets = lengths_to_offsets(sizes)
        stops = np.searchsorted(indices, stops[indices])

        starts = np.arange(1, len(indices) + 1)
        num_comparisons = np.maximum(stops - starts, 0)
        intersection_sizes = [np.empty(0, np.int32)]
        in_probe = np.zeros(len(is_shared), bool)
        for i in np.flatnonzero(num_comparisons).tolist():
            probe_shingles = shingles[offsets[i] : offsets[i + 1]]
            candidate_offsets = offsets[i + 1 : stops[i] + 1]
            in_probe[probe_shingles] = True
            matches = in_probe[shingles[candidate_offsets[0] : candidate_offsets[-1]]]
            intersection_sizes.append(
                np.add.reduceat(
                    matches,
                    candidate_offsets[:-1] - candidate_offsets[0],
                    dtype=np.int32,
                )
            )
            in_probe[probe_shingles] = False
        left = lengths_to_parent_indices(num_comparisons)
        right = concat_ranges(starts, num_comparisons)
        intersection_sizes = np.concatenate(intersection_sizes)
        is_similar = (
            intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
            >= self.threshold
        )
        return indices[left[is_similar]], indices[right[is_similar]]

    @cached_property
    def _probing_steps(self) -> np.ndarray:
        """Relative probe offsets by attempt and bin. Each bin's probe sequence covers all bins."""
        num_bins = self.bands * self.rows_per_band
        return np.argsort(
            mix64(np.arange(num_bins**2)).reshape(num_bins, -1), axis=0
        ) - np.arange(num_bins)

    def _characters(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the lines' concatenated code points, padded for the last shingle, and each line's length."""
        texts = [
            text.strip(WHITESPACE_CHARS).ljust(self.shingle_chars, "\n")
            for text in decode_lowercase(lines)
        ]
        return to_code_points("".join([*texts, "\n" * self.shingle_chars])), np.array(
            [len(text) for text in texts]
        )

    def _shingle_sets(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's distinct shingles as dense, collision-free ids, along with the line offsets."""
        code_points, lengths = self._characters(lines)
        char_bits = int(code_points.max()).bit_length()
        shingle_bits = 63 - len(lines).bit_length()
        shingles = np.zeros(lengths.sum(), np.int64)
        used_bits = 0
        for offset in range(self.shingle_chars):
            if (
                used_bits + char_bits > shingle_bits
            ):  # Dictionary-encode the prefixes to free up bits.
                shingles, used_bits = (
                    _dictionary_encode(shingles),
                    len(shingles).bit_length(),
                )
            shingles <<= char_bits
            shingles |= code_points[offset : offset + len(shingles)]
            used_bits += char_bits
        self._repeat_last_shingles(shingles, lengths)
        line_prefixes = np.arange(len(lines) + 1) << shingle_bits
        shingles |= np.repeat(line_prefixes[:-1], lengths)
        shingles.sort()
        distinct = shingles[np.append(True, shingles[1:] != shingles[:-1])]
        return _dictionary_encode(
            distinct & ((1 << shingle_bits) - 1)
        ), np.searchsorted(distinct, line_prefixes)

    def _repeat_last_shingles(self, shingles: np.ndarray, lengths: np.ndarray) -> None:
        """Overwrite shingles that cross a line boundary with that line's last complete shingle."""
        last_indices = np.cumsum(lengths)[:, None] - self.shingle_chars
        shingles[last_indices + np.arange(1, self.shingle_chars)] = shingles[
            last_indices
        ]


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
