"""Shingle sets and pairwise Jaccard similarity checks.

Shingles are represented by 64-bit hashes, so similarities are exact except for hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dayloom.llm.arrays import (
    run_start_mask,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
)

# Takes the left and right indices of candidate pairs and returns a boolean mask of the matches.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class RaggedSets(NamedTuple):
    """Variable-size sets in a flat array. Set `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of values in each set."""
        return np.diff(self.offsets)

    def sorted(self) -> RaggedSets:
        """Return a copy with each set sorted in ascending order and deduplicated."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = run_start_mask(values)
        is_first[self.offsets[self.offsets < len(values)]] = True
        duplicates_before = np.searchsorted(np.flatnonzero(~is_first), self.offsets)
        return RaggedSets(values[is_first], self.offsets - duplicates_before)

    def overlap(self, left: int, right: int) -> int:
        """Compute the intersection size of two sorted sets by merging them."""
        parts = [
            self.values[self.offsets[i] : self.offsets[i + 1]] for i in (left, right)
        ]
        merged = np.concatenate(parts)
        merged.sort(kind="stable")
        return np.count_nonzero(merged[1:] == merged[:-1])

    def bitmaps(self, bits_per_value: int) -> Bitmaps:
        """Build a bitmap per set, in which each value flips one bit. Widths are powers of two."""
        sizes = self.sizes()
        widths = 1 << bit_lengths(sizes * bits_per_value // 64)
        starts = lengths_to_offsets(widths)
        set_ids = lengths_to_run_ids(sizes)
        words = np.zeros(starts[-1], np.uint64)
        word_idx = starts[set_ids] + (
            (self.values >> 6).view(np.int64) & (widths - 1)[set_ids]
        )
        np.bitwise_xor.at(words, word_idx, np.uint64(1) << (self.values & 63))
        return Bitmaps(words, starts[:-1], widths, sizes)


class Bitmaps(NamedTuple):
    """Bitmap `i` spans `widths[i]` words from `starts[i]` and summarizes `sizes[i]` values."""

    words: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    sizes: np.ndarray

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a candidate mask that is False only for pairs that cannot meet the threshold.

        Shared values cancel out when two bitmaps are XORed, so their Hamming distance is a lower
        bound on the size of the sets' symmetric difference.
        """
        totals = self.sizes[left] + self.sizes[right]
        is_candidate = _meets_threshold(
            np.minimum(self.sizes[left], self.sizes[right]), totals, threshold
        )
        width_keys = self.widths[left] << 32 | self.widths[right]
        for width_key in np.unique(width_keys[is_candidate]):
            pairs = np.flatnonzero(is_candidate & (width_keys == width_key))
            width = min(self.widths[left[pairs[0]]], self.widths[right[pairs[0]]])
            diff_bits = self._folded(left[pairs], width) ^ self._folded(
                right[pairs], width
            )
            hamming = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
            is_candidate[pairs] = _meets_threshold(
                (totals[pairs] - hamming) // 2, totals[pairs], threshold
            )
        return is_candidate

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold the equal-width bitmaps at `rows` down to `width` words."""
        words = self.words[self.starts[rows, None] + np.arange(self.widths[rows[0]])]
        if words.shape[1] == width:
            return words
        return np.bitwise_xor.reduce(words.reshape(len(rows), -1, width), axis=1)


def build_shingles(symbols: np.ndarray, offsets: np.ndarray, width: int) -> RaggedSets:
    """Hash every `width`-gram of each sequence, without sorting or deduplicating.

    A sequence shorter than `width` yields one shingle, and an empty one yields none. Symbols must
    be nonzero, since 0 is used for padding.
    """
    lengths = np.diff(offsets)
    padding = np.maximum(width - lengths, 0) * (lengths > 0)
    if padding.any():
        symbols = np.insert(symbols, np.repeat(offsets[1:], padding), 0)
    lengths = lengths + padding
    counts = np.maximum(lengths - width + 1, 0)
    hashes = hash_ngrams(symbols, width)
    run_lengths = np.column_stack([counts, lengths - counts]).ravel()
    in_bounds = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    return RaggedSets(
        mix64(hashes[in_bounds[: len(hashes)]]), lengths_to_offsets(counts)
    )


def make_jaccard_predicate(sets: RaggedSets, threshold: Fraction) -> PairPredicate:
    """Build a predicate that matches pairs of sorted sets with Jaccard similarity >= `threshold`.

    A bitmap prefilter avoids computing most intersections.
    """
    bitmaps = sets.bitmaps(bits_per_value=8)

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = bitmaps.may_link(left, right, threshold)
        left, right = left[is_match], right[is_match]
        overlaps = np.fromiter(
            map(sets.overlap, left.tolist(), right.tolist()), np.int64
        )
        is_match[is_match] = _meets_threshold(
            overlaps, bitmaps.sizes[left] + bitmaps.sizes[right], threshold
        )
        return is_match

    return match_pairs


def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold to its intended exact fraction, so pairs exactly at it still match."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def bit_lengths(numbers: np.ndarray) -> np.ndarray:
    """Return the bit length of each number (0 for 0)."""
    return np.frexp(numbers)[1].astype(np.int64)


def _meets_threshold(
    overlaps: np.ndarray, totals: np.ndarray, threshold: Fraction
) -> np.ndarray:
    union_sizes = np.maximum(totals - overlaps, 1)
    return overlaps * threshold.denominator >= union_sizes * threshold.numerator
