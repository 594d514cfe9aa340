"""A compressed FM-index over the texts of one shard, with vectorized search for query batches."""

from __future__ import annotations

import numpy as np

from dayloom.llm.arrays import run_start_mask, lengths_to_offsets


class _BitVector:
    """A packed bit vector that supports rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view(np.uint64)
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        lower_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & lower_mask
        )


class WaveletTree:
    """A weight-balanced wavelet tree that supports rank queries over a sequence of symbols.

    Each node splits its symbol range at the frequency-weighted median. Frequent symbols therefore
    have short paths, and the size of the tree is close to the entropy of the sequence.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self.smaller = lengths_to_offsets(np.bincount(symbols, minlength=alphabet))
        self._levels = []
        low = np.array([0])
        high = np.array([alphabet])
        node = np.zeros(len(symbols), np.int64)
        while len(low):
            median = np.searchsorted(
                self.smaller, (self.smaller[low] + self.smaller[high]) // 2
            )
            splits = np.clip(median, low + 1, high - 1)
            starts = lengths_to_offsets(self.smaller[high] - self.smaller[low])[:-1]
            low = np.ravel([low, splits], "F")
            high = np.ravel([splits, high], "F")
            is_internal = high - low > 1
            children = np.where(is_internal, np.cumsum(is_internal) - 1, -1)
            low, high = low[is_internal], high[is_internal]

            goes_right = symbols >= splits[node]
            bits = _BitVector(goes_right)
            self._levels.append(
                (bits, splits, starts, bits.ones_before(starts), children)
            )
            node = children[2 * node + goes_right]
            order = np.argsort(
                (node + 1).astype(np.min_scalar_type(len(low))), kind="stable"
            )
            order = order[np.count_nonzero(node < 0) :]
            symbols, node = symbols[order], node[order]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[j]` before `positions[i, j]`."""
        ranks = np.empty_like(positions)
        query_idx = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        for bits, splits, starts, ones_at_start, children in self._levels:
            ones = bits.ones_before(starts[node] + positions) - ones_at_start[node]
            goes_right = symbols >= splits[node]
            positions = np.where(goes_right, ones, positions - ones)
            node = children[2 * node + goes_right]
            if len(at_leaf := np.flatnonzero(node < 0)):
                ranks[:, query_idx[at_leaf]] = positions.take(at_leaf, axis=1)
                if not len(active := np.flatnonzero(node >= 0)):
                    break
                query_idx = query_idx[active]
                node = node[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return ranks


class FMIndex:
    """An FM-index of texts over symbols in `[0, alphabet)`, each tagged with a numeric owner id.

    Text `i` is `symbols[offsets[i]:offsets[i + 1]]`. Besides the Burrows-Wheeler transform, the
    index stores the longest common prefix (LCP) array, which lets a failed search fall back to a
    shorter match (Ohlebusch, Gog and Kügel, 2010), and a range-minimum tree of suffix owner ids.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        alphabet: int,
    ) -> None:
        text = np.insert(symbols.astype(np.int64) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet + 1)
        self._common = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
        next_smaller = len(text) - _previous_smaller(self._common[::-1])[::-1]
        self._enclosing = np.array(
            [_previous_smaller(self._common), next_smaller], np.int32
        )

        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        owner_ranks = owner_ranks.astype(np.min_scalar_type(len(self._owners)))
        self._least_owners = [
            np.repeat(owner_ranks, np.diff(offsets) + 1)[suffix_array]
        ]
        while len(min_owners := self._least_owners[-1]) > 1:
            self._least_owners.append(np.minimum(min_owners[:-1:2], min_owners[1::2]))

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each query position in texts with lower owner ids."""
        statistics = np.zeros(len(symbols), np.int64)
        start = offsets[:-1]
        pos = offsets[1:] - 1
        limit = np.searchsorted(self._owners, owners)
        length = np.zeros(len(pos), np.int64)
        bounds = np.stack([length, length + self._size])
        while len(active := np.flatnonzero(pos >= start)):
            if len(active) < len(pos):
                start = start[active]
                pos = pos[active]
                limit = limit[active]
                length = length[active]
                bounds = bounds.take(active, axis=1)
            symbol = symbols[pos] + 1
            extended = self._transform.smaller[symbol] + self._transform.rank(
                symbol, bounds
            )
            can_extend = self._has_lesser_owner(*extended, limit)

            lcp_idx = np.where(
                self._common[bounds[0]] >= self._common[bounds[1]], *bounds
            )
            should_advance = can_extend | (length == 0)
            bounds = np.where(
                can_extend, extended, self._enclosing.take(lcp_idx, axis=1)
            )
            statistics[pos] = length = np.where(
                can_extend, length + 1, self._common[lcp_idx]
            )
            pos = pos - should_advance
        return statistics

    def _has_lesser_owner(
        self, low: np.ndarray, high: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        found = np.zeros(len(low), bool)
        query_idx = np.arange(len(low))
        for min_owners in self._least_owners:
            if not len(active := np.flatnonzero((low < high) & ~found[query_idx])):
                break
            query_idx = query_idx[active]
            low = low[active]
            high = high[active]
            found[query_idx] = (
                np.minimum(min_owners[low], min_owners[high - 1]) < limit[query_idx]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and return it with its LCP array.

    Each 0 is a unique text terminator: it differs from every other symbol, including other 0s.
    """
    end_counts = np.cumsum(text == 0)
    rank = np.where(text == 0, end_counts - 1, text + end_counts[-1])
    ranks_by_level = []
    while True:
        keys = rank << 32 | np.roll(rank, -(1 << len(ranks_by_level)))
        ranks_by_level.append(rank.astype(np.int32))
        suffix_array = np.argsort(keys)
        is_new_key = run_start_mask(keys[suffix_array])
        if is_new_key.all():
            break
        rank[suffix_array] = np.cumsum(is_new_key)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. `values[0]` must be 0."""
    nearest = np.where(values > 0, np.arange(len(values)) - 1, 0)
    unresolved = np.flatnonzero(values)
    while len(
        unresolved := unresolved[values[nearest[unresolved]] >= values[unresolved]]
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
