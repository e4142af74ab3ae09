"""A compressed FM-index over one shard of word sequences (Ferragina and Manzini 2005).

All methods are vectorized so that thousands of searches run as a single batch.
"""

import numpy as np

from lumatile.llm.arrays import lengths_to_offsets, parent_indices


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self.words))
        self._below = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masked_words = self.words.take(word_indices) & self._below.take(positions & 63)
        return self._before.take(word_indices) + np.bitwise_count(masked_words)


class WaveletTree:
    """A weight-balanced wavelet tree that stores a sequence in space close to its entropy.

    The sequence must contain at least two distinct symbols. Each node splits its symbol range at
    the median occurrence, so frequent symbols have short paths. A node's id is the first symbol of
    its right subtree, and id 0 denotes a leaf.
    """

    def __init__(self, sequence: np.ndarray):
        self._smaller = cum_counts = lengths_to_offsets(np.bincount(sequence))
        n_symbols = len(cum_counts) - 1
        self._children = np.zeros(2 * n_symbols, np.int64)
        bit_offsets, min_symbols = np.zeros((2, n_symbols), np.int64)
        node_ids = np.zeros(len(sequence), np.int64)
        low, high, child_slots = np.array([0]), np.array([n_symbols]), np.array([0])
        levels, n_bits = [], 0
        while len(low):
            medians = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            )
            nodes = np.clip(medians, low + 1, high - 1)
            self._children[child_slots] = nodes
            node_ids = self._children.take(node_ids)
            non_leaf = np.flatnonzero(node_ids)
            sequence = sequence.take(non_leaf)
            node_ids = node_ids.take(non_leaf)

            bit_offsets[nodes] = (
                n_bits + lengths_to_offsets(cum_counts[high] - cum_counts[low])[:-1]
            )
            min_symbols[nodes] = low
            levels.append(is_right := sequence >= node_ids)
            n_bits += len(is_right)

            # The next level stores all left children, followed by all right children.
            order = np.concatenate(
                [np.flatnonzero(~is_right), np.flatnonzero(is_right)]
            )
            sequence = sequence.take(order)
            node_ids = (2 * node_ids + is_right).take(order)
            low, high = np.concatenate([low, nodes]), np.concatenate([nodes, high])
            child_slots = np.concatenate([2 * nodes, 2 * nodes + 1])
            low, high, child_slots = (
                column[high - low > 1] for column in (low, high, child_slots)
            )

        self.bits = RankBitVector(np.concatenate(levels))
        self._shift = bit_offsets - cum_counts[min_symbols]
        self._skipped = self.bits.ones_before(bit_offsets)

    def last_to_first(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Apply the LF mapping to both bounds: count of smaller symbols + rank(symbol, bound)."""
        mapped = np.empty_like(bounds)
        pending = np.arange(len(symbols))
        nodes = np.full(len(symbols), self._children[0])
        while len(pending):
            ranks = self.bits.ones_before(bounds + self._shift.take(nodes))
            ranks -= self._skipped.take(nodes)
            is_right = symbols >= nodes
            bounds = np.where(
                is_right, ranks + self._smaller.take(nodes), bounds - ranks
            )
            nodes = self._children.take(2 * nodes + is_right)
            if not nodes.all():
                done, active = np.flatnonzero(nodes == 0), np.flatnonzero(nodes)
                mapped[:, pending.take(done)] = bounds.take(done, axis=1)
                pending, nodes, symbols = (
                    a.take(active) for a in (pending, nodes, symbols)
                )
                bounds = bounds.take(active, axis=1)
        return mapped


class FMIndex:
    """An FM-index over sequences of zero-based symbols; `copies` is each sequence's multiplicity.

    Stores the Burrows-Wheeler transform as a wavelet tree, along with the longest common prefix
    (LCP) array. The original sequences and the suffix array are not retained.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        n_sequences = len(offsets) - 1
        # Terminate each sequence with a unique sentinel so that matches cannot span sequences.
        terminated = np.insert(
            symbols + n_sequences, offsets[1:], np.arange(n_sequences)
        )
        suffix_array, self._common = _build_suffix_and_lcp_arrays(terminated)
        self.transform = WaveletTree(
            np.maximum(terminated[suffix_array - 1] - n_sequences + 1, 0)
        )
        sequence_ids = parent_indices(offsets + np.arange(n_sequences + 1))
        self._copies_before = lengths_to_offsets(copies[sequence_ids[suffix_array]])
        self._enclosing = np.stack(
            [_find_nearest_smaller(self._common, side) for side in (-1, 1)]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        min_count: int = 1,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the longest match length from each position with at least `min_count` occurrences.

        Lengths below `min_length` are reported as 0. Each sequence is matched by backward search.
        When a match cannot be extended to the left, it is shortened from the right to its parent
        LCP interval and the extension is retried (Ohlebusch, Gog and Kuegel 2010).
        """
        statistics = np.zeros(len(symbols), np.int64)
        starts, positions = offsets[:-1], offsets[1:] - 1
        lengths = np.zeros(len(positions), np.int64)
        intervals = self._enclosing.take(lengths, axis=1).astype(np.int64)
        while len(
            active := np.flatnonzero(
                positions - starts >= np.maximum(min_length - lengths - 1, 0)
            )
        ):
            starts = starts.take(active)
            positions = positions.take(active)
            lengths = lengths.take(active)
            intervals = intervals.take(active, axis=1)
            extended = self.transform.last_to_first(
                symbols.take(positions) + 1, intervals
            )
            start_counts, end_counts = self._copies_before.take(extended)
            can_extend = end_counts - start_counts >= min_count
            statistics[positions[can_extend]] = lengths[can_extend] + 1

            start_lcp, end_lcp = self._common.take(intervals)
            boundary = np.where(start_lcp > end_lcp, *intervals)
            positions = positions - (can_extend | (lengths == 0))
            lengths = np.where(can_extend, lengths + 1, self._common.take(boundary))
            intervals = np.where(
                can_extend, extended, self._enclosing.take(boundary, axis=1)
            )
        return np.where(statistics >= min_length, statistics, 0)


def _build_suffix_and_lcp_arrays(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with the LCP array.

    The last symbol must be unique. Each LCP entry compares a suffix with its predecessor, and the
    array is padded with a 0 at both ends.
    """
    ranks_by_round, all_distinct = [], False
    while not all_distinct:
        span = 1 << len(ranks_by_round)
        ranks_by_round.append(ranks.astype(np.int32))
        keys = ranks << 32
        keys[:-span] += ranks[span:]
        suffix_array = np.argsort(keys)
        is_new_rank = np.diff(keys.take(suffix_array)) != 0
        ranks = np.empty_like(ranks)
        ranks[suffix_array] = lengths_to_offsets(is_new_rank)
        all_distinct = is_new_rank.all()

    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    for power, ranks in reversed(list(enumerate(ranks_by_round))):
        lcp += (
            ranks.take(suffix_array[:-1] + lcp) == ranks.take(suffix_array[1:] + lcp)
        ) << power
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max()))


def _find_nearest_smaller(values: np.ndarray, side: int) -> np.ndarray:
    """Return the index of each element's previous (`side=-1`) or next (`side=1`) smaller value.

    Zeros map to the first or last index, respectively.
    """
    nearest = np.arange(len(values)) + side
    nearest[values == 0] = 0 if side < 0 else len(values) - 1
    pending = np.flatnonzero(values)
    while len(
        pending := pending[values.take(nearest.take(pending)) >= values.take(pending)]
    ):
        nearest[pending] = nearest.take(nearest.take(pending))
    return nearest.astype(np.int32)
