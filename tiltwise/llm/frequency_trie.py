"""A trie keyed by character frequencies, for finding word pairs at edit distance 1.

Code points are bucketed into 16 groups, and a word's *frequency vector* holds its count in each
group, modulo 8. Level i of the trie branches on count i. An edit increments at most one count and
decrements at most one, so a depth-first search with a budget of one surplus and one deficit reaches
the leaves of all words one edit away. A pair is searched only from the word with the lower value at
the first differing count, so it is found once, and never from the longer word.

Vectors are packed into integers with the first count in the most significant bits, so sorting them
gives trie order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiltwise.llm.text import (
    code_points,
    segment_offsets,
    segment_indices,
    segment_sums,
)

N_GROUPS, _COUNT_BITS = 16, 3
_N_COUNTS = 1 << _COUNT_BITS
_SHIFTS = _COUNT_BITS * np.arange(N_GROUPS - 1, -1, -1)

# Fibonacci hashing: an odd multiplier near 2**64 / golden ratio spreads values over all bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEARCHED_AT_ONCE = 1 << 17
_CODES_AT_ONCE = 1 << 20

# Maps (level, query rows, current nodes, target counts) to the remaining rows and their next nodes.
TraversalStep = Callable[
    [int, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True, eq=False)
class Spellings:
    """Words as a flat code point array: word ``i`` spans ``lengths[i]`` from ``starts[i]``."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spellings":
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        return cls(code_points(joined), segment_offsets(lengths)[:-1], lengths)

    def vectors(self) -> np.ndarray:
        n_bins = N_GROUPS * len(self.lengths)
        bins = (
            np.arange(0, n_bins, N_GROUPS).repeat(self.lengths) + self.codes % N_GROUPS
        )
        counts = np.bincount(bins, minlength=n_bins).reshape(-1, N_GROUPS)
        return (counts % _N_COUNTS << _SHIFTS).sum(axis=1)

    def halves(self) -> np.ndarray:
        """Hash each word's prefix and suffix halves. A single edit leaves at least one intact.

        The first two rows split the word at its actual length. The last two use the half lengths
        of a word that is one character shorter.
        """
        hashes = []
        for lengths in (self.lengths, (self.lengths - 1).clip(0)):
            prefix_lens = lengths // 2
            suffix_lens = lengths - lengths // 2
            for side, (offset, sizes) in enumerate(
                [(0, prefix_lens), (self.lengths - suffix_lens, suffix_lens)]
            ):
                codes = self.codes[segment_indices(self.starts + offset, sizes)]
                sums = segment_sums(
                    _mix_hash(segment_indices(0, sizes) << 21 | codes),
                    segment_offsets(sizes),
                )
                hashes.append(_mix_hash(sums + _mix_hash(-2 * lengths - side)))
        return np.array(hashes).view(np.int64)

    def are_near(self, short: np.ndarray, long: np.ndarray) -> np.ndarray:
        """Check if one substitution or insertion turns each ``short`` word into its ``long`` word.

        The words must share a prefix before the edit and a suffix after it.
        """
        lengths = self.lengths[short]
        length_diff = self.lengths[long] - lengths
        offsets = segment_offsets(lengths)
        short_codes = self.codes[segment_indices(self.starts[short], lengths)]
        long_idx = segment_indices(self.starts[long], lengths)
        is_mismatch = short_codes != self.codes.take(long_idx, mode="clip")
        cum_mismatches = segment_offsets(is_mismatch)
        is_past_edit = cum_mismatches[1:] > cum_mismatches[offsets[:-1]].repeat(lengths)
        is_suffix_mismatch = is_past_edit & (
            short_codes != self.codes.take(long_idx + 1, mode="clip")
        )
        is_insertion = (length_diff == 1) & (
            segment_sums(is_suffix_mismatch, offsets) == 0
        )
        return is_insertion | (length_diff == 0) & (
            np.diff(cum_mismatches[offsets]) == 1
        )


class FrequencyTrie:
    """A frequency trie over distinct ``words``, which must be sorted in code point order.

    A leaf can hold any number of anagrams, so its words are indexed by their four half hashes, and
    a search verifies only the candidates that share one with the query. ``is_indexed`` is a mask of
    the hashes to index, with one row per half.
    """

    def __init__(self, words: Spellings, is_indexed: np.ndarray):
        self._words = words
        self._vectors = words.vectors()
        self._halves = words.halves()
        half_ids, word_ids = np.nonzero(is_indexed)
        # Per level, each node's bitmask of counts that have a child, and its first child's index.
        self._levels = []
        prefixes, leaves = np.unique(self._vectors[word_ids], return_inverse=True)
        for _ in range(N_GROUPS):
            bits = (1 << prefixes % _N_COUNTS).astype(np.uint8)
            prefixes, first_child = np.unique(
                prefixes >> _COUNT_BITS, return_index=True
            )
            self._levels.insert(
                0, (np.bitwise_or.reduceat(bits, first_child), first_child)
            )
        keys = _leaf_keys(leaves, self._halves[half_ids, word_ids])
        order = np.argsort(keys)
        self._keys, self._firsts = np.unique(keys[order], return_index=True)
        self._n_filed = np.diff(self._firsts, append=len(keys))
        self._filed = np.array([half_ids, word_ids])[:, order]

    def near(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query word, indexed word) pairs at edit distance 1, each pair once."""
        order = np.argsort(self._vectors)
        for rows in np.array_split(order, len(order) // _SEARCHED_AT_ONCE + 1):
            for matched, leaves in _search(self._vectors[rows], self._children):
                pairs = self._sharing_a_half(rows[matched], leaves)
                n_batches = self._words.lengths[pairs[0]].sum() // _CODES_AT_ONCE + 1
                for short, long in np.array_split(pairs, n_batches, axis=1):
                    is_near = self._words.are_near(short, long)
                    yield short[is_near], long[is_near]

    def _sharing_a_half(self, rows: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        keys = _leaf_keys(leaves, self._halves[:2, rows]).ravel()
        key_idx = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        hits = np.flatnonzero(self._keys[key_idx] == keys)
        n_entries = self._n_filed[key_idx[hits]]
        sides, queries = np.divmod(hits.repeat(n_entries), len(rows))
        half_ids, candidates = self._filed[
            :, segment_indices(self._firsts[key_idx[hits]], n_entries)
        ]
        queries = rows[queries]
        lengths = self._words.lengths
        keep = half_ids == sides + 2 * (lengths[candidates] - lengths[queries])
        # If both halves match, keep only the prefix match to avoid a duplicate pair.
        keep &= (sides == 0) | (
            self._halves[0, queries] != self._halves[half_ids - sides, candidates]
        )
        # Words with equal vectors match in both directions, so emit only from the lower index.
        keep &= (self._vectors[queries] != self._vectors[candidates]) | (
            queries < candidates
        )
        return np.array([queries[keep], candidates[keep]])

    def _children(
        self, level: int, rows: np.ndarray, nodes: np.ndarray, counts: np.ndarray
    ):
        masks, first_child = self._levels[level]
        masks = masks.take(nodes)
        bits = np.uint8(1) << counts
        active = np.flatnonzero(masks & bits != 0)
        child_rank = np.bitwise_count(masks & (bits - 1)).take(active)
        return rows.take(active), first_child.take(nodes.take(active)) + child_rank


@dataclass(frozen=True, eq=False)
class TriePartitioner:
    """Range partitioner for the trie. The sorted ``vectors`` and their ``halves`` give the lower
    bound of each partition after the first, so a skewed leaf can span many partitions.
    """

    vectors: np.ndarray
    halves: np.ndarray

    def holding(self, vectors: np.ndarray, halves: np.ndarray) -> np.ndarray:
        partition_ids = np.searchsorted(self.vectors, vectors)
        is_split_leaf = partition_ids < np.searchsorted(self.vectors, vectors, "right")
        keys = np.rec.fromarrays([vectors[is_split_leaf], halves[is_split_leaf]])
        boundaries = np.rec.fromarrays([self.vectors, self.halves])
        partition_ids[is_split_leaf] = np.searchsorted(boundaries, keys, "right")
        return partition_ids

    def entered(
        self, vectors: np.ndarray, halves: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return batches of (rows, partition ids) for the partitions each word's search visits.

        The search descends the trie only until a node's subtree lies within a single partition.
        """
        visits = []

        def descend(
            level: int, rows: np.ndarray, prefixes: np.ndarray, counts: np.ndarray
        ):
            prefixes = prefixes << _COUNT_BITS | counts
            first, last = np.searchsorted(
                self.vectors, [prefixes, prefixes + 1] << _SHIFTS[level]
            )
            visits.append((rows[first == last], first[first == last]))
            return rows[first < last], prefixes[first < last]

        for rows, leaves in _search(vectors, descend):
            visits += [(rows, self.holding(leaves, half[rows])) for half in halves[:2]]
        return visits


def _search(
    vectors: np.ndarray, step: TraversalStep
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run a vectorized depth-first search, yielding the rows and leaves that end each path."""
    counts = (vectors >> _SHIFTS[:, None]).astype(np.uint8)
    stack = [(0, np.arange(len(vectors)), np.zeros(len(vectors), np.int64), 1, 1)]
    while stack:
        level, rows, nodes, surplus, deficit = stack.pop()
        if level == N_GROUPS:
            yield rows, nodes
            continue
        transitions = [(0, surplus, deficit)]
        query_counts = counts[level].take(rows)
        if surplus or deficit:
            transitions.append((1, 0, deficit) if surplus else (_N_COUNTS - 1, 0, 0))
        for delta, *budget in transitions:
            next_rows, children = step(
                level, rows, nodes, (query_counts + delta) % _N_COUNTS
            )
            if len(next_rows):
                stack.append((level + 1, next_rows, children, *budget))


def _leaf_keys(leaves: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """Pack leaf ids and half hashes into keys, with the leaf in the high bits for locality."""
    return leaves << 32 | halves >> 32 & 0xFFFFFFFF


def _mix_hash(values: np.ndarray) -> np.ndarray:
    bits = (values.astype(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIER
    return (bits ^ bits >> np.uint64(32)) * _HASH_MULTIPLIER
