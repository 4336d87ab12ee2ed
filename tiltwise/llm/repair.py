"""Re-Pair grammar compression (Larsson and Moffat, 2000) for the token ids of one shard.

Frequent pairs of adjacent symbols are replaced by new symbols until no frequent pair remains. Each
iteration replaces all pairs with a count near the maximum in one batch. When two pairs overlap,
the more frequent one takes priority, as it would with sequential replacement.
"""

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tiltwise.llm.text import segment_offsets

# Each iteration replaces the pairs whose count is within this factor of the previous threshold.
_LIMIT_STEP = 128
_MATCHING_PASSES = 3
# Odd multiplier near 2**64 divided by the golden ratio, used to break count ties pseudorandomly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Header of a bit-packed array: the value count and the bit width.
_HEADER_FORMAT = "<QB"


@dataclass(frozen=True, eq=False)
class Grammar:
    """A grammar-compressed sequence of token ids, stored as ``symbols``.

    Symbols below ``n_terminals`` are token ids. Nonterminal ``n_terminals + i`` expands to the
    pair ``rules[i]``, and ultimately to ``lengths[i]`` token ids.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, doc_ends: np.ndarray, min_count: int) -> "Grammar":
        """Compress ``ids``, creating only rules that are used at least ``min_count`` times.

        ``doc_ends`` holds the exclusive end offset of each document. Documents must be non-empty,
        and no rule crosses a document boundary.
        """
        if min_count < 2:
            raise ValueError("A rule must be used at least twice.")
        n_terminals = n_symbols = int(ids.max(initial=0)) + 1
        sequence = ids.astype("<u4")
        is_kept = np.ones(len(ids), bool)
        # A rare pair can never become frequent, so each iteration scans only the remaining pairs.
        positions = np.arange(len(ids))
        is_candidate = np.ones(len(ids), bool)
        is_candidate[doc_ends - 1] = is_candidate[-1:] = False
        rules = [np.empty((0, 2), "<u4")]
        lengths = np.ones(n_terminals, np.int64)
        threshold = len(ids)
        while is_candidate.any():
            ranks, pairs, threshold = _rank_pairs(
                sequence.take(positions), is_candidate, threshold, min_count
            )
            pair_starts = _select_non_overlapping_pairs(ranks)
            pair_ids = ranks.take(pair_starts) - 1
            is_used = np.bincount(pair_ids, minlength=len(pairs)) >= min_count
            if not is_used.any():
                break
            pair_starts, pair_ids = (
                array.compress(is_used.take(pair_ids))
                for array in (pair_starts, pair_ids)
            )
            sequence[positions.take(pair_starts)] = (
                n_symbols - 1 + is_used.cumsum()
            ).take(pair_ids)
            is_kept[positions.take(pair_starts + 1)] = False
            rules.append(pairs[is_used])
            lengths = np.concatenate([lengths, lengths.take(rules[-1]).sum(axis=1)])
            n_symbols += len(rules[-1])

            is_candidate = ranks >= 0
            is_candidate[pair_starts] = is_candidate.take(pair_starts + 1)
            is_active = is_candidate | np.roll(is_candidate, 1)
            is_active[pair_starts + 1] = False
            positions = positions.compress(is_active)
            is_candidate = is_candidate.compress(is_active)
        symbols = sequence.compress(is_kept)
        return cls(n_terminals, np.concatenate(rules), lengths[n_terminals:], symbols)

    @classmethod
    def unpack(
        cls, n_terminals: int, rules: bytes, lengths: bytes, symbols: bytes
    ) -> "Grammar":
        rules, lengths, symbols = map(_unpack_bits, (rules, lengths, symbols))
        return cls(n_terminals, rules.reshape(-1, 2), lengths, symbols)

    def pack(self) -> tuple[int, bytes, bytes, bytes]:
        """Serialize the four fields, bit-packing each array to the width of its largest value."""
        return self.n_terminals, *map(
            _pack_bits, (self.rules.ravel(), self.lengths, self.symbols)
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only rules overlapping the range."""
        if not 0 <= start <= stop <= self._offsets[-1]:
            raise IndexError(
                f"Ids {start} to {stop} are not among these {self._offsets[-1]}."
            )
        first = np.searchsorted(self._offsets, start, "right") - 1
        span = slice(
            first, np.searchsorted(self._offsets, stop) if start < stop else first
        )
        ids = np.empty(stop - start, "<u4")
        symbols = self.symbols[span]
        positions = self._offsets[span]
        positions = positions - start
        while len(symbols):
            # A nonterminal written here is later overwritten by its first token id.
            ids[positions.clip(0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.n_terminals)
            symbols = self.rules.take(
                symbols.take(nonterminal_indices) - self.n_terminals, axis=0
            ).ravel()
            positions = positions.take(nonterminal_indices).repeat(2)
            positions[1::2] += self._sizes.take(symbols[::2])
            # Symbols stay in order, so only the first and the last can fall outside the range.
            if len(positions):
                in_range = slice(
                    int(positions[1] <= 0), len(positions) - (positions[-1] >= len(ids))
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
        return ids

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return segment_offsets(self._sizes.take(self.symbols))


def _rank_pairs(
    symbols: np.ndarray, is_candidate: np.ndarray, threshold: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Rank the pair starting at each position by its frequency.

    Return the ranks, the distinct pairs in rank order from rank 1, and the new count threshold.
    Ranks increase with the count. Rank 0 defers a pair to a later iteration, and -1 marks a pair
    that is too rare to ever be replaced.
    """
    starts = np.flatnonzero(is_candidate)
    keys = np.ndarray(len(symbols) - 1, "<u8", symbols, strides=symbols.itemsize)[
        starts
    ]
    codes, unique_pairs = pd.factorize(keys, size_hint=len(keys) // 4)
    # In a run of identical symbols, every second pair overlaps the previous one and is not counted.
    repeats = np.flatnonzero(codes[1:] == codes[:-1]) + 1
    repeats = repeats[starts[repeats] == starts[repeats - 1] + 1]
    run_starts = np.maximum.accumulate(repeats * (np.diff(repeats, prepend=-1) > 1))
    overlaps = repeats[(repeats - run_starts) % 2 == 0]
    counts = np.bincount(codes) - np.bincount(
        codes[overlaps], minlength=len(unique_pairs)
    )

    threshold = max(min(threshold, int(counts.max())) // _LIMIT_STEP, min_count)
    frequent = np.flatnonzero(counts >= threshold)
    frequent = frequent[
        np.lexsort([unique_pairs[frequent] * _HASH_MULTIPLIER, counts[frequent]])
    ]
    rank_by_code = (counts >= min_count).astype(np.int32) - 1
    rank_by_code[frequent] = np.arange(1, len(frequent) + 1)
    ranks = np.full(len(symbols), -1, np.int32)
    ranks[starts] = rank_by_code.take(codes)
    ranks[starts[overlaps]] = ranks[starts[overlaps]].clip(max=0)
    return ranks, unique_pairs[frequent].view("<u4").reshape(-1, 2), threshold


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Greedily select pairs that outrank their still-eligible neighbours; return their starts."""
    eligible_ranks = np.pad(ranks, 1)
    is_selected = np.zeros(len(ranks) + 2, bool)
    for _ in range(_MATCHING_PASSES):
        is_selected[1:-1] |= eligible_ranks[1:-1] > np.maximum(
            eligible_ranks[:-2], eligible_ranks[2:]
        ).clip(0)
        eligible_ranks[1:-1] *= ~(is_selected[:-2] | is_selected[2:])
    return np.flatnonzero(is_selected[1:-1])


def _pack_bits(values: np.ndarray) -> bytes:
    """Encode ``values`` as byte planes, lowest first, then one bit plane per remaining bit."""
    width = int(values.max(initial=0)).bit_length()
    aligned_width = width - width % 8
    planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, aligned_width, 8)
    ]
    planes += [
        np.packbits(values & (1 << bit) != 0) for bit in range(aligned_width, width)
    ]
    return b"".join([struct.pack(_HEADER_FORMAT, len(values), width), *planes])


def _unpack_bits(packed: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    aligned_width = width - width % 8
    values = np.zeros(count, "<u4")
    for shift in (*range(0, aligned_width, 8), *range(aligned_width, width)):
        plane, planes = np.split(
            planes, [count if shift < aligned_width else -(-count // 8)]
        )
        plane = plane if shift < aligned_width else np.unpackbits(plane, count=count)
        values |= plane.astype("<u4") << shift
    return values
