"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

Each text is added word by word to a suffix automaton (Blumer et al., 1985). Its suffix link tree is
stored as a link-cut tree (Sleator and Tarjan, 1983) in which all states on a preferred path share
the end position of their last occurrence. Each new word updates that position from its state up to
the root. If a preferred path along the way last occurred d words ago and contains a suffix of at
least d words, the text now ends in a square of period d, which is extended to a run. This takes
O(n log n) time for n words, regardless of the periods. Texts are processed without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tiltwise.llm.corpus import map_texts

# An automaton uses about 400 bytes per word, so longer texts are split at words that cannot be
# part of a run, and each segment gets its own automaton.
AUTOMATON_WORDS = 1 << 16

_RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped bigint, collapsed string"
)
_WORD = re.compile(rb"\S+")


class Run(NamedTuple):
    """A span of ``length`` words from word index ``start`` that repeats every ``period`` words."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunDetector:
    """Detects runs of at least ``min_length`` words and at least ``min_exponent`` full periods.

    Words are split on ASCII whitespace and compared exactly. Runs are maximal and reported with
    their smallest period. They may overlap, and short-period runs may be nested in long-period ones.
    """

    min_length: int = 6
    min_exponent: int = 4

    def __post_init__(self):
        if self.min_exponent < 2:
            raise ValueError("A run holds its period at least twice.")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` for each row.

        Runs are sorted by start and period. ``collapsed`` is the text without the ``n_dropped``
        words that follow the first period of any run. Each dropped word is removed along with its
        leading whitespace; the rest of the text is unchanged.

        Null texts are treated as empty and have no runs. Long texts are not truncated. Null or
        duplicate document IDs are processed as is, and other columns are ignored. Empty input
        returns an empty DataFrame.
        """

        def detect_batch(texts: pa.Array) -> list[tuple]:
            return list(zip(*map(self._findings, texts.cast("binary").to_pylist())))

        return map_texts(docs, lambda: detect_batch, _RESULT_SCHEMA)

    def runs(self, words: Sequence[Hashable]) -> list[Run]:
        """Return the runs in ``words``, sorted by start and then period."""
        runs = []
        for offset, segment in self._stretches(words):
            for start, period in sorted(_find_leftmost_squares(segment)):
                end = start + 2 * period
                while end < len(segment) and segment[end] == segment[end - period]:
                    end += 1
                if end - start >= max(self.min_length, self.min_exponent * period):
                    runs.append(Run(offset + start, end - start, period))
        return runs

    def _stretches(
        self, words: Sequence[Hashable]
    ) -> Iterator[tuple[int, Sequence[Hashable]]]:
        """Yield (offset, segment) pairs, splitting long inputs at words too rare to be in a run."""
        start = 0
        if len(words) > AUTOMATON_WORDS:
            counts = Counter(words)
            for i, word in enumerate(words):
                if i - start >= AUTOMATON_WORDS and counts[word] < self.min_exponent:
                    yield start, words[start:i]
                    start = i
        yield start, words[start:]

    def _findings(self, text: bytes) -> tuple[int, list[Run], int, bytes]:
        words = text.split()
        runs = self.runs(words)
        return len(words), runs, *_collapse_runs(text, runs)


def _find_leftmost_squares(words: Sequence[Hashable]) -> Iterator[tuple[int, int]]:
    """Yield the start and smallest period of each square that cannot be shifted one word left.

    State ``i`` from 1 to n represents the first i words, clones are numbered after n, and 0 is both
    the root and the null state. Each preferred path is a splay tree with shorter suffixes on the
    ``left``. Only the splay root stores the path's ``last_end`` (it is 0 for all other states), and
    that root's ``tree_parent`` is the path-parent pointer.
    """
    max_states = 2 * len(words) + 1
    transitions = [{} for _ in range(len(words) + 1)]
    max_len = list(range(len(words) + 1))
    suffix_link, tree_parent, left, right, last_end = (
        [0] * max_states for _ in range(5)
    )
    # The root links to itself, so the suffix link walk stops at the transition just added to it.
    for end, word in enumerate(words, 1):
        state = end - 1
        while word not in (edges := transitions[state]):
            edges[word] = end
            state = suffix_link[state]
        parent = edges[word]
        if parent == end:
            last_end[end] = end
            continue

        if max_len[parent] > max_len[state] + 1:
            original, parent = parent, len(transitions)
            transitions.append(transitions[original].copy())
            max_len.append(max_len[state] + 1)
            while edges[word] == original:
                edges[word] = parent
                edges = transitions[state := suffix_link[state]]
            suffix_link[parent], suffix_link[original] = suffix_link[original], parent
            # The clone takes the upper part of the preferred path and is path-parent to the rest.
            if not last_end[original]:
                _splay(original, tree_parent, left, right, last_end)
            last_end[parent], tree_parent[parent], tree_parent[original] = (
                last_end[original],
                tree_parent[original],
                parent,
            )
            if upper_path := left[original]:
                left[parent], left[original], tree_parent[upper_path] = (
                    upper_path,
                    0,
                    parent,
                )

        suffix_link[end] = tree_parent[end] = parent
        child = end
        while parent:
            if not last_end[parent]:
                _splay(parent, tree_parent, left, right, last_end)
            prev_end = last_end[parent]
            # A longer suffix at this distance only extends a square that was already reported.
            if end - prev_end == max_len[parent]:
                yield 2 * prev_end - end, end - prev_end
            if lower_path := right[parent]:
                last_end[lower_path] = prev_end
            right[parent], last_end[parent] = child, 0
            child, parent = parent, tree_parent[parent]
        last_end[child] = end
        if child != suffix_link[end]:
            _splay(end, tree_parent, left, right, last_end)


def _splay(
    state: int, tree_parent: list, left: list, right: list, last_end: list
) -> None:
    """Rotate ``state`` to the root of its splay tree and move the path's ``last_end`` to it."""
    while not last_end[state]:
        parent = tree_parent[state]
        if last_end[parent]:
            to_rotate = (state,)
        else:
            is_zig_zig = (left[parent] == state) == (
                left[tree_parent[parent]] == parent
            )
            to_rotate = (parent if is_zig_zig else state, state)
        for child in to_rotate:
            parent = tree_parent[child]
            if left[parent] == child:
                left[parent] = inner_subtree = right[child]
                right[child] = parent
            else:
                right[parent] = inner_subtree = left[child]
                left[child] = parent
            tree_parent[child] = grandparent = tree_parent[parent]
            tree_parent[inner_subtree], tree_parent[parent] = parent, child
            if last_end[parent]:
                last_end[child], last_end[parent] = last_end[parent], 0
            elif left[grandparent] == parent:
                left[grandparent] = child
            else:
                right[grandparent] = child


def _collapse_runs(text: bytes, runs: list[Run]) -> tuple[int, bytes]:
    """Drop words after each run's first period; return the dropped count and the remaining text."""
    if not runs:
        return 0, text
    word_ends = [0, *(word.end() for word in _WORD.finditer(text))]
    parts, cursor, n_dropped = [], 0, 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        if end > cursor:
            parts.append(text[word_ends[cursor] : word_ends[start]])
            cursor, n_dropped = end, n_dropped + end - max(start, cursor)
    return n_dropped, b"".join([*parts, text[word_ends[cursor] :]])
