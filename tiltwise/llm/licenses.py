"""License scanning: winnowed fingerprints select candidates, and banded alignment verifies them.

Matching is case-insensitive and uses only letters and digits, so comment markers and line wrapping
are ignored. The minimum of every 8 consecutive 10-gram hashes of a template is a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so any shared 17-character substring contains
one. When enough of a template's fingerprints cluster around one diagonal, its words are aligned
with the text within a band around that diagonal. The index is broadcast, so there is no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tiltwise.llm.corpus import TextMapper, map_texts
from tiltwise.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LicenseTemplate,
    standard_templates,
)
from tiltwise.llm.text import (
    PASSAGE_LENGTH,
    code_points,
    case_folding_table,
    ngram_hashes,
)

MAX_TEMPLATE_CHARACTERS = 8 << 20

_GRAM, _WINDOW = 10, 8
_PREFILTER_BITS = 22
# "All rights reserved" is part of a BSD license if the grant follows within this many characters.
_GRANT_GAP = 40
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_UP_TO_NEXT_WORD = re.compile(r"[^\W_]*+[\W_]*+")
_MATCHES_SCHEMA = (
    "matches array<struct<license: string, start: bigint, end: bigint, coverage: double, "
    "matched_words: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.8,
    min_fingerprint_ratio: float = 0.25,
    band: int = 16,
    min_words: int = 35,
) -> DataFrame:
    """Return each row's ``doc_id`` and its license ``matches``, ordered by position in the text.

    Each match has a ``license``, ``start`` and exclusive ``end`` offsets in code points, and the
    count (``matched_words``) and fraction (``coverage``) of template words matched. A match must
    reach either ``min_coverage`` or ``min_words``, so a long but truncated license is reported with
    partial coverage. Insertions and deletions may shift the alignment by up to ``band`` words.
    Overlaps are resolved by most matched words, then highest coverage, then license name.
    "All rights reserved" is not reported separately when it directly precedes a BSD license.

    Null and empty texts have no matches, and long texts are not truncated. Rows with null or
    duplicate ids are scanned normally. Other columns are ignored; empty input gives empty output.
    """
    templates = standard_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} template characters at once."
        )
    if any(sum(map(str.isalnum, template.text)) < _GRAM for template in templates):
        raise ValueError(f"A template needs {_GRAM} letters or digits at least.")
    templates_bc = docs.sparkSession.sparkContext.broadcast(
        [tuple(template) for template in templates]
    )

    def create_mapper() -> TextMapper:
        index = TemplateIndex(
            templates_bc.value, min_coverage, min_fingerprint_ratio, band, min_words
        )
        return lambda texts: [[index.matches(text) for text in texts.to_pylist()]]

    return map_texts(docs, create_mapper, _MATCHES_SCHEMA)


@dataclass
class NormalizedText:
    """Text stored as ``codes``: lowercase code points for letters and digits, 0 for the rest."""

    codes: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """The start and end offsets of each word."""
        return np.flatnonzero(
            np.diff(self.codes != 0, prepend=False, append=False)
        ).reshape(-1, 2)

    @cached_property
    def words(self) -> list[str]:
        return list(filter(None, self.codes.tobytes().decode("utf-32-le").split("\0")))

    def hashes(self) -> np.ndarray:
        *_, hashes = ngram_hashes(self.codes[self.codes != 0], _GRAM)
        return hashes

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the winnowed hashes and their offsets, counting only letters and digits."""
        hashes = self.hashes()
        if len(hashes) < _WINDOW:
            return np.sort(hashes)[:1], np.argsort(hashes)[:1]
        keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
        for level in range(_WINDOW.bit_length() - 1):
            keys = np.minimum(keys[: -(1 << level)], keys[1 << level :])
        offsets = keys.astype(np.uint32)
        offsets = offsets[np.concatenate([[True], offsets[1:] != offsets[:-1]])]
        return hashes[offsets], offsets

    def word_at(self, char_offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.cumsum(np.diff(self.bounds)), char_offsets, "right")


class TemplateIndex:
    """An inverted index from fingerprints to (template id, word position) postings."""

    def __init__(
        self,
        templates: Sequence[tuple],
        min_coverage: float,
        min_fingerprint_ratio: float,
        band: int,
        min_words: int,
    ):
        self._folding = case_folding_table(keep_digits=True)
        self._min_coverage = min_coverage
        self._min_words = min_words
        self._band = band
        self._postings = defaultdict(list)
        self._templates = []
        self._min_hits = []
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        for template_id, (license, text, required) in enumerate(templates):
            normalized = self._fold(text)
            hashes, offsets = normalized.fingerprints()
            for fingerprint, word_pos in zip(
                hashes.tolist(), normalized.word_at(offsets).tolist()
            ):
                self._postings[fingerprint].append((template_id, word_pos))
            self._sieve[hashes % len(self._sieve)] = True
            self._templates.append(
                (license, normalized.words, " ".join(self._fold(required).words))
            )
            min_word_ratio = min(min_words / len(normalized.words), 1)
            self._min_hits.append(min_fingerprint_ratio * min_word_ratio * len(hashes))
        max_template_words = max(
            (len(words) for _, words, _ in self._templates), default=0
        )
        self._surroundings = re.compile(
            rf"(?:[^\W_]++[\W_]*+){{0,{max_template_words + 4 * band}}}+"
        )

    def matches(self, text: str) -> list[tuple]:
        all_matches = (
            match
            for window in self._windows(text)
            for match in self._found(text, *window)
        )
        is_covered = np.zeros(len(text), bool)
        selected = []
        for match in sorted(
            all_matches, key=lambda match: (-match[4], -match[3], match)
        ):
            if not is_covered[match[1] : match[2]].any():
                is_covered[match[1] : match[2]] = True
                selected.append(match)
        selected.sort(key=lambda match: match[1])
        bsd_preambles = {
            prev
            for prev, (license, start, *_) in pairwise(selected)
            if prev[0] == ALL_RIGHTS_RESERVED
            and license.startswith("BSD")
            and start - prev[2] <= _GRANT_GAP
        }
        return [match for match in selected if match not in bsd_preambles]

    def _windows(self, text: str) -> Iterator[tuple[range, slice]]:
        """Yield disjoint chunks of the text, each with a window covering any match starting in it."""
        start = chunk_start = 0
        while chunk_start < len(text):
            next_start = _UP_TO_NEXT_WORD.match(text, start + PASSAGE_LENGTH).end()
            chunk_end = self._surroundings.match(text, next_start).end()
            end = self._surroundings.match(text, chunk_end).end()
            yield range(chunk_start, chunk_end), slice(start, end)
            start, chunk_start = next_start, chunk_end

    def _found(self, text: str, chunk: range, window: slice) -> Iterator[tuple]:
        normalized = self._fold(text[window])
        verified = (
            self._confirm(normalized, *candidate)
            for candidate in self._candidates(normalized)
        )
        for license, start, end, *metrics in filter(None, verified):
            if window.start + start in chunk:
                yield license, window.start + start, window.start + end, *metrics

    def _fold(self, text: str) -> NormalizedText:
        return NormalizedText(self._folding.take(code_points(text)))

    def _candidates(self, text: NormalizedText) -> Iterator[tuple[int, int]]:
        """Yield (template id, diagonal) pairs; the diagonal is the approximate start word position."""
        hashes = text.hashes()
        passes_prefilter = self._sieve.take(hashes & (len(self._sieve) - 1))
        hits = [
            i
            for i in np.flatnonzero(passes_prefilter)
            if int(hashes[i]) in self._postings
        ]
        if not hits:
            return
        diagonals_by_template = defaultdict(list)
        for fingerprint, text_pos in zip(
            hashes[hits].tolist(), text.word_at(hits).tolist()
        ):
            for template_id, template_pos in self._postings[fingerprint]:
                diagonals_by_template[template_id].append(text_pos - template_pos)
        for template_id, diagonals in diagonals_by_template.items():
            if len(diagonals) >= self._min_hits[template_id]:
                radius = min(self._band, len(self._templates[template_id][1]) // 2)
                for diagonal in _find_dense_values(
                    diagonals, radius, self._min_hits[template_id]
                ):
                    yield template_id, diagonal

    def _confirm(
        self, text: NormalizedText, template_id: int, diagonal: int
    ) -> tuple | None:
        license, template, required = self._templates[template_id]
        band = min(self._band, len(template) // 2)
        band_words = text.words[
            max(0, diagonal - band) : max(0, diagonal + len(template) + band)
        ]
        if not _contains_phrase(band_words, required):
            return None
        n_matched, first, last = align(template, text.words, diagonal, band)
        coverage = n_matched / len(template)
        meets_threshold = coverage >= self._min_coverage or n_matched >= self._min_words
        if not (
            meets_threshold and _contains_phrase(text.words[first : last + 1], required)
        ):
            return None
        return (
            license,
            int(text.bounds[first, 0]),
            int(text.bounds[last, 1]),
            coverage,
            n_matched,
        )


def align(
    template: Sequence[str], words: Sequence[str], diagonal: int, band: int
) -> tuple[int, int, int]:
    """Find the best local alignment that pairs template word i with a word near ``diagonal + i``.

    Runs banded Smith-Waterman on ``2 * band + 1`` diagonals. Returns the number of matching words
    and the indices of the first and last of them in ``words``. Each cell tracks these values, so no
    traceback is needed.
    """
    empty_cell = (0, 0, 0, 0)
    best = empty_cell
    prev_row = [empty_cell] * (2 * band + 2)
    for i, template_word in enumerate(template):
        row = [empty_cell] * (2 * band + 2)
        band_start = diagonal + i - band
        for j in range(max(0, band_start), min(len(words), band_start + 2 * band + 1)):
            k = j - band_start
            score, n_matched, first, last = prev_row[k]
            if words[j] == template_word:
                cell = (score + _MATCH, n_matched + 1, first if score else j, j)
            else:
                cell = (score + _MISMATCH, n_matched, first, last)
            gap_source = max(prev_row[k + 1], row[k - 1])
            cell = max(cell, (gap_source[0] + _GAP, *gap_source[1:]))
            if cell[0] > 0:
                row[k], best = cell, max(best, cell)
        prev_row = row
    return best[1:]


def _find_dense_values(
    values: list[int], radius: int, min_count: float
) -> Iterator[int]:
    """Yield values that have at least ``min_count`` values within ``radius``, densest first.

    Applies non-maximum suppression: values within ``radius`` of an earlier result are skipped.
    """
    sorted_values = np.sort(values)
    distinct, counts = np.unique(sorted_values, return_counts=True)
    bounds = np.searchsorted(sorted_values, [distinct - radius, distinct + radius + 1])
    suppressed = set()
    for i in np.lexsort((-counts, bounds[0] - bounds[1])):
        value = int(distinct[i])
        if bounds[1, i] - bounds[0, i] >= min_count and value not in suppressed:
            suppressed.update(range(value - radius, value + radius + 1))
            yield value


def _contains_phrase(words: Sequence[str], phrase: str) -> bool:
    return not phrase or f" {phrase} " in f" {' '.join(words)} "
