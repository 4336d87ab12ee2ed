"""Vectorized extraction of format and context features for candidate PII spans."""

import re
import string
from collections.abc import Iterator

import numpy as np

from tiltwise.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    candidate_spans,
    iban_remainder,
)
from tiltwise.llm.text import code_points, segment_offsets, segment_indices

# Window sizes in characters: keyword search before a span, and adjacent characters on each side.
_CONTEXT, _BESIDE = 40, 4
_CANDIDATE_BATCH_SIZE = 8192

_KEYWORD_GROUPS = {
    word: group
    for group, words in enumerate(CONTEXT_KEYWORDS.values())
    for word in words
}
_KEYWORD_PATTERN = re.compile(
    rf"(?<![^\W_])(?=[^\W\d])(?:{'|'.join(_KEYWORD_GROUPS)})(?![^\W_])", re.IGNORECASE
)
_ALPHANUMERIC = string.ascii_letters + string.digits


def featurize_candidates(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of candidates as (text indices, spans within each text, feature matrix)."""
    spans_by_text = {
        i: spans for i, spans in enumerate(map(candidate_spans, texts)) if len(spans)
    }
    if not spans_by_text:
        return
    padding = "\n" * _CONTEXT
    joined = padding.join(["", *(texts[i] for i in spans_by_text), ""])
    counts = [len(text_spans) for text_spans in spans_by_text.values()]
    spans = np.concatenate([*spans_by_text.values()])
    text_starts = (
        segment_offsets([len(texts[i]) + _CONTEXT for i in spans_by_text])[:-1]
        + _CONTEXT
    )
    text_indices = np.repeat([*spans_by_text], counts)
    text_offsets = text_starts.repeat(counts)
    char_codes = code_points(joined).clip(max=255).astype(np.uint8)
    for batch_start in range(0, len(spans), _CANDIDATE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _CANDIDATE_BATCH_SIZE)
        kinds, (starts, ends) = (
            spans[batch, 0],
            spans[batch, 1:].T + text_offsets[batch],
        )
        is_iban = kinds == PII_KINDS.index("iban")
        ibans = (
            joined[start:end] for start, end in zip(starts[is_iban], ends[is_iban])
        )
        is_iban[is_iban] = [iban_remainder(iban) == 1 for iban in ibans]
        features = [
            *(kinds == kind for kind in range(len(PII_KINDS))),
            is_iban,
            *_format_features(
                char_codes[segment_indices(starts, ends - starts)],
                segment_offsets(ends - starts),
            ),
            *_adjacent_char_features(char_codes, starts, ends),
            *_keyword_distance_features(joined, kinds, starts),
        ]
        yield text_indices[batch], spans[batch], np.array(features, np.float32).T


def _format_features(char_codes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Compute character composition features. ``offsets`` delimit the spans in ``char_codes``."""

    def count_per_span(mask: np.ndarray) -> np.ndarray:
        if not mask.any():
            return np.zeros(len(offsets) - 1, np.int32)
        return np.add.reduceat(mask, offsets[:-1], dtype=np.int32)

    lengths = np.diff(offsets)
    is_digit = _is_in_charset(char_codes, string.digits)
    is_upper = _is_in_charset(char_codes, string.ascii_uppercase)
    is_class_change = np.diff(is_digit + 2 * is_upper.view(np.int8), prepend=0) != 0
    is_class_change[offsets[:-1]] = False
    lowercased = char_codes | np.uint8(ord("a") - ord("A"))
    is_dot_word = np.all(
        [np.roll(lowercased, -i) == code for i, code in enumerate(b"dot")], axis=0
    )
    char_bitset = np.bitwise_or.reduceat(
        np.uint64(1) << char_codes % np.uint8(61), offsets[:-1]
    )
    n_digits = count_per_span(is_digit)
    n_open_parens = count_per_span(char_codes == ord("("))
    return [
        *(lengths, n_digits, n_digits / lengths, count_per_span(is_upper) / lengths),
        *(
            count_per_span(is_class_change) / lengths,
            np.bitwise_count(char_bitset),
            count_per_span(is_dot_word),
        ),
        count_per_span(_is_in_charset(char_codes, string.hexdigits)) == lengths,
        *(count_per_span(char_codes == ord(char)) for char in " .-/:+_["),
        *(n_open_parens, n_open_parens != count_per_span(char_codes == ord(")"))),
        *_digit_group_features(char_codes, is_digit, n_digits),
    ]


def _digit_group_features(
    char_codes: np.ndarray, is_digit: np.ndarray, n_digits: np.ndarray
) -> np.ndarray:
    """Compute the first digit, digit group count and sizes, and Luhn and IPv4 checks per span.

    All features are -1 for spans without digits.
    """
    features = np.full((8, len(n_digits)), -1)
    has_digits = n_digits > 0
    positions = np.flatnonzero(is_digit)
    n_digits = n_digits[has_digits]
    if len(positions):
        digits = char_codes[positions].astype(np.int32) - ord("0")
        digit_offsets = segment_offsets(n_digits)
        is_group_start = np.diff(positions, prepend=-2) > 1
        is_group_start[digit_offsets[:-1]] = True
        group_starts = np.flatnonzero(is_group_start)
        sizes = np.diff(group_starts, append=len(positions))
        group_offsets = np.searchsorted(group_starts, digit_offsets)
        leading_value = sum(
            digits.take(group_starts + i, mode="clip") * 10 ** (2 - i) for i in range(3)
        )
        is_octet = (sizes < 3) | (sizes == 3) & (leading_value <= 255)
        is_doubled = segment_indices(1 - n_digits, n_digits) & 1
        luhn_terms = digits + is_doubled * (digits - 9 * (digits > 4))
        features[:, has_digits] = [
            *(
                digits[digit_offsets[:-1]],
                np.diff(group_offsets),
                sizes[group_offsets[:-1]],
                sizes[group_offsets[1:] - 1],
            ),
            *(
                np.minimum.reduceat(sizes, group_offsets[:-1]),
                np.maximum.reduceat(sizes, group_offsets[:-1]),
            ),
            np.add.reduceat(luhn_terms, digit_offsets[:-1]) % 10 == 0,
            np.logical_and.reduceat(is_octet, group_offsets[:-1])
            & (np.diff(group_offsets) == 4),
        ]
    return features


def _adjacent_char_features(
    char_codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    offsets = np.arange(_BESIDE)[:, None]
    before = char_codes[starts - 1 - offsets]
    after = char_codes[ends + offsets]
    return [
        *(_is_in_charset(side[0], _ALPHANUMERIC) for side in (before, after)),
        *(
            _is_in_charset(side[:-1], string.digits).any(axis=0)
            for side in (before, after)
        ),
        (before == ord("=")).any(axis=0),
    ]


def _keyword_distance_features(
    text: str, kinds: np.ndarray, starts: np.ndarray
) -> list[np.ndarray]:
    """Compute distances from each span to the ends of preceding keywords, capped at ``_CONTEXT``.

    Returns the distance to the nearest keyword of the span's kind, how much that exceeds the
    distance to the nearest keyword of any group, and the distance to the nearest non-PII keyword.
    """
    sorted_starts = np.sort(starts)
    is_window_break = np.diff(sorted_starts) > _CONTEXT
    windows = zip(
        sorted_starts[np.r_[True, is_window_break]] - _CONTEXT,
        sorted_starts[np.r_[is_window_break, True]],
    )
    keyword_ends = [[-_CONTEXT] for _ in CONTEXT_KEYWORDS]
    for window_start, window_end in windows:
        for match in _KEYWORD_PATTERN.finditer(
            text, max(window_start - _CONTEXT, 0), window_end + 1
        ):
            if (
                match.end() > window_start
                and (group := _KEYWORD_GROUPS.get(match[0].lower())) is not None
            ):
                keyword_ends[group].append(match.end())
    nearest_ends = (
        np.take(ends, np.searchsorted(ends, starts, "right") - 1)
        for ends in keyword_ends
    )
    distances = np.minimum(starts - np.array([*nearest_ends]), _CONTEXT)
    same_kind_distances = distances[kinds, np.arange(len(kinds))]
    return [
        same_kind_distances,
        same_kind_distances - distances.min(axis=0),
        distances[-1],
    ]


def _is_in_charset(char_codes: np.ndarray, charset: str) -> np.ndarray:
    lookup_table = np.zeros(256, bool)
    lookup_table[[*charset.encode()]] = True
    return lookup_table.take(char_codes)
