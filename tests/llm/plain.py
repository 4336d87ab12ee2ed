"""Naive reference implementations of the corpus operators, written from their definitions."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def ngrams(text: str, lengths: Iterable[int]) -> list[str]:
    return [text[i : i + n] for n in lengths for i in range(len(text) - n + 1)]


def ngram_hash(codes: Iterable[int]) -> int:
    value = 0
    for code in codes:
        value = (value ^ code) * 0x9E3779B1 % 2**32
    return value


def word_counts(
    texts: Iterable[str | None], min_length: int = 7, min_count: int = 2
) -> dict:
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(lower_ascii(token) for token in tokens if len(token) >= min_length)
    return {word: n for word, n in counts.items() if n >= min_count}


def spelling_groups(counts: dict[str, int], min_ratio: float = 10) -> list[tuple]:
    """Group spelling variants at edit distance 1 using single-character wildcard patterns.

    Return sorted (word, form, root, n, n_near, form_n) rows.
    """
    neighbours = defaultdict(set)
    words_by_pattern = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            words_by_pattern[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), words in words_by_pattern.items():
        words |= {prefix + suffix} & counts.keys()
        for word in words:
            neighbours[word] |= words - {word}
    forms = {}
    for word, n in counts.items():
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = (
            best if best is not None and counts[best] >= min_ratio * n else None
        )

    def find_root(word: str) -> str:
        return word if forms[word] is None else find_root(forms[word])

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word, n in sorted(counts.items())
    ]


def runs(
    words: Sequence, min_length: int = 6, min_exponent: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run, trying every period and position."""
    detected_runs = []
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_exponent * period):
                segment = words[start:end]
                if all(
                    segment[shift:] != segment[:-shift] for shift in range(1, period)
                ):
                    detected_runs.append((start, end - start, period))
            start = end - period + 1
    return sorted(detected_runs, key=lambda run: (run[0], run[2]))


def collapse_repeated_words(
    words: Sequence, detected_runs: list[tuple[int, int, int]]
) -> list:
    drop_indices = {
        i
        for start, length, period in detected_runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]
