"""Represent the words, characters and n-gram hashes of texts as NumPy arrays.

These arrays can be tens of times larger than the source text, so long texts are processed in
passages. Operators carry state across passage boundaries, so splitting does not affect results.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier near 2**32 divided by the golden ratio, which spreads values over the top bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

PASSAGE_LENGTH = 1 << 19
_WHITE_SPACE = re.compile(rb"\s")


def split_passages(text: bytes | memoryview) -> Iterator[bytes]:
    """Yield one or more passages, split at the first ASCII whitespace past ``PASSAGE_LENGTH``."""
    start = 0
    while boundary := _WHITE_SPACE.search(text, start + PASSAGE_LENGTH):
        yield bytes(text[start : boundary.start()])
        start = boundary.start()
    yield bytes(text[start:])


def iter_passage_batches(texts: pa.Array) -> Iterator[tuple[slice, pa.Array, bool]]:
    """Yield batches of consecutive short texts and single passages of long texts, in order.

    Each item is ``(rows, batch, is_last)``: the slice of input rows, their text, and whether this
    is the last batch for those rows.
    """
    start = 0
    for row in np.flatnonzero(
        pc.binary_length(texts).to_numpy() > PASSAGE_LENGTH
    ).tolist():
        if start < row:
            yield slice(start, row), texts[start:row], True
        text = memoryview(texts[row].as_buffer())
        n_bytes = 0
        start = row + 1
        for passage in split_passages(text):
            n_bytes += len(passage)
            yield slice(row, start), pa.array([passage], texts.type), n_bytes == len(
                text
            )
    if start < len(texts):
        yield slice(start, None), texts[start:], True


def iter_character_blocks(
    text: str, overlap: int = 0
) -> Iterator[tuple[range, np.ndarray]]:
    """Yield one or more ranges covering a text, each with its code points plus ``overlap`` more."""
    for start in range(0, max(len(text), 1), PASSAGE_LENGTH):
        block = range(start, min(start + PASSAGE_LENGTH, len(text)))
        yield block, code_points(text[start : block.stop + overlap])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    The encoding lets expensive work run once per distinct word. The words of text ``i`` are
    ``distinct[index[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy()
        is_empty = pc.binary_length(words).to_numpy() == 0
        if is_empty.any():
            offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
            words = words.filter(~is_empty)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one per distinct word) over the words of each text."""
        return segment_sums(word_values[self.index], self.offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, giving 0 for empty ones. ``offsets`` must cover all of ``values``."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1``."""
    offsets = segment_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup_indices(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def case_folding_table(keep_digits: bool) -> np.ndarray:
    """Map each code point to its lowercase form if it is a letter (or a kept digit), else to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = table.view("U1").copy()
    for code in np.flatnonzero(np.strings.isupper(characters)):
        table[code] = ord(chr(code).lower()[0])
    return table * (np.strings.isalnum if keep_digits else np.strings.isalpha)(
        characters
    )


def ngram_hashes(codes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield 32-bit hashes of all n-grams for n from 1 to ``max_n``. The top bits are best mixed."""
    hashes = codes * _HASH_MULTIPLIER
    yield hashes
    for n in range(1, max_n):
        hashes = (hashes[:-1] ^ codes[n:]) * _HASH_MULTIPLIER
        yield hashes
