"""Tokenize texts using a ``tokenizers`` file, encoding each distinct word only once."""

import re
import string
from collections.abc import Callable
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tiltwise.llm.text import (
    Words,
    iter_passage_batches,
    segment_offsets,
    segment_indices,
)

_MAX_CACHED_WORDS = 700_000
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, chain(range(128), range(0xC0, 0x100))))
)
_PUNCTUATION = "".join(char for char in string.punctuation if char != "'")
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")
_PROBE_TEXT = " Über-long words,\tlike  the 12 (naïve) ones...\nend here, don't they?! HelloWorld "


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, several times faster.

    The speedup comes from a word cache, which requires a tokenizer that drops whitespace and splits
    letters from punctuation. Other tokenizers are detected with a probe text and fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = self._plain_spelling()
        upper = string.ascii_uppercase
        lower = string.ascii_lowercase
        self._folds_case = upper.translate(self._spelling) == lower.translate(
            self._spelling
        )
        self._forget()
        self.caches_words = bool(self._spelling) and (
            self._by_words(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._whole(_PROBE_TEXT)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.caches_words:
            return _flatten_with_lengths(
                [self._whole(text) for text in texts.to_pylist()]
            )
        id_chunks = [np.zeros(0, "<u4")]
        n_ids = np.zeros(len(texts), np.int64)
        for rows, passages, _ in iter_passage_batches(texts):
            ids, lengths = self._by_words(passages)
            id_chunks.append(ids)
            n_ids[rows] += lengths
        return np.concatenate(id_chunks), n_ids

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._rows) > _MAX_CACHED_WORDS:
            self._forget()
        words = Words.of(texts)
        parts = self._parts(words.distinct).dictionary_encode()
        rows = self._rows_of(parts.dictionary)[
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ]
        starts = self._offsets[rows]
        lengths = self._offsets[rows + 1] - self._offsets[rows]
        ids = self._ids[segment_indices(starts, lengths)]
        lengths = lengths[::2] + lengths[1::2]
        indices = segment_indices(
            segment_offsets(lengths)[words.index], lengths[words.index]
        )
        return ids.take(indices), words.sums(lengths)

    def _parts(self, words: pa.Array) -> pa.Array:
        """Return the letters of all words, followed by the trailing punctuation of all words.

        Only plain words are split; any other word is kept whole, with an empty suffix.
        """
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        letter_bytes, suffix_bytes, word_bytes = map(_sizes, (letters, suffixes, words))
        is_plain = (letter_bytes > 0) & (letter_bytes + suffix_bytes == word_bytes)
        letters = pc.ascii_lower(letters) if self._folds_case else letters
        return pa.concat_arrays(
            [pc.if_else(is_plain, letters, words), pc.if_else(is_plain, suffixes, "")]
        )

    def _rows_of(self, parts: pa.Array) -> np.ndarray:
        """Return the cache row of each distinct part, encoding and inserting any cache misses.

        Parts with only letters or only punctuation bypass the expensive normaliser and go straight
        to the model.
        """
        texts = parts.to_numpy(zero_copy_only=False)
        rows = np.fromiter(map(self._rows.get, texts, repeat(-1)), np.int64, len(texts))
        misses = np.flatnonzero(rows < 0)
        remainders = (
            pc.utf8_ltrim(parts.take(misses), chars)
            for chars in (_LATIN_LETTERS, _PUNCTUATION)
        )
        is_plain = np.minimum(*map(_sizes, remainders)) == 0
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        normalized = (
            " ".join(texts[plain_misses])
            .translate(self._spelling)
            .split(" ")[: len(plain_misses)]
        )
        encoded = [
            [token.id for token in self._model.tokenize(part)] for part in normalized
        ]
        ids, lengths = _flatten_with_lengths(
            [*encoded, *map(self._whole, texts[other_misses])]
        )
        misses = np.concatenate([plain_misses, other_misses])
        rows[misses] = np.arange(len(misses)) + len(self._rows)
        self._rows.update(zip(texts[misses], rows[misses].tolist()))
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + lengths.cumsum()]
        )
        self._ids = np.concatenate([self._ids, ids])
        return rows

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_spelling(self) -> dict[int, str]:
        """Build a translation table from plain-word characters to their pre-tokenized form.

        Returns an empty table if the mapping cannot be determined for this tokenizer.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not (normalizer and pre_tokenizer) or any(
            _PLAIN_WORD.fullmatch("a" + token.content) for token in added_tokens
        ):
            return {}
        pieces_by_code = {
            ord(character): pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(character)
            )
            for character in _LATIN_LETTERS + _PUNCTUATION
        }
        return {
            code: "".join(piece for piece, _ in pieces)
            for code, pieces in pieces_by_code.items()
        }

    def _forget(self) -> None:
        self._rows = {}
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Callable:
    """Broadcast the tokenizer and return a function that runs ``TextEncoder.encode`` on workers.

    Each worker reuses its encoder and word cache across tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["json"])
        return broadcast.value["encoder"].encode(texts)

    return encode


def _sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def _flatten_with_lengths(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.fromiter(
        map(len, id_lists), np.int64
    )
