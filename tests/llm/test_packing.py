import math
import os
import zlib
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import frame, load_table
from tests.llm.corpora import documents, generate_text
from tiltwise.llm import queries, tokenization
from tiltwise.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_chunk,
    pack,
)
from tiltwise.llm.tokenization import TextEncoder
from tiltwise.session import create_small_dataframe

FRAGMENTS = [
    *"aZß'sÉÿİΣ9.,!<|> \n\x0b\x1c\x85\xa0̸́漢😀",
    "<|endoftext|>",
    "'ll",
    "word",
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name: str = queries.TOKENIZER_FILE) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = tokenizer_path(name).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def plain_ids(text: str, name: str = queries.TOKENIZER_FILE) -> list[int]:
    return encoders(name)[1].encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_cached_encoding_matches_reference_tokenizer(texts):
    ids, lengths = encoders()[0].encode(pa.array(texts))
    assert encoders()[0].caches_words
    assert [*map(list, np.split(ids, lengths.cumsum()[:-1]))] == [
        *map(plain_ids, texts)
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoding_handles_full_cache_and_whitespace_preserving_tokenizer(
    monkeypatch, name
):
    monkeypatch.setattr(tokenization, "_MAX_CACHED_WORDS", 10)
    for text in (generate_text(1, 50), generate_text(2, 50)):
        assert encoders(name)[0].encode(pa.array([text]))[0].tolist() == plain_ids(
            text, name
        )


def test_swapping_shortest_chunk_for_a_pair_saves_a_bin_over_greedy_packing():
    bins = list(best_two_fit(np.bincount([5, 4, 3, 3, 3, 2], minlength=11)))
    assert bins == [({5: 1, 3: 1, 2: 1}, 1), ({4: 1, 3: 2}, 1)]


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4) | st.integers(1, 10**12)))
def test_bins_contain_all_chunks_within_capacity(histogram):
    counts = np.array([histogram.get(length, 0) for length in range(31)])
    packed = Counter()
    for contents, n_bins in best_two_fit(counts):
        assert 0 < sum(contents.elements()) <= 30
        packed.update({length: count * n_bins for length, count in contents.items()})
    assert packed == histogram


@given(st.lists(st.integers(1, 30), max_size=40))
def test_bins_match_naive_packing(lengths):
    remaining, expected = sorted(lengths), []
    while remaining:
        current_bin = []
        while fitting := [
            length for length in remaining if length + sum(current_bin) <= 30
        ]:
            current_bin.append(remaining.pop(remaining.index(fitting[-1])))
        while len(current_bin) > 1:
            valid_sums = range(
                min(current_bin) + 1, 31 - sum(current_bin) + min(current_bin)
            )
            if not (
                pairs := [
                    pair
                    for pair in combinations(remaining, 2)
                    if sum(pair) in valid_sums
                ]
            ):
                break
            pair = max(pairs, key=lambda pair: (sum(pair), pair[0]))
            remaining = sorted(
                (Counter([*remaining, min(current_bin)]) - Counter(pair)).elements()
            )
            current_bin = [*sorted(current_bin)[1:], *pair]
        expected.append(sorted(current_bin))
    bins = best_two_fit(np.bincount(np.array(lengths, int), minlength=31))
    assert [
        sorted(contents.elements()) for contents, n_bins in bins for _ in range(n_bins)
    ] == expected


def test_empty_input_produces_no_sequences(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), tokenizer_path(), capacity=64, end_id=1
    )
    assert assemble_sequences(pack(chunks_df, 64)).collect() == []


def test_job_packs_all_chunks_contiguously_with_near_optimal_sequence_count(
    spark, small_dir
):
    expected = []
    for row in frame(load_table(small_dir, "documents"), "doc_id").itertuples():
        ids = np.array([*plain_ids(row.text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk_ids = ids[start : start + 4096]
            expected.append(
                [row.doc_id, chunk_index, start, len(chunk_ids), zlib.crc32(chunk_ids)]
            )
    result = frame(queries.packed_sequences(spark, small_dir), "sequence_id", "offset")
    assert sorted(result.loc[:, :"ids_crc32"].values.tolist()) == expected
    end_offsets = result.groupby("sequence_id").length.cumsum()
    assert (
        result.offset + result.length == end_offsets
    ).all() and end_offsets.max() <= 4096
    assert result.sequence_id.nunique() <= math.ceil(result.length.sum() / 4096) + 1


def test_documents_round_trip_through_assembled_sequences(spark):
    texts = [generate_text(seed, seed) for seed in range(14)]
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), tokenizer_path(), capacity=64, end_id=1
    )
    restored = {}
    for row in assemble_sequences(pack(chunks_df, 64)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        restored.update(zip(row.doc_ids, map(list, chunks)))
    assert restored == {i: [*plain_ids(text), 1] for i, text in enumerate(texts)}


def test_skewed_chunk_length_is_ranked_across_partitions(spark, many_partitions):
    chunks_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 4L, 3L) AS length")
    packed = frame(pack(chunks_df, 10).selectExpr("*", "spark_partition_id() AS task"))
    assert (
        packed.groupby("sequence_id").offset.agg(sorted).tolist() == [[0, 4, 7]] * 3000
    )
    assert packed.task.value_counts().max() < 2500


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack(create_small_dataframe(spark, [(3,), (length,)], "length bigint"), 10)
