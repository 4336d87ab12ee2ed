"""Exact deduplication that shuffles only the hashes of candidate duplicates.

The first pass hashes every text into a Bloom filter with two bit planes: bits set at least once,
and bits set at least twice. This filter grows with the corpus, so it is merged in shards on the
executors. Only the second-plane words that can still match are folded into a filter of bounded
size, which the second pass probes. Misses are guaranteed unique and skip the shuffle, while hits
are grouped by their full SHA-256 digest to eliminate false positives.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from tiltwise.llm import bloom
from tiltwise.llm.corpus import coalesce_batches, map_texts
from tiltwise.llm.removal import apply_keep_decisions, row_hash
from tiltwise.llm.salting import salted_join
from tiltwise.session import checkpoint

_MAX_SHARD_WORDS = 1 << 20
_HASH_BATCH_SIZE = 1 << 18
_PARTIAL_FILTER_SCHEMA = (
    "shard bigint, place array<int>, seen array<bigint>, twice array<bigint>"
)


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = bloom.MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared in full after ASCII lowercasing, and null text is treated as empty. A group's
    ``keep_id`` is its largest id, with null ids ranked lowest. Identical rows each count towards
    ``group_size`` and get the same result. Other columns are ignored, and empty input produces an
    empty result.
    """
    candidates, unique = _grouped(docs, ["doc_id"], max_filter_bytes)
    singletons = unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    return (
        candidates.selectExpr(
            "doc_id", "digest", "winner.doc_id AS keep_id", "group_size"
        )
        .unionByName(singletons)
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = bloom.MAX_FILTER_BYTES
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, preserving all columns.

    Ties for the largest id are broken by a hash of the row's content.
    """
    candidates, _ = _grouped(docs, ["doc_id", row_hash()], max_filter_bytes)
    decisions = candidates.where("group_size > 1").selectExpr(
        "doc_id", "row_hash", "row_hash = winner.row_hash AS stays"
    )
    return apply_keep_decisions(docs, decisions, max_filter_bytes)


def build_duplicate_filter(
    hashes: DataFrame, n_rows: int, max_bytes: int
) -> bloom.BloomFilter:
    """Build a Bloom filter of all duplicated 64-bit ``key`` values, with few false positives."""
    n_words = bloom.required_word_count(n_rows)
    parallelism = hashes.sparkSession.sparkContext.defaultParallelism
    shard_words = min(_MAX_SHARD_WORDS, math.ceil(n_words / parallelism))
    candidate_words = checkpoint(
        hashes.select(
            bloom.word_index("key", n_words).alias("word"),
            bloom.bit_mask("key").alias("b"),
        )
        .mapInArrow(
            partial(_build_partial_filters, shard_words=shard_words),
            _PARTIAL_FILTER_SCHEMA,
        )
        .repartitionById(math.ceil(n_words / shard_words), col("shard").cast("int"))
        .mapInArrow(
            partial(_merge_shard, shard_words=shard_words), "word bigint, bits bigint"
        )
    )
    # Size the folded filter for up to a few duplicated hashes per candidate word.
    n_folded = min(n_words, bloom.required_word_count(4 * candidate_words.count()))
    return bloom.BloomFilter.of_words(candidate_words, n_folded, max_bytes)


def _grouped(
    docs: DataFrame, id_cols: Sequence[str | Column], max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate duplicates (with ``group_size`` and ``winner``) and unique rows."""
    digests = checkpoint(
        map_texts(docs, lambda: _sha256_digests, "digest binary", id_cols)
    )
    n_rows = digests.count()
    hashes = digests.withColumn("key", xxhash64("digest"))
    splits = build_duplicate_filter(hashes, n_rows, max_filter_bytes).split(
        hashes, "key"
    )
    candidates, unique = (df.drop("key") for df in splits)
    winner = F.max(struct(*digests.columns[:-1])).alias("winner")
    groups = checkpoint(
        candidates.groupBy("digest").agg(winner, count("*").alias("group_size"))
    )
    return salted_join(candidates, groups, "digest", n_rows), unique


def _sha256_digests(texts: pa.Array) -> list[list[bytes]]:
    return [
        [
            hashlib.sha256(text.lower()).digest()
            for text in texts.cast("binary").to_pylist()
        ]
    ]


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Build both bit planes for a task's hashes: one row per shard, with only nonzero words."""
    for batch in coalesce_batches(batches, _HASH_BATCH_SIZE):
        words, inverse = np.unique(batch[0].to_numpy(), return_inverse=True)
        masks = batch[1].to_numpy()
        seen, seen_twice = np.zeros((2, len(words)), np.int64)
        for bit in range(64):
            counts = np.bincount(inverse[(masks >> bit & 1) == 1], minlength=len(words))
            seen |= (counts > 0).astype(np.int64) << bit
            seen_twice |= (counts > 1).astype(np.int64) << bit
        shards, starts = np.unique(words // shard_words, return_index=True)
        offsets = pa.array([*starts, len(words)], pa.int32())
        flat_arrays = ((words % shard_words).astype(np.int32), seen, seen_twice)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        )
        yield pa.record_batch(
            [shards, *list_arrays], ["shard", "place", "seen", "twice"]
        )


def _merge_shard(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial filters and yield the words with a bit set twice in every lane."""
    seen, seen_twice = np.zeros((2, shard_words), np.int64)
    shard = 0
    for batch in filter(len, batches):
        shard = batch["shard"][0].as_py()
        for partial_filter in zip(*batch.columns[1:]):
            word_idx, partial_seen, partial_twice = (
                field.values.to_numpy() for field in partial_filter
            )
            seen_twice[word_idx] |= partial_twice | (seen[word_idx] & partial_seen)
            seen[word_idx] |= partial_seen
    word_idx = np.flatnonzero(
        seen_twice.view(np.uint16).reshape(-1, bloom.LANES).all(axis=1)
    )
    yield pa.record_batch(
        [shard * shard_words + word_idx, seen_twice[word_idx]], ["word", "bits"]
    )
