"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Chunks of equal length are interchangeable, so the packing is computed on the length histogram,
whose size depends on the capacity rather than the corpus. The result is a set of bin patterns, each
repeated while enough chunks remain. Each chunk is then assigned a position by its rank among chunks
of the same length. This packs the corpus globally, with no wasted space at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    row_number,
    struct,
    when,
    xxhash64,
)

from tiltwise.llm.corpus import split_batches, text_or_empty
from tiltwise.llm.salting import with_salt
from tiltwise.llm.text import segment_offsets, segment_indices
from tiltwise.llm.tokenization import TextEncoder
from tiltwise.session import broadcast_if_small, checkpoint, create_small_dataframe

_ID_BYTES = 4
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, copies bigint, "
    "first_sequence bigint, first_offset bigint"
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Each output row has ``doc_id``, the chunk index ``piece``, the ``start`` token offset in the
    document, the ``length``, and the token ``ids`` as little-endian uint32. A null or empty text
    yields one chunk containing only ``end_id``. Null or duplicate document IDs are processed as is.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or TextEncoder(tokenizer.value)
            token_ids, n_tokens = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, np.cumsum(n_tokens), end_id)
            n_tokens = n_tokens + 1
            n_chunks = -(-n_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = segment_indices(0, n_chunks)
            length = np.minimum(capacity, n_tokens[doc_idx] - chunk_idx * capacity)
            byte_offsets = (_ID_BYTES * segment_offsets(length)).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(chunk_idx), buffers),
                }
            )

    return docs.select(col("doc_id").cast("bigint"), text_or_empty()).mapInArrow(
        chunk_batches, _PIECES_SCHEMA
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Every row, including duplicates, gets a distinct position. Ties are broken by row hash, so the
    result does not depend on partitioning. Existing ``sequence_id`` and ``offset`` columns are
    replaced and all others are preserved. Empty input returns an empty DataFrame. A null or
    out-of-range length raises ``ValueError``.
    """
    row = struct("*").alias("row")
    rows = checkpoint(chunks.drop("sequence_id", "offset").select(row, "length"))
    is_valid = col("length").between(1, capacity)
    histogram = (
        rows.groupBy(when(is_valid, col("length")).otherwise(0)).count().collect()
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, n_chunks in histogram:
        counts[length] = n_chunks
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}.")

    spark = chunks.sparkSession
    length_counts = create_small_dataframe(spark, histogram, "length bigint, n bigint")
    salted = with_salt(rows, length_counts, "length", int(counts.sum()), "n", "row")
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    # Safe to broadcast: at most capacity + MAX_SPLIT_GROUPS rows, regardless of the input size.
    rank_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", n_preceding.alias("n"))
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(xxhash64("row"))
    ranked = salted.withColumn("rank", row_number().over(salt_window) - 1)
    ranked = ranked.join(broadcast(rank_offsets), ["length", "salt"])
    placements = list(_iter_placements(best_two_fit(counts)))
    return (
        ranked.selectExpr("row", "length", "rank + n AS rank")
        .join(
            broadcast_if_small(
                create_small_dataframe(spark, placements, _PLACEMENTS_SCHEMA),
                len(placements),
            ),
            "length",
        )
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids``, ``offsets`` and concatenated ``ids``.

    Empty input returns an empty DataFrame.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack ``counts[n]`` chunks of each length n, yielding each bin pattern and its repeat count.

    A pattern maps chunk lengths to their counts in one bin. The capacity is the last index of
    ``counts``. Each bin is filled greedily with the longest chunk that fits. Its shortest chunk is
    then repeatedly replaced with a pair of chunks, as long as that reduces the free space.
    """
    remaining = counts.copy()
    while remaining.any():
        free_space, pattern = len(remaining) - 1, Counter()
        while len(fitting_lengths := np.flatnonzero(remaining[: free_space + 1] > 0)):
            length = int(fitting_lengths[-1])
            pattern[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= pattern[length]
            free_space -= pattern[length] * length
        while free_space and pattern.total() > 1:
            shortest = min(pattern)
            pair = _find_best_fit_pair(remaining, free_space + shortest)
            if sum(pair) <= shortest:
                break
            pattern = pattern - Counter([shortest]) + Counter(pair)
            np.add.at(remaining, [shortest, *pair], [1, -1, -1])
            free_space += shortest - sum(pair)
        n_extra_bins = min(
            int(remaining[length]) // copies for length, copies in pattern.items()
        )
        remaining[list(pattern)] -= n_extra_bins * np.array(list(pattern.values()))
        yield pattern, 1 + n_extra_bins


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two remaining chunk lengths that best fill ``free_space``, or () if none fit."""
    lengths = np.flatnonzero(remaining[:free_space] > 0)
    max_partner_length = lengths - (remaining[lengths] == 1)
    partner_idx = (
        np.searchsorted(
            lengths, np.minimum(free_space - lengths, max_partner_length), "right"
        )
        - 1
    )
    if not (partner_idx >= 0).any():
        return ()
    best_idx = np.argmax(np.where(partner_idx >= 0, lengths + lengths[partner_idx], 0))
    return int(lengths[best_idx]), int(lengths[partner_idx[best_idx]])


def _iter_placements(
    patterns: Iterator[tuple[Counter, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each chunk length in each bin pattern."""
    n_placed, sequence_id = Counter(), 0
    for pattern, n_bins in patterns:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = n_placed[length]
            n_placed[length] += copies * n_bins
            yield length, first_rank, n_placed[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += n_bins
