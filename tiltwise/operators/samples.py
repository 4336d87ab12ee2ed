"""Deduplication, null normalisation, catalog joins and ordering of raw sample rows.

Samples are shuffled once, grouped into *chunks*: the set of a recording's samples within a range
of ``CHUNK_SAMPLES`` indexes. Chunking removes duplicates before the shuffle and keeps a short
recording in one partition, while a very long one is distributed across the cluster.
"""

import warnings
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sort_array
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tiltwise.functions.scalars import nan_to_null
from tiltwise.operators.ordering import SlicedGroups
from tiltwise.schema import CHANNELS

CHUNK_SAMPLES = 4096

_CHUNK_KEYS = ["recording_id", "chunk"]
_RECORDINGS_PER_BITMAP = 64


def deduplicate_samples(
    samples: DataFrame, readings: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return the keys and ``readings`` of each distinct sample, with NaN replaced by null.

    Supports both batch and streaming DataFrames.
    """
    if samples.isStreaming:
        return _deduplicate_stream(_normalize_readings(samples, readings))
    return _collect_chunks(samples, readings).selectExpr(
        "recording_id", "inline(samples)"
    )


def join_samples_to_catalog(
    samples: DataFrame,
    recordings: DataFrame,
    readings: Sequence[str] = CHANNELS,
    how: str = "inner",
) -> DataFrame:
    """Deduplicate samples as in ``deduplicate_samples`` and join them to ``recordings``.

    The catalog is first replicated per chunk, so the large join needs no second shuffle of the
    samples and has no hot key.
    """
    catalog = (
        _normalize_readings(samples, ())
        .select(*_CHUNK_KEYS)
        .distinct()
        .join(recordings, "recording_id")
    )
    chunks = _collect_chunks(samples, readings).join(
        catalog.hint("shuffle_hash"), _CHUNK_KEYS, how
    )
    return chunks.selectExpr(*recordings.columns, "inline(samples)")


def build_chunk_index(samples: DataFrame, readings: Sequence[str] = ()) -> DataFrame:
    """Compute each chunk's offset within its recording, without shuffling any samples.

    ``first_idx`` is the gapless position of its first sample among the recording's ``n_rows``.
    ``following`` holds the index and ``readings`` of the next chunk's first sample, if any.
    """
    first_sample_aggs = [
        *(expr(f"min_by({name}, sample_idx) AS {name}") for name in readings),
        expr("min(sample_idx) AS sample_idx"),
    ]
    # Count distinct indexes with a bitmap of 64-bit words.
    words = _normalize_readings(samples, readings).groupBy(
        *_CHUNK_KEYS, expr("sample_idx DIV 64")
    )
    distinct_count = expr(
        "bit_count(bit_or(shiftleft(1L, int(sample_idx % 64)))) AS size"
    )
    chunks = words.agg(distinct_count, *first_sample_aggs).groupBy(*_CHUNK_KEYS)
    chunks = chunks.agg(expr("sum(size) AS size"), *first_sample_aggs)
    cumulative = SlicedGroups.of(chunks, ["recording_id"], "chunk").scan(
        {"seen": "size"}, following={"following": _sample_struct_sql(readings)}
    )
    return cumulative.rows.selectExpr(
        *_CHUNK_KEYS, "seen - size AS first_idx", "seen_total AS n_rows", "following"
    )


def join_chunk_samples(
    samples: DataFrame, chunk_index: DataFrame, readings: Sequence[str] = CHANNELS
) -> DataFrame:
    """Add each chunk's sorted ``samples`` to the output of ``build_chunk_index``.

    ``n_delivered`` is the chunk's row count before deduplication.
    """
    chunks = _collect_chunks(samples, readings).join(
        chunk_index.hint("shuffle_hash"), _CHUNK_KEYS
    )
    return chunks.withColumn("samples", sort_array("samples"))


def _normalize_readings(samples: DataFrame, readings: Sequence[str]) -> DataFrame:
    """Add the ``chunk`` key and replace NaN readings with null.

    Adding 0 turns -0.0 into 0.0, so that equal readings are bitwise identical.
    """
    return samples.selectExpr(
        "recording_id",
        f"sample_idx DIV {CHUNK_SAMPLES} AS chunk",
        "sample_idx",
        *(f"{nan_to_null(name)} + 0D AS {name}" for name in readings),
    )


def _sample_struct_sql(readings: Sequence[str]) -> str:
    return f"struct({', '.join(['sample_idx', *readings])})"


def _collect_chunks(samples: DataFrame, readings: Sequence[str]) -> DataFrame:
    """Aggregate the distinct samples and the raw row count of each chunk.

    Duplicate rows are exact copies, so ``collect_set`` keeps at most one sample per index.
    """
    chunks = _normalize_readings(samples, readings).groupBy(*_CHUNK_KEYS)
    return chunks.agg(
        expr(f"collect_set({_sample_struct_sql(readings)}) AS samples"),
        expr("count(*) AS n_delivered"),
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit the first occurrence of each sample, no matter how late its duplicates arrive.

    The state is one compressed bitmap per chunk and block of consecutive recording ids. It takes
    about one bit per sample, whereas ``dropDuplicates`` would store a full key for each.
    """
    block_offset = f"pmod(recording_id, {_RECORDINGS_PER_BITMAP})"
    keyed = stream.selectExpr(
        "*",
        f"recording_id - {block_offset} AS block",
        f"{block_offset} * {CHUNK_SAMPLES} + sample_idx % {CHUNK_SAMPLES} AS slot",
    )
    deduplicated = keyed.groupBy("block", "chunk").applyInPandasWithState(
        _drop_seen, keyed.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return deduplicated.drop("chunk", "block", "slot")


def _drop_seen(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    # Spark's output serialisation triggers this pandas warning for every batch.
    warnings.filterwarnings(
        "ignore", "The behavior of DataFrame concatenation", FutureWarning
    )
    seen = np.zeros(_RECORDINGS_PER_BITMAP * CHUNK_SAMPLES, np.uint8)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8))
    for batch in batches:
        slots, first_indices = np.unique(batch["slot"], return_index=True)
        unseen_indices = first_indices[seen[slots] == 0]
        seen[slots] = 1
        yield batch.take(unseen_indices)
    state.update((zlib.compress(np.packbits(seen)),))
