"""Conversion between Arrow batches and NumPy matrices, and aggregation of matrix summaries."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

# A summary is an array or a plain tuple of arrays and numbers.
Summaries = Iterable[tuple[int, Any]]

_PARTIAL_SUMMARY_SCHEMA = "key bigint, origin int, summary binary"
_FAN_IN = 64
_MAX_COLLECTED_BYTES = 8 << 20


def vector(columns: Sequence[str]) -> str:
    """Return a SQL expression that combines ``columns`` into an array of doubles."""
    return f"array({', '.join(f'double({name})' for name in columns)})"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty column of equal-length arrays as a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten()
    if values.null_count:
        raise ValueError(
            "Feature vectors must be complete; leave out rows with null features."
        )
    return values.to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def repartition_if_small(rows: DataFrame, key: str = "recording_id") -> DataFrame:
    """Repartition materialized rows before costly work if they have fewer partitions than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, key) if rows.rdd.getNumPartitions() < cores else rows


def count_predictions(
    rows: DataFrame,
    score: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    is_fall: Callable[[pa.RecordBatch], pa.Array],
    key_schema: str,
) -> DataFrame:
    """Count scored rows as ``n``, grouped by the ``key_schema`` (DDL) columns and ``prediction``.

    Counts are partial aggregates computed per batch, so a group may have several output rows.
    """
    key_columns = StructType.fromDDL(key_schema).names

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in score(batches):
            predictions = batch.select(key_columns).append_column(
                "prediction", is_fall(batch).cast("int32")
            )
            groups = pa.table(predictions).group_by(
                predictions.schema.names, use_threads=False
            )
            counts = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "n"}
            )
            yield from counts.to_batches()

    return rows.mapInArrow(count_partition, f"{key_schema}, prediction int, n bigint")


def reduce_batches(
    rows: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summaries],
    merge: Callable[[Any, Any], Any],
    summary_bytes: int,
    tasks_per_key: int,
    finish: Callable[[int, Any], Any] = lambda key, total: total,
) -> dict[int, Any]:
    """Map each batch to (key, summary) pairs, merge them by key, and ``finish`` each total.

    The number of keys must be bounded by the model, not the data; ``summary_bytes`` is the total
    size of one summary per key. Each task first merges its own batches. Unless these partial
    results are small, they are tree-reduced and finalized on the executors, and only the output of
    ``finish`` is collected to the driver.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch], *, is_root: bool
    ) -> Iterator:
        partition_id = TaskContext.get().partitionId()
        summaries = (
            pair for batch in batches if len(batch) for pair in summarize(batch)
        )
        yield reduce_to_batch(
            (((key, partition_id), summary) for key, summary in summaries), is_root
        )

    def merge_partition(
        batches: Iterator[pa.RecordBatch], *, is_root: bool
    ) -> Iterator[pa.RecordBatch]:
        yield reduce_to_batch(_deserialize_summaries(batches), is_root)

    def reduce_to_batch(summaries: Iterable[tuple], is_root: bool) -> pa.RecordBatch:
        totals = _merged(summaries, merge)
        if is_root:
            totals = {
                group_key: finish(group_key[0], total)
                for group_key, total in totals.items()
            }
        return _serialize_summaries(totals)

    is_small, is_root = (
        tasks_per_key * summary_bytes <= _MAX_COLLECTED_BYTES,
        tasks_per_key == 1,
    )
    partials = rows.mapInArrow(
        partial(summarize_partition, is_root=is_root), _PARTIAL_SUMMARY_SCHEMA
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    while not (is_small or is_root):
        tasks_per_key = math.ceil(tasks_per_key / _FAN_IN)
        is_root = tasks_per_key == 1
        # Assign keys round-robin; with a few expensive keys, hash partitioning would cause skew.
        target_partition = expr(
            f"int((pmod(key, {cores}) * {tasks_per_key} + origin) % {cores})"
        )
        partials = (
            partials.selectExpr("key", f"origin % {tasks_per_key} AS origin", "summary")
            .repartitionById(cores, target_partition)
            .mapInArrow(
                partial(merge_partition, is_root=is_root), _PARTIAL_SUMMARY_SCHEMA
            )
        )
    collected = _deserialize_summaries(partials.toArrow().to_batches())
    totals = _merged(((key, summary) for (key, _), summary in collected), merge)
    return (
        totals
        if is_root
        else {key: finish(key, total) for key, total in totals.items()}
    )


def _merged(summaries: Iterable[tuple], merge: Callable) -> dict:
    totals = {}
    for key, summary in summaries:
        totals[key] = merge(totals[key], summary) if key in totals else summary
    return totals


def _serialize_summaries(totals: dict[tuple[int, int], Any]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": pa.array([key for key, _ in totals], pa.int64()),
            "origin": pa.array([origin for _, origin in totals], pa.int32()),
            "summary": pa.array(
                [pickle.dumps(total) for total in totals.values()], pa.binary()
            ),
        }
    )


def _deserialize_summaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Any]]:
    for batch in batches:
        for key, origin, summary in zip(*batch.columns):
            yield (key.as_py(), origin.as_py()), pickle.loads(summary.as_buffer())
