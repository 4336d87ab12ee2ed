"""Aggregation passes over the training data, each shared by many models."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr

from tiltwise.models.base import TrainingSet
from tiltwise.operators.batches import Summaries, reduce_batches, to_matrix
from tiltwise.session import run_in_parallel

# Per-task memory budget for summaries. Requests that exceed it run in an additional job.
MAX_PASS_BYTES = 192 << 20

MIN_TASK_ROWS, MAX_LANE_ROWS = 4096, 32_768
MAX_TASK_ROWS = 2_000_000


class TrainingBlock(NamedTuple):
    """A batch of training rows within a task, as NumPy arrays."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray


class AggregationRequest(Protocol):
    """A model's aggregation over the rows outside ``held_out``; ``work`` is its relative cost."""

    held_out: frozenset[int]
    summary_bytes: int
    work: float

    def finish(self, total: Any) -> Any:
        """Reduce the merged summaries of all blocks to a small result."""


def splitmix64(values: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Hash integers to deterministic pseudo-random bits with the SplitMix64 finaliser."""
    bits = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salts)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits


class TrainingPasses:
    """Context manager that keeps the training rows cached and evenly partitioned.

    Rows are sharded across the cores. If there are too few rows to use every core, the requests
    are also split into groups called *lanes*. Every task returns one summary per request, so
    replicating a small dataset per lane is cheaper than splitting it into tiny partitions.
    """

    def __init__(self, training: TrainingSet, n_requests: int):
        n_rows = training.count()
        cores = training.rows.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            min(math.ceil(n_rows / MIN_TASK_ROWS), math.ceil(cores / n_requests)),
            min(math.ceil(n_rows / MAX_LANE_ROWS), cores),
            math.ceil(n_rows / MAX_TASK_ROWS),
        )
        n_lanes = max(min(cores // n_shards, n_requests), 1)
        partition_id = expr(
            f"int(lane * {n_shards} + pmod(xxhash64(recording_id), {n_shards}))"
        )
        df = training.vectors().selectExpr(
            "*", f"explode(sequence(0, {n_lanes - 1})) AS lane"
        )
        self._rows = df.repartitionById(n_shards * n_lanes, partition_id)
        self._n_shares, self._n_lanes = n_shards, n_lanes

    def __enter__(self) -> "TrainingPasses":
        self._rows.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._rows.unpersist()

    def run(
        self,
        requests: Sequence[AggregationRequest],
        summarize: Callable[[TrainingBlock, list], Iterator],
        merge: Callable = np.add,
    ) -> list:
        """Run the aggregations and return their results in request order.

        ``summarize`` receives a block and consecutive requests with the same ``held_out``, and
        yields one summary per request. ``merge`` combines the summaries of two blocks.
        """
        chunks, remaining_bytes = [[]], MAX_PASS_BYTES
        for request in requests:
            if chunks[-1] and request.summary_bytes > remaining_bytes:
                chunks.append([])
                remaining_bytes = MAX_PASS_BYTES
            chunks[-1].append(request)
            remaining_bytes -= request.summary_bytes / self._n_lanes
        if len(chunks) == 1:
            return self._run_job(chunks[0], summarize, merge)
        # Overlap jobs so the next one can use the cores left idle by straggler tasks.
        jobs = [partial(self._run_job, chunk, summarize, merge) for chunk in chunks]
        return [
            *chain.from_iterable(
                run_in_parallel(self._rows.sparkSession, jobs, threads=2)
            )
        ]

    def _run_job(
        self, requests: list[AggregationRequest], summarize: Callable, merge: Callable
    ) -> list:
        work = np.cumsum([request.work for request in requests])
        splits = np.searchsorted(
            work, np.linspace(0, work[-1], self._n_lanes + 1)[1:-1], "right"
        )
        lanes = [lane.tolist() for lane in np.split(np.arange(len(requests)), splits)]

        def summarize_batch(batch: pa.RecordBatch) -> Summaries:
            column_names = ("recording_id", "label", "row_fold", "lane")
            ids, labels, folds, row_lanes = (
                batch[name].to_numpy() for name in column_names
            )
            for lane in np.unique(row_lanes):
                for held_out, keys in groupby(
                    lanes[lane], lambda key: requests[key].held_out
                ):
                    keys, mask = list(keys), (row_lanes == lane) & ~np.isin(
                        folds, [*held_out]
                    )
                    block = TrainingBlock(
                        ids[mask], labels[mask], to_matrix(batch["x"])[mask]
                    )
                    yield from zip(
                        keys, summarize(block, [requests[key] for key in keys])
                    )

        results = reduce_batches(
            self._rows,
            summarize_batch,
            merge,
            summary_bytes=sum(request.summary_bytes for request in requests),
            tasks_per_key=self._n_shares,
            finish=lambda key, total: requests[key].finish(total),
        )
        return [results[key] for key in range(len(requests))]
