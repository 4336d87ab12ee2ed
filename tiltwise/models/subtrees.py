"""Grow the subtrees below each tree's top levels in a single shuffle, regardless of their size.

The nodes deferred by each tree group are assigned to buckets of bounded size (the ``lot`` column).
One pass sends each row, packed as a byte per feature, to the bucket of the node it reaches in each
tree. Each bucket's task then fully grows its subtrees with the same split logic as the top levels,
and the resulting nodes stay on the executors.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiltwise.models.base import TrainingSet
from tiltwise.models.growing import TreeGroup, iter_binned_features
from tiltwise.models.passes import TrainingBlock
from tiltwise.models.splitting import (
    NODE_COLUMNS,
    NODES_AT_ONCE,
    Nodes,
    Splitter,
    route_to_children,
)
from tiltwise.operators.batches import to_matrix, repartition_if_small

_PACKED_ROWS_SCHEMA = "lot int, grove int, members binary"
_BUCKETS_PER_CORE = 2


def grow_subtrees(
    training: TrainingSet, groups: Sequence[TreeGroup], max_bucket_rows: int
) -> DataFrame:
    """Grow all deferred subtrees and return their nodes.

    A bucket holds up to ``max_bucket_rows`` rows in addition to those of its first node.
    """
    sc = training.rows.sparkSession.sparkContext
    cumulative_sizes = [group.aside.sizes.cumsum() for group in groups]
    target_rows = (
        sum(ends[-1] for ends in cumulative_sizes)
        // (_BUCKETS_PER_CORE * sc.defaultParallelism)
        + 1
    )
    buckets, n_buckets = [], 0
    for ends in cumulative_sizes:
        buckets.append(
            n_buckets
            + np.unique(ends // min(max_bucket_rows, target_rows), return_inverse=True)[
                1
            ]
        )
        n_buckets = int(buckets[-1][-1]) + 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, labels, folds = (
                column.to_numpy() for column in batch.drop_columns("x").columns
            )
            for held_out, group_ids in groupby(
                range(len(groups)), lambda i: groups[i].held_out
            ):
                group_ids, is_train = list(group_ids), ~np.isin(folds, [*held_out])
                block = TrainingBlock(
                    ids[is_train], labels[is_train], to_matrix(batch["x"])[is_train]
                )
                for group_id, bins in zip(
                    group_ids,
                    iter_binned_features(block, [groups[i] for i in group_ids]),
                ):
                    yield _pack_rows_by_bucket(
                        groups[group_id], group_id, buckets[group_id], block, bins
                    )

    def grow_bucket(bucket: pa.Table) -> pa.Table:
        group = groups[bucket["grove"][0].as_py()]
        records = np.frombuffer(
            b"".join(bucket["members"].to_pylist()), _packed_row_dtype(group.splitter)
        )
        root_idx, node_idx = np.unique(records["place"], return_inverse=True)
        return pa.concat_tables(
            _grown(group.splitter, group.aside.take(root_idx), records, node_idx)
        )

    packed_df = repartition_if_small(training.vectors()).mapInArrow(
        pack_partition, _PACKED_ROWS_SCHEMA
    )
    return (
        packed_df.repartitionById(n_buckets, "lot")
        .groupBy("lot")
        .applyInArrow(grow_bucket, NODE_COLUMNS)
    )


def _packed_row_dtype(splitter: Splitter) -> np.dtype:
    """Return the dtype of a shuffled row: deferred node index, bootstrap count, label and bins."""
    bins = splitter.bins(np.empty((0, len(splitter.features))))
    fields = {
        "place": "<i4",
        "copies": "u1",
        "label": "u1",
        "bins": (bins.dtype, (len(bins),)),
    }
    return np.dtype([*fields.items()])


def _pack_rows_by_bucket(
    grove: TreeGroup,
    number: int,
    node_buckets: np.ndarray,
    block: TrainingBlock,
    bins: np.ndarray,
) -> pa.RecordBatch:
    node_idx, row_idx, weights = grove.rows_aside(block, bins)
    order = np.argsort(node_buckets.take(node_idx), kind="stable")
    records = np.empty(len(node_idx), _packed_row_dtype(grove.splitter))
    row_idx = row_idx.take(order)
    records["place"], records["copies"] = node_idx.take(order), weights.take(order)
    records["label"], records["bins"] = block.labels.take(row_idx), bins.T.copy().take(
        row_idx, axis=0
    )
    bucket_ids, starts = np.unique(
        node_buckets.take(records["place"]), return_index=True
    )
    payloads = [chunk.tobytes() for chunk in np.split(records, starts)[1:]]
    return pa.record_batch(
        {
            "lot": bucket_ids.astype(np.int32),
            "grove": np.full(len(bucket_ids), number, np.int32),
            "members": pa.array(payloads, pa.binary()),
        }
    )


def _grown(
    splitter: Splitter, nodes: Nodes, members: np.ndarray, node_idx: np.ndarray
) -> Iterator[pa.Table]:
    """Grow the subtrees rooted at ``nodes`` and yield their finished nodes level by level.

    ``node_idx`` maps each packed row in ``members`` to its root in ``nodes``.
    """
    bins = np.ascontiguousarray(members["bins"].T)
    labels = members["label"].copy()
    row_idx, weights = np.arange(len(members)), members["copies"]
    while len(nodes.trees):
        chunk_splits = []
        for start in range(0, len(nodes.trees), NODES_AT_ONCE):
            chunk = nodes.take(slice(start, start + NODES_AT_ONCE))
            in_chunk = np.flatnonzero(
                (node_idx >= start) & (node_idx < start + NODES_AT_ONCE)
            )
            histograms = splitter.count(
                chunk,
                bins,
                labels,
                node_idx[in_chunk] - start,
                row_idx[in_chunk],
                weights[in_chunk],
            )
            chunk_splits.append(splitter.choose(chunk, histograms))
        splits = tuple(map(np.concatenate, zip(*chunk_splits)))
        finished, nodes, child_idx = splitter.apply(nodes, splits)
        node_idx = route_to_children((*splits[:2], child_idx), bins, node_idx, row_idx)
        node_idx, row_idx, weights = (
            arr.compress(node_idx >= 0) for arr in (node_idx, row_idx, weights)
        )
        yield finished
