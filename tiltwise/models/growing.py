"""Grow the top levels of many forests together, one level per pass (Panda et al., 2009).

Tasks compute class counts per open node, feature and threshold. The counts are summed in a
shuffle, and only the chosen splits return to the driver. This is efficient for a few nodes with
many rows each. Below the first levels, any node whose rows fit in one task is deferred to
``subtrees``.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tiltwise.models.passes import TrainingBlock, TrainingPasses
from tiltwise.models.splitting import (
    NODES_AT_ONCE,
    Nodes,
    Splits,
    Splitter,
    route_to_children,
    downcast_counts,
)

_log = logging.getLogger(__name__)

_NODES_PER_REQUEST = NODES_AT_ONCE

# These top levels have so few nodes that aggregating counts is no costlier than shuffling rows.
CROWN_LEVELS = 4

# Routes encode a child as an open node index (>= 0), a leaf (-1) or a deferred node (-2, -3, ...).
_LEAF = -1


class TreeGroup:
    """A batch of one forest's trees whose top levels are grown on the rows outside ``held_out``.

    Nodes with up to ``subtree_rows`` bootstrap samples are deferred and collected in ``aside``.
    """

    def __init__(
        self,
        trees: Sequence[int],
        held_out: frozenset[int],
        splitter: Splitter,
        subtree_rows: int,
    ):
        self.held_out = held_out
        self.splitter = splitter
        self._subtree_rows = subtree_rows
        self._trees = np.array(trees)
        self._open = Nodes(
            self._trees, np.ones(len(trees), int), np.zeros(len(trees), int)
        )
        self.aside = self._open.take(slice(0))
        self._routes = []

    @property
    def is_growing(self) -> bool:
        return len(self._open.trees) > 0

    @property
    def n_held(self) -> int:
        """Number of nodes in memory: open nodes, deferred nodes and those in the routing tables."""
        n_routing_nodes = sum(len(feature) for feature, _, _ in self._routes)
        return len(self._open.trees) + len(self.aside.trees) + n_routing_nodes

    def requests(self) -> list["_Counting"]:
        offsets = range(0, len(self._open.trees), _NODES_PER_REQUEST)
        return [
            _Counting(
                self,
                offset,
                self._open.take(slice(offset, offset + _NODES_PER_REQUEST)),
            )
            for offset in offsets
        ]

    def split(self, answers: list[Splits]) -> pa.Table:
        """Apply the splits chosen for ``requests`` and return the newly finished nodes."""
        splits = tuple(map(np.concatenate, zip(*answers)))
        finished_nodes, children, child_indices = self.splitter.apply(
            self._open, splits
        )
        is_deferred = (children.sizes <= self._subtree_rows) & (
            len(self._routes) + 1 >= CROWN_LEVELS
        )
        deferred_codes = _LEAF - len(self.aside.trees) - is_deferred.cumsum()
        child_codes = np.append(
            np.where(is_deferred, deferred_codes, (~is_deferred).cumsum() - 1), _LEAF
        )
        self._routes.append((*splits[:2], child_codes[child_indices]))
        self._open = children.take(~is_deferred)
        self.aside = Nodes(
            *map(np.concatenate, zip(self.aside, children.take(is_deferred)))
        )
        return finished_nodes

    def locate(
        self, block: TrainingBlock, bins: np.ndarray, trees: np.ndarray
    ) -> Iterator[tuple]:
        """Yield node indices, row indices and bootstrap weights per level, from the roots down."""
        weights = self.splitter.copies(trees, block.ids).ravel()
        in_bag = np.flatnonzero(weights > 0)
        tree_idx = in_bag // max(len(block.ids), 1)
        node_idx = np.searchsorted(self._trees, trees).take(tree_idx)
        row_idx, weights = in_bag - tree_idx * len(block.ids), weights.take(in_bag)
        yield node_idx, row_idx, weights
        for level, route in enumerate(self._routes):
            if level:
                active = np.flatnonzero(node_idx >= 0)
                node_idx, row_idx, weights = (
                    array.take(active) for array in (node_idx, row_idx, weights)
                )
            node_idx = route_to_children(route, bins, node_idx, row_idx)
            yield node_idx, row_idx, weights

    def rows_aside(self, block: TrainingBlock, bins: np.ndarray) -> list[np.ndarray]:
        """Return ``aside`` indices, row indices and bootstrap weights of rows in deferred nodes."""
        assignments = []
        for node_idx, row_idx, weights in self.locate(
            block, bins, np.unique(self.aside.trees)
        ):
            deferred = np.flatnonzero(node_idx < _LEAF)
            assignments.append(
                (
                    _LEAF - 1 - node_idx.take(deferred),
                    row_idx.take(deferred),
                    weights.take(deferred),
                )
            )
        return [*map(np.concatenate, zip(*assignments))]


@dataclass(frozen=True, eq=False)
class _Counting:
    """A request for the class counts of a tree group's open ``nodes``, from index ``first`` on."""

    grove: TreeGroup
    first: int
    nodes: Nodes

    @property
    def held_out(self) -> frozenset[int]:
        return self.grove.held_out

    @property
    def summary_bytes(self) -> int:
        return 4 * len(self.nodes.trees) * self.grove.splitter.counts_per_node

    @property
    def work(self) -> float:
        return len(np.unique(self.nodes.trees))

    def count(self, block: TrainingBlock, bins: np.ndarray) -> np.ndarray:
        *_, (node_idx, row_idx, weights) = self.grove.locate(
            block, bins, np.unique(self.nodes.trees)
        )
        selected = np.flatnonzero(
            (node_idx >= self.first) & (node_idx < self.first + len(self.nodes.trees))
        )
        assignments = (
            node_idx.take(selected) - self.first,
            row_idx.take(selected),
            weights.take(selected),
        )
        return self.grove.splitter.count(self.nodes, bins, block.labels, *assignments)

    def finish(self, counts: np.ndarray) -> Splits:
        return self.grove.splitter.choose(self.nodes, counts)


def grow_top_levels(
    passes: TrainingPasses, groups: Sequence[TreeGroup], max_nodes: int
) -> Iterator[tuple[pa.Table, list[TreeGroup]]]:
    """Yield the nodes finished in each pass and the tree groups whose top levels it completed.

    Each pass processes as many groups as fit within ``max_nodes``, and at least one. The rest
    wait for a later pass.
    """
    while groups := [group for group in groups if group.is_growing]:
        n_scheduled = np.searchsorted(
            np.cumsum([group.n_held for group in groups]), max_nodes
        )
        requests_by_group = {
            group: group.requests() for group in groups[: max(n_scheduled, 1)]
        }
        _log.info(
            "Growing %d of %d unfinished groves by a level",
            len(requests_by_group),
            len(groups),
        )
        requests = [
            request for batch in requests_by_group.values() for request in batch
        ]
        splits = iter(passes.run(requests, _count, _add_counts))
        node_tables = [
            group.split([next(splits) for _ in batch])
            for group, batch in requests_by_group.items()
        ]
        yield pa.concat_tables(node_tables), [
            group for group in requests_by_group if not group.is_growing
        ]


def iter_binned_features(
    block: TrainingBlock, groups: Sequence[TreeGroup]
) -> Iterator[np.ndarray]:
    """Yield the block's binned features for each tree group.

    Consecutive groups usually share thresholds, in which case the bins are reused.
    """
    thresholds = bins = None
    for group in groups:
        if group.splitter.thresholds is not thresholds:
            thresholds = group.splitter.thresholds
            bins = group.splitter.bins(block.x)
        yield bins


def _count(block: TrainingBlock, requests: list[_Counting]) -> Iterator[np.ndarray]:
    bins_per_request = iter_binned_features(
        block, [request.grove for request in requests]
    )
    return (
        request.count(block, bins) for request, bins in zip(requests, bins_per_request)
    )


def _add_counts(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return downcast_counts(np.add(one, other, dtype=np.uint64))
