"""Pruning, feature importances and inference for forests stored as one row per tree.

A tree is an array of ``nodes`` with their class counts. The root is node 1; an internal node i
routes values up to its threshold to node 2i and the rest to node 2i + 1. The optional
``fall_weight`` column is the class weight of falls in impurities and leaf probabilities.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, sort_array
from pyspark.sql.types import StructType

from tiltwise.functions.scalars import string_array_literal
from tiltwise.operators.batches import count_predictions, to_matrix, to_vectors
from tiltwise.operators.evaluation import SCORE_DECIMALS
from tiltwise.operators.tree_shards import apply_in_shards
from tiltwise.session import checkpoint

MAX_BROADCAST_NODES = 2_000_000

_ROUTING_BATCH_SIZE = 262_144
# Target number of probabilities per task when aggregating votes across shards.
_SUMS_PER_TASK = 2_000_000

# Treat costs that differ only by floating-point error as tied, so the smaller tree is preferred.
_COST_TOLERANCE_FACTOR = 1 + 1e-12


@dataclass(frozen=True)
class PruningParams:
    """Limits for pruning a trained forest. None disables a limit.

    ``n_trees`` keeps the trees with a ``tree_id`` below it.
    """

    n_trees: int | None = None
    max_depth: int | None = None
    ccp_alpha: float | None = None


class _FlatTrees:
    """A batch of trees with sorted nodes, as flat arrays that are processed level by level."""

    def __init__(self, trees: pa.RecordBatch):
        self.nodes = trees["nodes"].flatten()
        sizes = trees["nodes"].value_lengths().to_numpy()
        self.roots = np.cumsum(sizes) - sizes
        self.root_of = np.repeat(self.roots, sizes)
        self.inner = (
            self.nodes.field("feature").is_valid().to_numpy(zero_copy_only=False)
        )
        self.n_fall = self.nodes.field("n_fall").to_numpy().astype(float)
        if "fall_weight" in trees.schema.names:
            self.n_fall *= trees["fall_weight"].to_numpy().repeat(sizes)
        self.n_rows = self.n_fall + self.nodes.field("n_other").to_numpy()
        # In node order, a tree's j-th internal node has its children at offsets 2j + 1 and 2j + 2.
        internal_rank = np.cumsum(self.inner) - self.inner
        self.left = self.root_of + 2 * (internal_rank - internal_rank[self.root_of]) + 1
        self.levels, level = [], self.roots
        while len(level := level[self.inner[level]]):
            self.levels.append(level)
            level = np.concatenate([self.left[level], self.left[level] + 1])

    def trimmed(self, params: PruningParams) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the splits retained after pruning, and a node index mapping.

        Retained nodes map to themselves and pruned nodes to their nearest retained ancestor.
        """
        is_split = np.zeros(len(self.inner), bool)
        impurity = 2 * self.n_fall * (self.n_rows - self.n_fall) / self.n_rows
        cost = impurity / self.n_rows[self.root_of] + (params.ccp_alpha or 0.0)
        for level in reversed(self.levels[: params.max_depth]):
            subtree_cost = cost[self.left[level]] + cost[self.left[level] + 1]
            is_split[level] = (cost[level] > subtree_cost * _COST_TOLERANCE_FACTOR) | (
                params.ccp_alpha is None
            )
            cost[level] = np.minimum(cost[level], subtree_cost)
        node_map = np.arange(len(is_split))
        for level in self.levels:
            is_split[level] &= node_map[level] == level
            for children in (self.left[level], self.left[level] + 1):
                node_map[children] = np.where(
                    is_split[level], children, node_map[level]
                )
        return is_split, node_map

    def leaves(self, x: np.ndarray, features: Sequence[str]) -> np.ndarray:
        """Return the leaf index for each tree and row of ``x``, with shape (n_trees, n_rows)."""
        feature_idx = pc.index_in(
            self.nodes.field("feature"), pa.array(features)
        ).fill_null(0)
        offset = feature_idx.to_numpy().astype(int) * len(x)
        threshold = self.nodes.field("threshold").fill_null(np.inf).to_numpy()
        next_node = np.where(self.inner, self.left, np.arange(len(self.inner)))
        values, row_idx = x.T.ravel(), np.arange(len(x))
        node = np.repeat(self.roots[:, None], len(x), axis=1)
        for _ in self.levels:
            node = next_node.take(node) + (
                values.take(offset.take(node) + row_idx) > threshold.take(node)
            )
        return node


def prune_trees(trees: DataFrame, params: PruningParams) -> DataFrame:
    """Limit tree count and depth, and apply cost-complexity pruning (Breiman et al., 1984).

    Working bottom-up, a split is removed if it lowers the tree's Gini impurity by no more than
    ``ccp_alpha`` for each leaf that it adds.
    """
    if params.n_trees is not None:
        trees = trees.where(f"tree_id < {params.n_trees}")

    def prune(batches):
        for batch in filter(len, batches):
            flat = _FlatTrees(batch)
            is_split, node_map = flat.trimmed(params)
            keep_mask = node_map == np.arange(len(node_map))
            fields = {
                field.name: flat.nodes.field(field.name) for field in flat.nodes.type
            }
            for name in ("feature", "threshold"):
                fields[name] = pc.if_else(is_split, fields[name], None)
            nodes = pa.StructArray.from_arrays(
                list(fields.values()), list(fields)
            ).filter(keep_mask)
            offsets = np.append(
                0, np.cumsum(np.add.reduceat(keep_mask.astype(int), flat.roots))
            )
            pruned = pa.ListArray.from_arrays(offsets.astype(np.int32), nodes)
            yield batch.set_column(
                batch.schema.get_field_index("nodes"), "nodes", pruned
            )

    return _sort_nodes(trees).mapInArrow(prune, trees.schema)


def explode_tree_nodes(trees: DataFrame) -> DataFrame:
    """Explode each tree into one row per node."""
    return trees.selectExpr("*", "inline(nodes)").drop("nodes")


def feature_importances(trees: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank ``features`` in each forest by mean decrease in impurity, normalised per tree."""
    weight = "fall_weight" if "fall_weight" in trees.columns else "1"
    nodes = explode_tree_nodes(trees).withColumn("n_fall", expr(f"n_fall * {weight}"))
    nodes = nodes.selectExpr("*", "double(n_other + n_fall) AS n")
    tree_keys = ["forest_id", "tree_id"]
    left_children = nodes.where("node % 2 = 0").selectExpr(
        *tree_keys, "node DIV 2 AS node", "n AS left_n", "n_fall AS left_fall"
    )
    # This form of the decrease is exactly 0 for a split that leaves class proportions unchanged.
    decrease = (
        "2 * pow(left_fall * n - n_fall * left_n, 2) / (n * left_n * (n - left_n))"
    )
    importance_sums = (
        nodes.join(left_children, [*tree_keys, "node"])
        .groupBy(*tree_keys, "feature")
        .agg(expr(f"sum({decrease}) AS decrease"))
        .selectExpr(
            "*", "sum(decrease) OVER (PARTITION BY forest_id, tree_id) AS total"
        )
        .where("total > 0")
        .groupBy("forest_id", "feature")
        .agg(expr("sum(decrease / total) AS shares"))
    )
    forest_features = (
        trees.select("forest_id")
        .distinct()
        .selectExpr(
            "*",
            f"posexplode({string_array_literal(features)}) AS (feature_idx, feature)",
        )
    )
    # Each tree's importances sum to 1, so a forest's total is its number of trees with a split.
    importance = (
        "coalesce(try_divide(shares, sum(shares) OVER (PARTITION BY forest_id)), 0D)"
    )
    order_by = f"round(importance, {SCORE_DECIMALS}) DESC, feature_idx DESC"
    return (
        forest_features.join(importance_sums, ["forest_id", "feature"], "left")
        .selectExpr(
            "forest_id", "feature", "feature_idx", f"{importance} AS importance"
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY forest_id ORDER BY {order_by}) AS rank",
        )
    )


def forest_probabilities(
    rows: DataFrame,
    trees: DataFrame,
    features: Sequence[str],
    pruning_grid: Sequence[PruningParams] = (PruningParams(),),
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Replace each row's feature vector ``x`` with a ``probability`` per forest and ``trim``.

    ``trim`` is the index into ``pruning_grid``. A row traverses each tree once, regardless of the
    grid size. Trees are broadcast if they total at most ``max_broadcast_nodes`` nodes. Otherwise
    no nodes are collected: tree shards are shuffled with the rows and their votes are summed.
    Duplicate rows are preserved in both cases.
    """
    keys = [*rows.drop("x").columns, "forest_id", "trim"]
    if _count_nodes(trees) <= max_broadcast_nodes:
        votes = rows.mapInArrow(
            _make_broadcast_voter(trees, features, pruning_grid), _vote_schema(rows)
        )
    else:
        votes = _aggregate_sharded_votes(
            rows, trees, features, pruning_grid, max_broadcast_nodes
        )
    return votes.selectExpr(*keys, "try_divide(votes, n_trees) AS probability")


def count_forest_predictions(
    rows: DataFrame,
    trees: DataFrame,
    features: Sequence[str],
    pruning_grid: Sequence[PruningParams] = (PruningParams(),),
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Count rows as ``n`` by ``label``, ``row_fold``, ``forest_id``, ``trim`` and ``prediction``.

    If the trees can be broadcast, counts are pre-aggregated within each task. Otherwise votes
    must first be summed across shards, and each prediction is returned with ``n`` = 1.
    """
    if _count_nodes(trees) > max_broadcast_nodes:
        probabilities = forest_probabilities(
            rows, trees, features, pruning_grid, max_broadcast_nodes
        )
        keys = ("label", "row_fold", "forest_id", "trim")
        return probabilities.selectExpr(
            *keys, "int(probability > 0.5) AS prediction", "1L AS n"
        )

    def is_fall(batch: pa.RecordBatch) -> pa.Array:
        votes = batch["votes"].to_numpy()
        n_trees = batch["n_trees"].to_numpy()
        return pa.array(votes > n_trees / 2, mask=n_trees == 0)

    vote_fn = _make_broadcast_voter(trees, features, pruning_grid)
    return count_predictions(
        rows, vote_fn, is_fall, "label int, row_fold int, forest_id bigint, trim int"
    )


def _count_nodes(trees: DataFrame) -> int:
    return trees.selectExpr("coalesce(sum(size(nodes)), 0)").first()[0]


def _make_broadcast_voter(
    trees: DataFrame, features: Sequence[str], pruning_grid: Sequence[PruningParams]
) -> Callable:
    broadcast_trees = trees.sparkSession.sparkContext.broadcast(
        _sort_nodes(trees).toArrow()
    )
    return lambda batches: _vote(batches, broadcast_trees.value, features, pruning_grid)


def _aggregate_sharded_votes(
    rows: DataFrame,
    trees: DataFrame,
    features: Sequence[str],
    pruning_grid: Sequence[PruningParams],
    max_nodes: int,
) -> DataFrame:
    """Sum votes across tree shards, scaling the number of tasks with the output size.

    A shard emits one record per row and forest, with one array element per pruning setting. These
    records are shuffled without partial aggregation: keys are unique within a task, so a map-side
    combine would only buffer them all.
    """
    indexed = checkpoint(rows.withColumn("_row", monotonically_increasing_id()))
    vote_fields = StructType.fromDDL(
        "forest_id bigint, votes array<double>, n_trees array<bigint>"
    )
    row_fields = indexed.drop("x").schema
    grid_indices = range(len(pruning_grid))

    def score_shard(
        batches: Iterator[pa.RecordBatch], shard: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch, forest_id, votes, tree_counts in _iter_forest_votes(
            batches, shard, features, pruning_grid
        ):
            arrays = map(
                to_vectors,
                (np.column_stack(votes), np.tile(tree_counts, (len(batch), 1))),
            )
            columns = [*batch.columns, np.full(len(batch), forest_id), *arrays]
            yield pa.record_batch(
                columns, names=[*row_fields.names, *vote_fields.names]
            )

    schema = StructType([*row_fields, *vote_fields])
    shard_votes = apply_in_shards(
        indexed, "_row", _sort_nodes(trees), score_shard, schema, max_nodes
    )
    n_sums = (
        indexed.count()
        * trees.select("forest_id").distinct().count()
        * len(pruning_grid)
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_sums / _SUMS_PER_TASK), n_cores)
    sum_exprs = (
        f"struct({i} trim, sum(votes[{i}]) votes, sum(n_trees[{i}]) n_trees)"
        for i in grid_indices
    )
    return (
        shard_votes.repartition(n_tasks, "_row", "forest_id")
        .groupBy(*row_fields.names, "forest_id")
        .agg(expr(f"array({', '.join(sum_exprs)}) AS _sums"))
        .selectExpr("*", "inline(_sums)")
    )


def _vote_schema(rows: DataFrame) -> StructType:
    vote_fields = StructType.fromDDL(
        "forest_id bigint, trim int, votes double, n_trees bigint"
    )
    return StructType([*rows.drop("x").schema, *vote_fields])


def _sort_nodes(trees: DataFrame) -> DataFrame:
    return trees.withColumn("nodes", sort_array("nodes"))


def _vote(
    batches: Iterator[pa.RecordBatch],
    trees: pa.Table,
    features: Sequence[str],
    pruning_grid: Sequence[PruningParams],
) -> Iterator[pa.RecordBatch]:
    for rows, forest_id, votes, tree_counts in _iter_forest_votes(
        batches, trees, features, pruning_grid
    ):
        grid_idx, row_idx = np.divmod(
            np.arange(len(pruning_grid) * len(rows)), len(rows)
        )
        repeated = rows.take(row_idx)
        vote_columns = [
            np.full(len(row_idx), forest_id),
            grid_idx.astype(np.int32),
            np.concatenate(votes),
        ]
        yield pa.record_batch(
            [*repeated.columns, *vote_columns, np.array(tree_counts)[grid_idx]],
            names=[*repeated.schema.names, "forest_id", "trim", "votes", "n_trees"],
        )


def _iter_forest_votes(
    batches: Iterator[pa.RecordBatch],
    trees: pa.Table,
    features: Sequence[str],
    pruning_grid: Sequence[PruningParams],
) -> Iterator[tuple[pa.RecordBatch, int, list[np.ndarray], list[int]]]:
    """Yield ``(rows, forest_id, votes, tree_counts)`` for each batch slice and forest.

    ``rows`` excludes ``x``. ``votes`` and ``tree_counts`` have one entry per pruning setting.
    """
    forests = []
    for forest_id in pc.unique(trees["forest_id"]).to_pylist():
        forest_trees = trees.filter(pc.field("forest_id") == forest_id).sort_by(
            "tree_id"
        )
        (forest_trees,) = forest_trees.combine_chunks().to_batches()
        flat, tree_ids = _FlatTrees(forest_trees), forest_trees["tree_id"].to_numpy()
        leaf_probs = [
            (flat.n_fall / flat.n_rows)[flat.trimmed(params)[1]]
            for params in pruning_grid
        ]
        tree_counts = [
            len(tree_ids) if p.n_trees is None else np.searchsorted(tree_ids, p.n_trees)
            for p in pruning_grid
        ]
        forests.append((forest_id, flat, leaf_probs, tree_counts))
    for batch in batches:
        for forest_id, flat, leaf_probs, tree_counts in forests:
            slice_size = max(_ROUTING_BATCH_SIZE // len(flat.roots), 1)
            for start in range(0, len(batch), slice_size):
                rows = batch.slice(start, slice_size)
                leaves = flat.leaves(to_matrix(rows["x"]), features)
                votes = [
                    probs.take(leaves[:n]).sum(axis=0)
                    for probs, n in zip(leaf_probs, tree_counts)
                ]
                yield rows.drop_columns("x"), forest_id, votes, tree_counts
