"""Random forests, stored as a DataFrame with one row per tree."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tiltwise.models.base import Detector, Fit, Fitted, TrainingSet
from tiltwise.models.growing import CROWN_LEVELS, TreeGroup, grow_top_levels
from tiltwise.models.passes import TrainingPasses
from tiltwise.models.splitting import Splitter
from tiltwise.models.subtrees import grow_subtrees
from tiltwise.models.thresholds import candidate_thresholds
from tiltwise.operators.trees import (
    PruningParams,
    forest_probabilities,
    count_forest_predictions,
    prune_trees,
)
from tiltwise.session import checkpoint, union_all

# Maximum nodes in memory per pass while growing the top levels, regardless of data size.
# Finished nodes are checkpointed whenever an eighth of this number has accumulated.
MAX_GROWING_NODES = 8_000_000
# A single task grows the subtree of a node with up to this many rows. Does not affect the result.
SUBTREE_ROWS = 1_000_000

_TREES_PER_GROUP = 25
_MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class RandomForest(Detector):
    """Random forest of Gini trees trained on bootstrap samples of unscaled features.

    Each node evaluates floor(sqrt(d)) of the d features, at the edges of up to ``n_bins`` bins.
    ``fall_weight`` is the class weight of falls in impurity, pruning and leaf probabilities. It
    does not apply to bootstrap sampling or to ``min_leaf``, which counts bootstrap samples
    including duplicates.
    """

    n_trees: int
    max_depth: int
    min_leaf: int = 1
    ccp_alpha: float | None = None
    seed: int = 1
    n_bins: int = 128
    fall_weight: float = 1.0

    def __post_init__(self):
        sizes = (self.n_trees, self.max_depth, self.min_leaf, self.n_bins - 1)
        if min(sizes) < 1 or self.fall_weight <= 0 or self.max_depth > _MAX_TREE_DEPTH:
            raise ValueError(
                f"Sizes must be positive, and the depth at most {_MAX_TREE_DEPTH}: {self}"
            )

    @property
    def trim(self) -> PruningParams:
        return PruningParams(self.n_trees, self.max_depth, self.ccp_alpha)

    @staticmethod
    def fit_many(training: TrainingSet, fits: Sequence[Fit]) -> "FittedForests":
        return FittedForests(training, fits)


class _GrowthParams(NamedTuple):
    """Parameters that determine how trees are grown.

    Fits that differ only in tree count, depth or pruning are derived from one trained forest.
    """

    held_out: frozenset[int]
    min_leaf: int
    seed: int
    n_bins: int
    fall_weight: float


class FittedForests(Fitted):
    """Trained forests. The predicted ``probability`` is the mean leaf fall fraction over trees."""

    def __init__(self, training: TrainingSet, fits: Sequence[Fit]):
        super().__init__(training, fits)
        params_per_fit = [
            _GrowthParams(
                fit.held_out,
                *(getattr(fit.detector, name) for name in _GrowthParams._fields[1:]),
            )
            for fit in fits
        ]
        growth_params = sorted(
            dict.fromkeys(params_per_fit), key=lambda params: sorted(params.held_out)
        )
        self._trims = list(dict.fromkeys(fit.detector.trim for fit in fits))
        self._cuts = [
            (growth_params.index(params), self._trims.index(fit.detector.trim))
            for params, fit in zip(params_per_fit, fits)
        ]
        self._grown = _train_trees(
            training,
            growth_params,
            n_trees=max(pruning.n_trees for pruning in self._trims),
            max_depth=max(pruning.max_depth for pruning in self._trims),
        )

    def trees(self, index: int = 0) -> DataFrame:
        """Return one fit's pruned trees in the ``forest_trees`` schema, with ``fall_weight``."""
        forest_id, pruning_index = self._cuts[index]
        return prune_trees(
            self._grown.where(f"forest_id = {forest_id}"), self._trims[pruning_index]
        )

    def _predict(self, rows: DataFrame, held_out_only: bool) -> DataFrame:
        probabilities = forest_probabilities(
            rows, self._grown, self.training.features, self._trims
        )
        return self._by_fit(probabilities, held_out_only).selectExpr(
            "*", "probability AS score", "int(probability > 0.5) AS prediction"
        )

    def _tally(self, rows: DataFrame, held_out_only: bool) -> DataFrame:
        counts = count_forest_predictions(
            rows, self._grown, self.training.features, self._trims
        )
        return self._by_fit(counts, held_out_only)

    def _by_fit(self, output_df: DataFrame, held_out_only: bool) -> DataFrame:
        joined_df = self._tagged(
            output_df, ["forest_id", "trim"], "forest_id bigint, trim int", self._cuts
        )
        return joined_df.where("held_out" if held_out_only else "true")


def _train_trees(
    training: TrainingSet,
    growth_params: list[_GrowthParams],
    n_trees: int,
    max_depth: int,
) -> DataFrame:
    """Train the forests and return one row per tree; ``forest_id`` indexes ``growth_params``."""
    groups = _build_tree_groups(training, growth_params, n_trees, max_depth)

    def build_nodes_df(
        node_tables: list[pa.Table], pending_groups: list[TreeGroup]
    ) -> DataFrame:
        df = training.rows.sparkSession.createDataFrame(
            pa.concat_tables(node_tables).combine_chunks()
        )
        return (
            df.union(grow_subtrees(training, pending_groups, SUBTREE_ROWS))
            if pending_groups
            else df
        )

    checkpoints, node_tables, pending_groups = [], [], []
    with TrainingPasses(training, len(groups)) as passes:
        for nodes, completed_groups in grow_top_levels(
            passes, groups, MAX_GROWING_NODES
        ):
            if sum(map(len, node_tables)) > MAX_GROWING_NODES / 8:
                checkpoints.append(
                    checkpoint(build_nodes_df(node_tables, pending_groups))
                )
                node_tables, pending_groups = [], []
            node_tables.append(nodes)
            pending_groups += [
                group for group in completed_groups if len(group.aside.trees)
            ]
    node_struct = "struct(node, feature, threshold, n_other, n_fall)"
    weight_col = lit([float(params.fall_weight) for params in growth_params])[
        col("forest_id")
    ]
    trees = union_all(
        [*checkpoints, build_nodes_df(node_tables, pending_groups)]
    ).groupBy("tree_id", "forest_id")
    trees = trees.agg(expr(f"collect_list({node_struct}) AS nodes"))
    return checkpoint(trees.withColumn("fall_weight", weight_col))


def _build_tree_groups(
    training: TrainingSet,
    growth_params: list[_GrowthParams],
    n_trees: int,
    max_depth: int,
) -> list[TreeGroup]:
    thresholds = candidate_thresholds(
        training, {(params.held_out, params.n_bins) for params in growth_params}
    )
    nodes_per_tree = min(
        2**max_depth, 2**CROWN_LEVELS + max_depth * training.count() // SUBTREE_ROWS
    )
    trees_per_group = min(_TREES_PER_GROUP, max(MAX_GROWING_NODES // nodes_per_tree, 1))
    groups = []
    for forest_id, (held_out, min_leaf, seed, n_bins, fall_weight) in enumerate(
        growth_params
    ):
        # Use a different seed per fold so that averaging over folds also reduces sampling noise.
        seed = zlib.crc32(repr((seed, sorted(held_out))).encode())
        split_params = (
            thresholds[held_out, n_bins],
            max_depth,
            min_leaf,
            fall_weight,
            seed,
        )
        splitter = Splitter(forest_id, training.features, *split_params)
        for tree_ids in batched(range(n_trees), trees_per_group):
            groups.append(TreeGroup(tree_ids, held_out, splitter, SUBTREE_ROWS))
    return groups
