"""Jobs that apply or inspect saved detectors: ``linear_models`` and ``forest_trees``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tiltwise.functions.scalars import double, sigmoid
from tiltwise.operators.batches import repartition_if_small, vector
from tiltwise.operators.features import to_design_matrix, window_features
from tiltwise.operators.linear_scoring import (
    alarm_episodes,
    decision_mesh,
    linear_margins,
)
from tiltwise.operators.trees import (
    PruningParams,
    feature_importances,
    forest_probabilities,
    prune_trees,
    explode_tree_nodes,
)
from tiltwise.plans.inputs import Design, load_features
from tiltwise.schema import FEATURES, GRID_POINTS
from tiltwise.session import union_all
from tiltwise.sources.tables import read_table


def score_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin and prediction of each saved linear detector for each recording.

    ``probability`` is null for non-logistic models.
    """
    models = read_table(spark, data_dir, "linear_models")
    return linear_margins(
        load_features(spark, data_dir), models, ["recording_id"]
    ).selectExpr(
        "model_id",
        "recording_id",
        "margin",
        "int(margin > 0) AS prediction",
        f"IF(is_logistic, {sigmoid('margin')}, NULL) AS probability",
    )


def fall_episodes(
    spark: SparkSession,
    data_dir: str,
    length: int = GRID_POINTS,
    stride: int = GRID_POINTS // 2,
) -> DataFrame:
    """Detect falls in long recordings by scoring sliding windows and merging consecutive alarms."""
    windows = window_features(
        read_table(spark, data_dir, "sensor_samples"), length, stride
    )
    models = read_table(spark, data_dir, "linear_models")
    margins = linear_margins(windows, models, ["recording_id", "window_idx"])
    return alarm_episodes(margins, length, stride)


def decision_grid(spark: SparkSession, data_dir: str, step: float = 0.02) -> DataFrame:
    """Compute each two-feature detector's decision regions on a mesh covering the training data."""
    train_df = to_design_matrix(load_features(spark, data_dir)).where("split = 'train'")
    return decision_mesh(train_df, read_table(spark, data_dir, "linear_models"), step)


def score_saved_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved forest's fall probability and prediction for every complete recording."""
    features = Design.from_samples(spark, data_dir).rows
    features = repartition_if_small(
        features.selectExpr("recording_id", f"{vector(FEATURES)} AS x")
    )
    probabilities = forest_probabilities(
        features, read_table(spark, data_dir, "forest_trees"), FEATURES
    )
    return probabilities.selectExpr(
        "forest_id",
        "recording_id",
        "probability",
        "int(probability > 0.5) AS prediction",
    )


def prune_saved_forests(
    spark: SparkSession, data_dir: str, strengths: Sequence[float] = (0.001, 0.002)
) -> DataFrame:
    """Return each saved tree's remaining nodes after cost-complexity pruning at each strength."""
    trees = read_table(spark, data_dir, "forest_trees")
    pruned_dfs = (
        explode_tree_nodes(
            prune_trees(trees, PruningParams(ccp_alpha=ccp_alpha))
        ).selectExpr(
            f"{double(ccp_alpha)} AS ccp_alpha",
            "forest_id",
            "tree_id",
            "node",
            "feature IS NULL AS is_leaf",
            "feature",
            "threshold",
            "n_other",
            "n_fall",
        )
        for ccp_alpha in strengths
    )
    return union_all(pruned_dfs)


def saved_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each saved forest by their mean decrease in impurity."""
    return feature_importances(read_table(spark, data_dir, "forest_trees"), FEATURES)
