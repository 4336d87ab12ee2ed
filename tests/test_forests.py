from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, frame, load_table, to_features_and_labels
from tiltwise.models import growing, passes, subtrees
from tiltwise.models.base import Fit, TrainingSet
from tiltwise.models.forest import RandomForest
from tiltwise.operators.batches import vector
from tiltwise.operators.trees import (
    PruningParams,
    feature_importances,
    forest_probabilities,
    prune_trees,
)
from tiltwise.plans import detectors, saved_models
from tiltwise.plans.inputs import Design
from tiltwise.schema import FEATURES
from tiltwise.session import create_small_dataframe
from tiltwise.sources.tables import SCHEMAS, read_table
from tiltwise.sources.workspace import Workspace


def index_nodes_by_tree(trees) -> dict[int, dict]:
    return {
        row["tree_id"]: {node["node"]: node for node in row["nodes"]}
        for row in trees.to_pylist()
    }


def make_stump(
    tree_id: int, forest_id: int, feature: str, left: tuple, right: tuple
) -> tuple:
    root = (1, feature, 0.0, left[0] + right[0], left[1] + right[1])
    return tree_id, forest_id, [(3, None, None, *right), root, (2, None, None, *left)]


def test_pruning_matches_exact_arithmetic(spark, small_dir):
    retained_nodes = frame(saved_models.prune_saved_forests(spark, small_dir))
    trees = index_nodes_by_tree(load_table(small_dir, "forest_trees"))
    groups = retained_nodes.groupby(["ccp_alpha", "tree_id"])
    assert len(groups) == 2 * len(trees)
    for (alpha, tree_id), nodes in groups:
        _, leaves = brute_force.pruned_leaves(trees[tree_id], str(alpha))
        ancestors = {
            leaf >> shift for leaf in leaves for shift in range(1, leaf.bit_length())
        }
        assert sorted(nodes.node[nodes.is_leaf]) == sorted(leaves)
        assert sorted(nodes.node[~nodes.is_leaf]) == sorted(ancestors)
        assert (nodes.threshold.isna() == nodes.is_leaf).all()


def test_split_is_pruned_when_gain_equals_ccp_alpha(spark):
    trees_df = create_small_dataframe(
        spark, [make_stump(1, 1, "a", (4, 1), (1, 4))], SCHEMAS["forest_trees"]
    )
    node_counts = [
        len(prune_trees(trees_df, PruningParams(ccp_alpha=alpha)).first().nodes)
        for alpha in (0.1799, 0.18)
    ]
    assert node_counts == [3, 1]


def test_feature_importances_ignore_zero_gain_trees(spark):
    zero_gain_stump = make_stump(2, 1, "b", (3, 6), (7, 14))
    rows = [
        make_stump(1, 1, "a", (5, 0), (0, 5)),
        zero_gain_stump,
        (3, 2, [(1, None, None, 4, 1)]),
    ]
    ranking_df = feature_importances(
        create_small_dataframe(spark, rows, SCHEMAS["forest_trees"]), "abc"
    )
    assert frame(ranking_df, "forest_id", "rank")[
        ["feature", "importance"]
    ].values.tolist() == [
        *(["a", 1], ["c", 0], ["b", 0]),
        *(["c", 0], ["b", 0], ["a", 0]),
    ]


def test_sharded_scoring_with_pruning_params_matches_pruned_trees(spark, small_dir):
    features_df = Design.from_samples(spark, small_dir).rows
    features_df = features_df.selectExpr("recording_id", f"{vector(FEATURES)} AS x")
    trees_df = read_table(spark, small_dir, "forest_trees")
    pruning_params = [
        PruningParams(),
        PruningParams(n_trees=85, max_depth=2, ccp_alpha=0.01),
    ]
    sharded_df = forest_probabilities(
        features_df, trees_df, FEATURES, pruning_params, max_broadcast_nodes=2000
    )
    for index, params in enumerate(pruning_params):
        expected_df = forest_probabilities(
            features_df, prune_trees(trees_df, params), FEATURES
        ).drop("trim")
        actual_df = sharded_df.where(f"trim = {index}").drop("trim")
        assert_same_rows(actual_df, expected_df, ["forest_id", "recording_id"])


def test_trees_are_independent_of_partitioning_and_other_fits(
    spark, small_dir, monkeypatch
):
    train_df = Design.from_samples(spark, small_dir).train
    forest = RandomForest(6, 3, ccp_alpha=0.01)
    baseline_trees = TrainingSet(train_df).fit([Fit(forest)]).trees().toArrow()
    monkeypatch.setattr(passes, "MAX_TASK_ROWS", 10)
    monkeypatch.setattr(passes, "MAX_PASS_BYTES", 100_000)
    monkeypatch.setattr(growing, "_NODES_PER_REQUEST", 7)
    monkeypatch.setattr("tiltwise.models.forest.MAX_GROWING_NODES", 1000)
    joint_fit = TrainingSet(train_df.repartition(5)).fit(
        [Fit(forest), Fit(RandomForest(30, 5), 2)]
    )
    assert index_nodes_by_tree(joint_fit.trees(0).toArrow()) == index_nodes_by_tree(
        baseline_trees
    )


def test_training_passes_scale_with_open_nodes_and_share_cached_data(
    spark, monkeypatch
):
    # Two thresholds separate the classes, so no tree approaches its max depth or the node budget.
    train_df = spark.range(9000).selectExpr(
        "id recording_id", "int(id % 3 = 1) label", "id % 3 a"
    )
    run_instances = []
    original_run = passes.TrainingPasses.run
    monkeypatch.setattr("tiltwise.models.forest.MAX_GROWING_NODES", 1000)
    monkeypatch.setattr(
        passes.TrainingPasses,
        "run",
        lambda self, *args: run_instances.append(self) or original_run(self, *args),
    )
    trees = index_nodes_by_tree(
        TrainingSet(train_df, "a").fit([Fit(RandomForest(60, 20))]).trees().toArrow()
    )
    assert [len(nodes) for nodes in trees.values()] == [5] * 60
    assert (len(run_instances), len(set(run_instances))) == (2, 1)


def make_random_label_df(spark, n_rows: int):
    """Build rows with labels independent of the features, so trees grow until leaves are tiny."""
    features = (f"xxhash64(id, '{name}') / 1e18 AS {name}" for name in "abcd")
    return spark.range(n_rows).selectExpr(
        "id recording_id", "int(id % 2) label", *features, "0 fold"
    )


@pytest.mark.parametrize("subtree_rows", [40, 10**6])
def test_single_task_subtrees_match_histogram_based_training(
    spark, monkeypatch, subtree_rows
):
    training_set = TrainingSet(make_random_label_df(spark, 1500), "abcd")
    fits = [Fit(RandomForest(3, 9, min_leaf=2, n_bins=300, fall_weight=3))]
    monkeypatch.setattr("tiltwise.models.forest.SUBTREE_ROWS", subtree_rows)
    monkeypatch.setattr("tiltwise.models.forest.MAX_GROWING_NODES", 400)
    monkeypatch.setattr(subtrees, "NODES_AT_ONCE", 5)
    single_task_trees = index_nodes_by_tree(training_set.fit(fits).trees().toArrow())
    monkeypatch.undo()
    monkeypatch.setattr(growing, "CROWN_LEVELS", 99)
    assert single_task_trees == index_nodes_by_tree(
        training_set.fit(fits).trees().toArrow()
    )
    assert all(2**9 <= max(nodes) < 2**10 for nodes in single_task_trees.values())


def test_large_trees_need_no_extra_passes_and_collect_only_top_levels(
    spark, monkeypatch
):
    collected_counts = []
    original_run_job = passes.TrainingPasses._run_job

    def run_job_spy(self, *args):
        results = original_run_job(self, *args)
        collected_counts.append(sum(len(features) for features, _, _ in results))
        return results

    monkeypatch.setattr(passes, "MAX_PASS_BYTES", 200_000)
    monkeypatch.setattr(passes.TrainingPasses, "_run_job", run_job_spy)
    trees_df = (
        TrainingSet(make_random_label_df(spark, 20_000), "abcd")
        .fit([Fit(RandomForest(10, 20))])
        .trees()
    )
    assert len(collected_counts) == 4 and sum(collected_counts) <= 10 * 15
    assert trees_df.selectExpr("sum(size(nodes))").first()[0] > 20_000


def test_fall_weight_affects_splits_pruning_and_probabilities_but_not_bootstrap(
    spark, medium_dir, medium
):
    design = Design.from_samples(spark, medium_dir)
    fits = [
        Fit(RandomForest(100, 4, 2, 0.004, fall_weight=weight), weight)
        for weight in (10, 1)
    ]
    fitted = TrainingSet(design.train).fit(fits)
    weighted, unweighted = (
        index_nodes_by_tree(fitted.trees(index).toArrow()) for index in (0, 1)
    )
    for count_field in ("n_other", "n_fall"):
        assert all(
            weighted[tree_id][1][count_field] == unweighted[tree_id][1][count_field]
            for tree_id in unweighted
        )
    assert any(
        weighted[tree_id][1]["threshold"] != unweighted[tree_id][1]["threshold"]
        for tree_id in unweighted
    )
    for nodes in weighted.values():
        assert min(node["n_other"] + node["n_fall"] for node in nodes.values()) >= 2
        for node in nodes.values():
            node["n_fall"] *= 10
        leaves = [node_id for node_id, node in nodes.items() if node["feature"] is None]
        assert sorted(brute_force.pruned_leaves(nodes, "0.004")[1]) == sorted(leaves)

    predictions = frame(
        fitted.predict(design.test).where("candidate = 10"), "recording_id"
    )
    expected_probabilities = [
        np.mean(
            [
                brute_force.leaf_fall_probability(nodes, row)
                for nodes in weighted.values()
            ]
        )
        for row in medium.test.to_dict("records")
    ]
    np.testing.assert_allclose(predictions.probability, expected_probabilities)
    reference_scores = brute_force.reference_scores(
        fits[0].detector,
        *to_features_and_labels(medium.train),
        to_features_and_labels(medium.test)[0],
    )
    assert np.abs(predictions.probability - 0.5 - reference_scores).mean() < 0.03


def test_split_isolates_rare_falls_in_feature_tail(spark):
    train_df = spark.range(30_000).selectExpr(
        "id recording_id", "int(id >= 29990) label", "id a"
    )
    trees = index_nodes_by_tree(
        TrainingSet(train_df, "a").fit([Fit(RandomForest(9, 1))]).trees().toArrow()
    )
    assert all(
        nodes[2]["n_fall"] == nodes[3]["n_other"] == 0 for nodes in trees.values()
    )


def test_perfectly_separating_feature_is_split_once_at_midpoint(spark):
    train_df = spark.range(400).selectExpr(
        "id AS recording_id", "int(id % 2) AS label", "id % 2 * 10 AS a"
    )
    trees = index_nodes_by_tree(
        TrainingSet(train_df, "a").fit([Fit(RandomForest(40, 5))]).trees().toArrow()
    )
    for nodes in trees.values():
        assert (len(nodes), nodes[1]["threshold"]) == (3, 5)
        assert nodes[2]["n_fall"] == nodes[3]["n_other"] == 0
    bootstrap_sizes = [
        nodes[1]["n_other"] + nodes[1]["n_fall"] for nodes in trees.values()
    ]
    assert (
        abs(np.mean(bootstrap_sizes) - 400) < 10 and 12 < np.std(bootstrap_sizes) < 30
    )


def test_predictions_match_saved_trees(spark, medium_dir, medium, tmp_path):
    predictions = frame(
        detectors.forest_predictions(spark, medium_dir, tmp_path), "recording_id"
    )
    trees = index_nodes_by_tree(
        Workspace(spark, tmp_path).read("trees").toArrow()
    ).values()
    assert len(trees) == 100 and len({nodes[1]["n_fall"] for nodes in trees}) > 10
    for nodes in trees:
        leaves = [node_id for node_id, node in nodes.items() if node["feature"] is None]
        assert max(nodes) < 2**5
        assert sorted(brute_force.pruned_leaves(nodes, "0.001")[1]) == sorted(leaves)
        assert (
            min(nodes[leaf]["n_other"] + nodes[leaf]["n_fall"] for leaf in leaves) >= 2
        )
        for parent_id in nodes.keys() - leaves:
            for count_field in ("n_other", "n_fall"):
                assert (
                    nodes[parent_id][count_field]
                    == nodes[2 * parent_id][count_field]
                    + nodes[2 * parent_id + 1][count_field]
                )
    expected_probabilities = [
        np.mean([brute_force.leaf_fall_probability(nodes, row) for nodes in trees])
        for row in medium.test.to_dict("records")
    ]
    np.testing.assert_allclose(predictions.probability, expected_probabilities)
    reference_probabilities = brute_force.brute_force_forest_proba(
        *to_features_and_labels(medium.train),
        to_features_and_labels(medium.test)[0],
        100,
        4,
    )
    assert np.abs(predictions.probability - reference_probabilities).mean() < 0.02
    labels = medium.test.label
    assert (
        brute_force.auc(labels, predictions.probability)
        > brute_force.auc(labels, reference_probabilities) - 0.02
    )


def test_feature_ranking_matches_saved_trees(spark, medium_dir, tmp_path):
    ranking = frame(
        detectors.forest_feature_ranking(spark, medium_dir, tmp_path), "rank"
    )
    expected = Counter()
    for nodes in index_nodes_by_tree(
        Workspace(spark, tmp_path).read("trees").toArrow()
    ).values():
        impurity = {
            i: 2 * node["n_other"] * node["n_fall"] / (node["n_other"] + node["n_fall"])
            for i, node in nodes.items()
        }
        gains = {
            i: impurity[i] - impurity[2 * i] - impurity[2 * i + 1]
            for i in nodes
            if 2 * i in nodes
        }
        for node_id, gain in gains.items():
            expected[nodes[node_id]["feature"]] += gain / sum(gains.values()) / 100
    np.testing.assert_allclose(
        ranking.importance, [expected[name] for name in ranking.feature]
    )
    assert ranking.importance.is_monotonic_decreasing
    assert [
        FEATURES[index] for index in ranking.feature_idx
    ] == ranking.feature.tolist()
