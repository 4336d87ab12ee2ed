import re

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, frame
from tests.test_forests import index_nodes_by_tree, make_random_label_df, make_stump
from tests.test_scaling import get_query_plan
from tiltwise.models.base import Fit, TrainingSet
from tiltwise.models.forest import RandomForest
from tiltwise.operators import tree_shards
from tiltwise.operators.tree_shards import apply_in_shards, assign_shards
from tiltwise.operators.trees import PruningParams, forest_probabilities
from tiltwise.session import create_small_dataframe
from tiltwise.sources.tables import SCHEMAS


@pytest.fixture
def stumps(spark):
    rows = [make_stump(tree, tree // 4, "a", (3, 1), (0, 4)) for tree in range(7)]
    return create_small_dataframe(spark, rows, SCHEMAS["forest_trees"])


@pytest.fixture
def tiny_batches(spark):
    """Make a shard's trees span Arrow batches, ending both mid-batch and on a batch boundary."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "2")
    yield
    spark.conf.unset(config_key)


def test_shards_respect_size_limit_unless_single_tree_exceeds_it():
    assert list(assign_shards([30, 4, 6, 1, 9, 11, 3], 10)) == [0, 1, 1, 2, 2, 3, 4]
    assert list(assign_shards([], 10)) == []


def test_each_row_tree_pair_occurs_once_in_bounded_chunks(
    spark, stumps, tiny_batches, monkeypatch
):
    def collect_ids(batches, trees):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        yield pa.record_batch({"rows": [ids], "trees": [trees["tree_id"].to_pylist()]})

    monkeypatch.setattr(tree_shards, "_ROWS_PER_LOT", 50)
    schema = "rows array<bigint>, trees array<bigint>"
    chunks = apply_in_shards(
        spark.range(500), "id", stumps, collect_ids, schema, 12
    ).collect()
    pairs = sorted(
        (row, tree) for chunk in chunks for row in chunk.rows for tree in chunk.trees
    )
    assert pairs == [(row, tree) for row in range(500) for tree in range(7)]
    assert all(len(chunk.trees) <= 4 and len(chunk.rows) < 100 for chunk in chunks)


def test_large_forest_matches_brute_force_without_collecting_nodes(spark, monkeypatch):
    training = TrainingSet(make_random_label_df(spark, 1200), "abcd")
    trees = training.fit([Fit(RandomForest(6, 14))]).trees()
    nodes = index_nodes_by_tree(trees.toArrow()).values()
    collected_columns = set()
    for name in ("toArrow", "toPandas", "collect"):
        fetch = getattr(type(trees), name)
        monkeypatch.setattr(
            type(trees),
            name,
            lambda df, fetch=fetch: collected_columns.update(df.columns) or fetch(df),
        )
    scores = forest_probabilities(
        training.vectors(), trees, [*"abcd"], max_broadcast_nodes=500
    )
    expected = [
        np.mean([brute_force.leaf_fall_probability(tree, row) for tree in nodes])
        for row in frame(training.rows, "recording_id").to_dict("records")
    ]
    np.testing.assert_allclose(frame(scores, "recording_id").probability, expected)
    assert "tree_id" in collected_columns and "nodes" not in collected_columns


@pytest.mark.parametrize("limit", [2, 1000])
def test_scoring_preserves_duplicate_rows_and_handles_empty_input(spark, stumps, limit):
    values = [(1, [-1.0]), (1, [-1.0]), (1, [1.0]), (None, [1.0])]
    df = create_small_dataframe(spark, values, "lot int, x array<double>")
    scores = forest_probabilities(df, stumps, ["a"], max_broadcast_nodes=limit)
    assert sorted(row.probability for row in scores.collect()) == [0.25] * 4 + [1] * 4
    assert forest_probabilities(
        df.limit(0), stumps, ["a"], max_broadcast_nodes=limit
    ).isEmpty()


def test_shard_scores_are_aggregated_in_bounded_partitions(
    spark, stumps, monkeypatch, capsys
):
    monkeypatch.setattr("tiltwise.operators.trees._SUMS_PER_TASK", 1000)
    df = spark.range(3000).selectExpr("id", "array(sin(id)) AS x")
    inputs = (
        df,
        stumps,
        ["a"],
        [PruningParams(), PruningParams(n_trees=2), PruningParams(max_depth=0)],
    )
    scores = forest_probabilities(*inputs, max_broadcast_nodes=9)
    assert re.search(
        r"Exchange \(\d+\)\n[ +-]*MapInArrow", get_query_plan(scores, capsys)
    )
    assert (
        frame(scores.selectExpr("spark_partition_id() AS task"))
        .task.value_counts()
        .max()
        < 1300
    )
    assert_same_rows(scores, forest_probabilities(*inputs), ["id", "forest_id", "trim"])
