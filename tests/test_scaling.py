"""Tests that query plans and partitioning scale to large, skewed input."""

import re

import numpy as np
import pytest

from tests.helpers import assert_same_rows, frame
from tiltwise.operators.linear_scoring import linear_margins
from tiltwise.operators.ordering import SlicedGroups
from tiltwise.operators.samples import deduplicate_samples
from tiltwise.operators.splits import stratified_folds
from tiltwise.plans import detectors, logged, saved_models
from tiltwise.plans.inputs import Design
from tiltwise.sources.tables import read_table


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_fraction(df) -> float:
    sizes = frame(
        df.selectExpr("*", "spark_partition_id() AS task")
    ).task.value_counts()
    return sizes.max() / sizes.sum()


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "job",
    [
        detectors.knn_euclidean_predictions,
        saved_models.score_linear_models,
        saved_models.decision_grid,
        logged.roc_curves,
        logged.hardest_recordings,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_dir, many_partitions, no_automatic_broadcast, capsys, job
):
    plan = get_query_plan(job(spark, small_dir), capsys)
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )


def test_linear_scoring_avoids_shuffle_and_matches_sharded_scoring(
    spark, small_dir, no_automatic_broadcast, capsys
):
    df = Design.from_samples(spark, small_dir).rows
    inputs = (df, read_table(spark, small_dir, "linear_models"), ["recording_id"])
    margins = linear_margins(*inputs)
    assert not re.search("Exchange|Join", get_query_plan(margins, capsys))
    sharded = linear_margins(*inputs, max_broadcast_models=2)
    assert_same_rows(sharded, margins, ["model_id", "recording_id"])


def test_split_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    assert "EqualTo(split,test)" in get_query_plan(
        logged.holdout_metrics(spark, small_dir), capsys
    )


def test_skewed_recording_group_or_class_is_spread_across_partitions(
    spark, many_partitions
):
    df = spark.range(400_000)
    samples = df.selectExpr("1L AS recording_id", "id AS sample_idx")
    assert largest_partition_fraction(deduplicate_samples(samples, readings=())) < 0.25
    skewed_df = df.selectExpr("1 AS model", "exp(id / 1000) AS score")
    cumulative_df = (
        SlicedGroups.of(skewed_df, ["model"], "score").scan({"seen": "1"}).rows
    )
    assert largest_partition_fraction(cumulative_df) < 0.25
    single_class_df = df.selectExpr("id AS recording_id", "0 AS label")
    assert (
        largest_partition_fraction(stratified_folds(single_class_df, 10, seed=1)) < 0.25
    )
