import math

import pytest

from tests.helpers import assert_same_rows, frame
from tiltwise.operators import splits


def make_labelled_df(spark, n_other: int, n_fall: int):
    return spark.range(n_other + n_fall).selectExpr(
        "id AS recording_id",
        f"int(id >= {n_other}) AS label",
        "lpad(id, 5, '0') AS file_name",
    )


@pytest.mark.parametrize(
    ("n_other", "n_fall", "k"), [(203, 47, 10), (9, 2, 5), (3, 0, 2)]
)
def test_shuffled_folds_are_balanced(spark, many_partitions, n_other, n_fall, k):
    folds = frame(
        splits.stratified_folds(make_labelled_df(spark, n_other, n_fall), k, seed=1)
    )
    assert sorted(folds.recording_id) == list(range(n_other + n_fall))
    for subset in (folds, folds[folds.label == 0], folds[folds.label == 1]):
        sizes = [(subset.fold == fold).sum() for fold in range(k)]
        assert sum(sizes) == len(subset) and max(sizes) - min(sizes) <= 1


def test_random_splits_depend_only_on_seed(spark, many_partitions):
    df = make_labelled_df(spark, 400, 100)
    reordered_df = df.orderBy(df.recording_id.desc()).repartition(3)
    for split_fn, split_arg in (
        (splits.stratified_folds, 5),
        (splits.stratified_holdout, 0.3),
    ):
        baseline = frame(split_fn(df, split_arg, 1), "recording_id")
        assert_same_rows(
            split_fn(reordered_df, split_arg, 1), baseline, ["recording_id"]
        )
        assert not frame(split_fn(df, split_arg, 2), "recording_id").equals(baseline)
        assert abs(baseline[:400].position.corr(baseline[:400].recording_id)) < 0.2


def test_ordered_fold_sizes_continue_round_robin_across_classes(spark, many_partitions):
    df = make_labelled_df(spark, 7, 5)
    for labelled_df in (df, df.withColumn("label", 1 - df.label)):
        folds = frame(splits.assign_ordered_folds(labelled_df, 3), "recording_id")
        assert folds.fold.tolist() == [0, 0, 0, 1, 1, 2, 2, 0, 1, 1, 2, 2]


@pytest.mark.parametrize(
    ("n_other", "n_fall", "held_out"),
    [(80, 20, [24, 6]), (8, 2, [2, 1]), (9, 2, [3, 1]), (1, 0, [1, 0]), (0, 0, [0, 0])],
)
def test_holdout_quotas_use_largest_remainder_method(spark, n_other, n_fall, held_out):
    parts = frame(
        splits.stratified_holdout(make_labelled_df(spark, n_other, n_fall), 0.3, seed=0)
    )
    validation = parts[parts.part == "validation"]
    assert [(validation.label == label).sum() for label in (0, 1)] == held_out


def test_empty_input_returns_no_folds(spark):
    assert splits.assign_ordered_folds(make_labelled_df(spark, 0, 0), 10).count() == 0
    assert splits.stratified_folds(make_labelled_df(spark, 0, 0), 10, 1).count() == 0
