"""Test that each job returns the same rows when executor state is lost between steps."""

import threading

import pytest
from pandas.testing import assert_frame_equal

from tests.helpers import frame
from tiltwise.llm import queries

JOBS = (
    queries.benchmark_contamination,
    queries.shard_documents,
    queries.license_notices,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.near_duplicate_components,
    queries.language_model_scores,
    queries.document_languages,
    queries.exact_duplicate_groups,
    queries.packed_sequences,
    queries.token_files,
    queries.spelling_variants,
    queries.periodic_runs,
)


def simulate_executor_loss(spark) -> None:
    """Unregister the local executor's shuffle outputs and remove its cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_executor_loss_triggers_shuffle_recomputation(spark):
    n_calls = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        n_calls.add(1)
        yield from batches

    df = spark.range(0, 10, 1, 2).mapInArrow(count_calls, "id bigint").distinct()
    assert len(frame(df)) == len(frame(df)) == 10 and n_calls.value == 2
    simulate_executor_loss(spark)
    assert len(frame(df)) == 10 and n_calls.value == 4


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_by_executor_loss_after_each_checkpoint(
    spark, small_dir, monkeypatch, job
):
    baseline_df = job(spark, small_dir)
    sort_keys = [
        name for name in ("doc_id", "piece", "word") if name in baseline_df.columns
    ]
    expected = frame(baseline_df, *sort_keys)
    original_checkpoint = type(baseline_df).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        if threading.current_thread() is threading.main_thread():
            simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    recovered_df = job(spark, small_dir)
    for _ in range(2):
        assert_frame_equal(frame(recovered_df, *sort_keys), expected)
        simulate_executor_loss(spark)
