"""Test that the expensive final step of a training pass is parallelized across cores."""

from collections import Counter
from threading import Barrier
from types import SimpleNamespace

from pyspark import TaskContext

from tiltwise.models.base import TrainingSet
from tiltwise.models.passes import MAX_PASS_BYTES, TrainingPasses
from tiltwise.operators.batches import reduce_batches


def test_large_summaries_are_finalized_evenly_across_tasks(spark):
    n_cores = spark.sparkContext.defaultParallelism
    results = reduce_batches(
        spark.range(100, numPartitions=2),
        lambda batch: ((key, len(batch)) for key in range(-n_cores, n_cores)),
        lambda left, right: left + right,
        summary_bytes=1 << 30,
        tasks_per_key=2,
        finish=lambda key, total: (TaskContext.get().partitionId(), total),
    )
    assert Counter(results.values()) == {
        (partition_id, 100): 2 for partition_id in range(n_cores)
    }


def test_large_pass_runs_jobs_concurrently_and_preserves_result_order(
    spark, monkeypatch
):
    def fake_run_job(self, requests, summarize, merge):
        start_barrier.wait(timeout=30)
        return [request.number for request in requests]

    start_barrier = Barrier(2)
    monkeypatch.setattr(TrainingPasses, "_run_job", fake_run_job)
    train_df = spark.range(20).selectExpr(
        "id AS recording_id", "id % 2 AS label", "sin(id) AS a"
    )
    requests = [
        SimpleNamespace(number=n, summary_bytes=MAX_PASS_BYTES) for n in range(4)
    ]
    assert TrainingPasses(TrainingSet(train_df, "a"), 4).run(requests, None) == [
        0,
        1,
        2,
        3,
    ]
