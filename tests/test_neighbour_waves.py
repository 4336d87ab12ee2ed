"""Test batched k-NN cross-validation, where each batch (wave) frees the disk space it used."""

from contextlib import suppress
from pathlib import Path

from tiltwise.models import knn
from tiltwise.models.base import TrainingSet
from tiltwise.models.selection import cross_validation_fits, score_folds
from tiltwise.session import checkpoint_and_release


def test_batched_scores_match_single_search(spark, monkeypatch):
    train_df = spark.range(600).selectExpr(
        "id AS recording_id",
        "int(id % 2) AS fold",
        "sin(id) AS a",
        "cos(3 * id) AS b",
        "int(sin(id) + cos(7 * id) / 2 > 0.6) AS label",
    )
    detectors = [
        knn.NearestNeighbours(k, p, 2, region_rows=100) for k, p in ((3, 1), (8, 2))
    ]
    fitted = TrainingSet(train_df, ["a", "b"]).fit(
        cross_validation_fits(detectors, range(2))
    )
    expected_scores = sorted(score_folds(fitted).collect())
    checkpoint_calls = []

    def checkpoint_spy(build):
        checkpoint_calls.append(build)
        return checkpoint_and_release(build)

    monkeypatch.setattr(knn, "WAVE_POINTS", 2000)
    monkeypatch.setattr(knn, "checkpoint_and_release", checkpoint_spy)
    assert (
        sorted(score_folds(fitted).collect()) == expected_scores
        and len(checkpoint_calls) == 2
    )


def test_checkpoint_and_release_removes_caches_and_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        """Return this session's shuffle data files, ignoring the tiny ones left by count()."""
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        local_dirs = map(Path, disk_manager.localDirsString())
        large_files = set()
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                large_files.update([file] if file.stat().st_size > 200 else [])
        return large_files

    def build(persist):
        cached_dfs.append(persist(spark.range(1000).repartition(3)))
        new_files.update(list_shuffle_files() - existing_files)
        return cached_dfs[0].selectExpr("id % 2 AS parity").groupBy("parity").count()

    existing_files = list_shuffle_files()
    cached_dfs = []
    new_files = set()
    counts_df = checkpoint_and_release(build)
    assert (
        new_files
        and not new_files & list_shuffle_files()
        and not cached_dfs[0].storageLevel.useDisk
    )
    assert sorted(map(tuple, counts_df.collect())) == [(0, 500), (1, 500)]
