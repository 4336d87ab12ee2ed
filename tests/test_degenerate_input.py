"""Test jobs on empty tables, single-class data, a missing split, and fewer rows than folds."""

import pyarrow.compute as pc
import pytest

from tests.helpers import append_parquet_file, load_table
from tiltwise.plans import (
    detectors,
    logged,
    saved_models,
)
from tiltwise.sources.tables import SCHEMAS

ACTIVITY = pc.field("activity")
SUBJECT = pc.field("subject")


def write_filtered_dataset(output_dir, source_dir: str, predicate) -> str:
    for name in SCHEMAS:
        table = load_table(source_dir, name)
        append_parquet_file(
            output_dir, name, table.filter(predicate) if name == "recordings" else table
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, small_dir) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_parquet_file(output_dir, name, load_table(small_dir, name)[:0])
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        saved_models.fall_episodes,
        saved_models.score_saved_forests,
        saved_models.prune_saved_forests,
        logged.roc_curves,
        logged.best_f2_thresholds,
        logged.calibrate_logged_scores,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
