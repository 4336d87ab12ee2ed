"""Tests for resuming interrupted long-running jobs."""

import json

import pytest
from tests.helpers import append_parquet_file, load_table
from tiltwise.sources.tables import fingerprint, table_path
from tiltwise.sources.workspace import Workspace


def get_single_run_workspace(spark, output_dir) -> Workspace:
    (run_dir,) = output_dir.glob("run-*")
    return Workspace(spark, run_dir)


def test_fingerprint_changes_with_input_or_settings(spark, small_dir, tmp_path):
    recordings = load_table(small_dir, "recordings")
    paths = [table_path(tmp_path, "recordings")]
    append_parquet_file(tmp_path, "recordings", recordings[:50])
    before = fingerprint(spark, paths, {"c": 0.1})
    assert (
        fingerprint(spark, paths, {"c": 0.1})
        == before
        != fingerprint(spark, paths, {"c": 0.2})
    )
    append_parquet_file(tmp_path, "recordings", recordings[50:])
    assert fingerprint(spark, paths, {"c": 0.1}) != before


def test_directory_fingerprint_includes_empty_and_hidden_files(spark, tmp_path):
    fingerprints = set()
    for name, content in {
        "a.mat": b"a",
        "b.mat": b"",
        "_c.mat": b"c",
        ".d.mat": b"d",
    }.items():
        (tmp_path / name).write_bytes(content)
        fingerprints.add(fingerprint(spark, [str(tmp_path)], None))
    assert len(fingerprints) == 4
