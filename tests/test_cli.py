import pytest

from tiltwise import cli
from tiltwise.sources.workspace import Workspace


def test_runs_job_with_options_and_writes_output(spark, small_dir, tmp_path, capsys):
    cli.main(
        ["hardest_recordings", small_dir, "--output-dir", str(tmp_path), "--n", "2"]
    )
    workspace = Workspace(spark, tmp_path)
    assert workspace.read("hardest_recordings").count() == 4
    assert workspace.location("hardest_recordings") in capsys.readouterr().out
