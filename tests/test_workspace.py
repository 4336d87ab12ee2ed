from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tiltwise.session import checkpoint, get_shared_dir
from tiltwise.sources.filesystem import HadoopPath
from tiltwise.sources.workspace import Workspace


def test_failed_write_preserves_previous_version(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        workspace.write(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id"),
        )
    assert workspace.read("numbers").count() == 3
    workspace.write("numbers", spark.range(5))
    assert workspace.read("numbers").count() == 5


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    df = spark.range(0).selectExpr("string(id) AS side", "id")
    Workspace(spark, tmp_path).write("empty", df, partition_by=["side"])
    stored_df = Workspace(spark, tmp_path).read("empty")
    assert (stored_df.dtypes, stored_df.count()) == (df.dtypes, 0)


def test_completed_stage_is_not_recomputed(spark, tmp_path):
    Workspace(spark, tmp_path).stage("numbers", lambda: spark.range(3))
    assert Workspace(spark, tmp_path).stage("numbers", pytest.fail).count() == 3
    with pytest.raises(FileNotFoundError):
        Workspace(spark, tmp_path).read("others")


@pytest.mark.parametrize(("keys", "expected"), [((), 15), (["id"], 7)])
def test_compaction_and_batch_replay_leave_rows_unchanged(
    spark, tmp_path, keys, expected
):
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        df = spark.range(batch_id, batch_id + 3).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        table = Workspace(spark, tmp_path).add("t", df, keys, batch_id, fan_in=2)
    assert (
        table.count() == expected and table.where("batch = least(id, 4)").count() == 7
    )
    assert len({path.split("/")[-2] for path in table.inputFiles()}) == 2


def test_cleanup_removes_only_unreferenced_versions_from_same_instance(spark, tmp_path):
    Workspace(spark, tmp_path).write("t", spark.range(0))
    workspace = Workspace(spark, tmp_path)
    for number in range(12):
        table = workspace.add("t", spark.range(number, number + 1, 1, 1), fan_in=4)
    assert sorted(int(path.name[1:]) for path in tmp_path.glob("t/v*")) == [
        1,
        *range(5, 14),
    ]
    assert sorted(row.id for row in table.collect()) == list(range(12))


def test_read_handles_large_version_numbers_and_stale_or_empty_pointer(spark, tmp_path):
    (tmp_path / "t/v999998").mkdir(parents=True)
    for size in (1, 2, 3):
        Workspace(spark, tmp_path).write("t", spark.range(size))
    for pointer in ("999999", ""):
        HadoopPath(spark, f"{tmp_path}/t/_newest").write_text(pointer)
        assert Workspace(spark, tmp_path).read("t").count() == 3


def test_default_output_and_checkpoints_use_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert Workspace(spark).root.startswith(shared_dir)
    assert Workspace(spark).root != Workspace(spark).root
    assert checkpoint(spark.range(4)).count() == 4
    assert shared_dir.removeprefix("file:") in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
