import zlib
from itertools import product

import numpy as np
import pytest

from tests.helpers import frame, load_table
from tests.llm.corpora import make_empty_documents
from tiltwise.llm import queries
from tiltwise.llm.sharding import (
    prune_files,
    hilbert_index,
    assign_hilbert_shards,
    write_shards,
)
from tiltwise.sources.workspace import Workspace


def assert_contiguous_shards(rows) -> None:
    rows = rows.sort_values(["shard", "slot"])
    assert rows.curve_index.is_monotonic_increasing
    assert (rows.slot == rows.groupby("shard").cumcount()).all()


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_job_writes_all_documents_to_balanced_shards(spark, medium_dir, tmp_path):
    result = frame(queries.shard_documents(spark, medium_dir, tmp_path), "doc_id")
    texts = frame(load_table(medium_dir, "documents"), "doc_id").text.str.encode(
        "utf-8"
    )
    assert result.text_crc32.tolist() == texts.map(zlib.crc32).tolist()
    assert result["size"].tolist() == (texts.map(len) + 1).tolist()
    assert (
        sorted(set(result.shard)) == list(range(16))
        and np.ptp(result.shard.value_counts()) <= 1
    )
    assert_contiguous_shards(result)
    assert frame(Workspace(spark, tmp_path).read("manifest")).n_rows.sum() == len(texts)


def test_skewed_cell_is_split_into_files_by_byte_size(spark, many_partitions):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "repeat('é', int(id % 50)) AS text",
        "IF(id % 2 = 0, 'hot', string(id)) AS site",
        "IF(id % 2 = 0, NULL, date_add(date'2020-01-01', int(id))) AS day",
    )
    sharded_df = assign_hilbert_shards(
        docs_df, ["site", "day"], 5, balance="bytes", file_bytes=10_000
    )
    rows = frame(
        sharded_df.selectExpr(
            "*", "octet_length(text) + 1 n", "spark_partition_id() file"
        )
    )
    assert (
        np.abs(rows.groupby("shard").n.sum() - rows.n.sum() / 5).max() <= rows.n.max()
    )
    assert rows.groupby("file").n.sum().max() <= 10_000 + rows.n.max()
    assert_contiguous_shards(rows)


@pytest.mark.parametrize("n_rows", [5, 1003])
def test_duplicate_rows_are_split_to_keep_shards_balanced(spark, tmp_path, n_rows):
    docs_df = spark.range(n_rows).selectExpr(
        "id % 3 AS doc_id", "'same' AS text", "id % 3 AS site"
    )
    written_df = write_shards(
        assign_hilbert_shards(docs_df, ["site"], 16),
        ["site"],
        Workspace(spark, tmp_path),
    )
    rows = frame(written_df)
    assert len(rows) == n_rows and np.ptp(np.bincount(rows.shard, minlength=16)) == 1
    assert_contiguous_shards(rows)


def test_null_id_rows_in_one_cell_are_spread_across_partitions(spark):
    docs_df = spark.range(800).selectExpr(
        "bigint(NULL) AS doc_id", "string(id) AS text", "1 AS site"
    )
    rows = frame(
        assign_hilbert_shards(docs_df, ["site"], 8).selectExpr(
            "spark_partition_id() AS task"
        )
    )
    assert rows.task.value_counts().tolist() == [100] * 8


def test_range_filter_on_either_dimension_prunes_most_files_despite_skew(
    spark, tmp_path
):
    docs_df = spark.range(4096).selectExpr(
        "id doc_id", "'' text", "exp(id % 64) a", "id div 64 b"
    )
    workspace = Workspace(spark, tmp_path)
    write_shards(assign_hilbert_shards(docs_df, ["a", "b"], 16), ["a", "b"], workspace)
    for column, (low, high) in (("a", (1e8, 1e12)), ("b", (50, 60))):
        files = frame(
            prune_files(workspace.read("manifest"), {column: (low, high)})
        ).file
        predicate = f"{column} BETWEEN {low} AND {high}"
        assert len(files) == 4
        assert (
            spark.read.parquet(*files).where(predicate).count()
            == docs_df.where(predicate).count()
        )


def test_shards_match_segments_of_recursive_hilbert_curve(spark):
    curve = [(0, 0)]
    for side in (1, 2, 4):
        upper_half = [(x + shift, y + side) for shift in (0, side) for x, y in curve]
        last_quadrant = [(2 * side - 1 - y, side - 1 - x) for x, y in curve]
        curve = [*((y, x) for x, y in curve), *upper_half, *last_quadrant]
    docs_df = spark.range(64).selectExpr(
        "id doc_id", "'' text", "exp(id div 8) x", "string(id % 8) y"
    )
    rows = frame(assign_hilbert_shards(docs_df, ["x", "y"], 4), "shard", "slot")
    assert rows.doc_id.tolist() == [8 * x + y for x, y in curve]
    assert [*zip(rows.shard, rows.slot)] == [
        divmod(position, 16) for position in range(64)
    ]


def test_empty_input_produces_empty_shards_and_manifest(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    sharded_df = assign_hilbert_shards(make_empty_documents(spark), ["lang"], 3)
    assert write_shards(sharded_df, ["lang"], workspace).isEmpty()
    assert workspace.read("manifest").isEmpty()
