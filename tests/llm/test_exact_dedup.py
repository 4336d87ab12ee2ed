import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import expr

from tests.helpers import assert_same_rows, frame, load_table
from tests.llm.corpora import documents
from tiltwise.llm import queries
from tiltwise.llm.bloom import BloomFilter
from tiltwise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_filter,
)
from tiltwise.llm.queries_sql import EXACT_DUPLICATE_GROUPS_SQL
from tiltwise.llm.removal import (
    apply_keep_decisions,
    row_hash,
    split_by_candidate_hashes,
)
from tiltwise.sources.workspace import Workspace


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(
        queries.exact_duplicate_groups(spark, medium_dir), expected, ["doc_id"]
    )


def test_dedup_ignores_only_ascii_case(spark):
    docs = documents(spark, ["Straße Él", "sTRAßE Él", "straße él", "Straße  Él"])
    assert sorted(row.doc_id for row in drop_exact_duplicates(docs).collect()) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("max_bytes", "most_suspects"), [(1 << 20, 1_600), (512, 40_000)]
)
def test_duplicate_filter_has_no_false_negatives_and_few_false_positives_when_large_enough(
    spark, max_bytes, most_suspects
):
    # Generate duplicate pairs both within and across partitions.
    value_expr = "CASE WHEN id % 100 = 1 THEN id - 1 WHEN id % 200 = 2 THEN id % 20000 ELSE id END"
    hashes = spark.range(0, 40_000, 1, 5).selectExpr(f"xxhash64({value_expr}) AS key")
    candidates, non_candidates = map(
        frame, build_duplicate_filter(hashes, 40_000, max_bytes).split(hashes, "key")
    )
    assert (
        candidates.key.duplicated(keep=False).sum() == 1_000
        and len(candidates) <= most_suspects
    )
    assert len(candidates) + len(non_candidates) == 40_000


def test_bloom_filter_contains_inserted_keys_and_respects_size_limit(spark):
    hashes = spark.range(30_000).selectExpr("id", "xxhash64(id) AS key")
    bloom_filter = BloomFilter.of_hashes(
        hashes.where("id < 5000"), "key", max_bytes=10_000
    )
    matches = frame(bloom_filter.split(hashes, "key")[0])
    assert 8 * bloom_filter.n_words <= 10_000
    assert (matches.id < 5000).sum() == 5000 and len(matches) < 5500


def test_skewed_duplicate_group_is_spread_across_partitions(spark, many_partitions):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'same' AS text")
    result = frame(
        find_exact_duplicates(docs).selectExpr("*", "spark_partition_id() AS task")
    )
    assert (set(result.keep_id), set(result.group_size), result.kept.sum()) == (
        {19_999},
        {20_000},
        1,
    )
    assert result.task.value_counts().max() < 5_000


@pytest.mark.parametrize("from_files", [True, False])
def test_retained_rows_bypass_shuffle_even_with_small_bloom_filter(
    spark, tmp_path, from_files
):
    docs = spark.range(0, 12_000, 1, 24).selectExpr(
        "id AS doc_id", "string(id * 7) AS text"
    )
    if from_files:
        docs = Workspace(spark, tmp_path).write("docs", docs)
    decisions = docs.where("doc_id % 12 = 0").select(
        "doc_id", row_hash(), expr("false AS stays")
    )
    candidates, non_candidates = split_by_candidate_hashes(
        docs, decisions.select("row_hash"), max_filter_bytes=512
    )
    assert (
        1000 <= candidates.count() < 1300
        and candidates.count() + non_candidates.count() == 12_000
    )
    result = frame(
        apply_keep_decisions(docs, decisions, max_filter_bytes=512), "doc_id"
    )
    assert result.values.tolist() == [[i, str(i * 7)] for i in range(12_000) if i % 12]


def test_query_matches_python_group_by_text(spark, small_dir):
    ids_by_text = defaultdict(list)
    for row in load_table(small_dir, "documents").to_pylist():
        ids_by_text[row["text"].encode().lower()].append(row["doc_id"])
    assert sorted(queries.exact_duplicate_groups(spark, small_dir).collect()) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
