"""Remove documents from a corpus without shuffling the retained texts.

Rows are identified by the composite key (``doc_id``, ``row_hash``), so rows with null or
duplicate ids can still be distinguished by their text.
"""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, pmod, struct, xxhash64

from tiltwise.llm.bloom import MAX_FILTER_BYTES, BloomFilter, required_filter_count
from tiltwise.llm.corpus import text_or_empty
from tiltwise.operators.ordering import first_row_per_group
from tiltwise.session import checkpoint


def row_hash() -> Column:
    return xxhash64("doc_id", text_or_empty()).alias("row_hash")


def apply_keep_decisions(
    docs: DataFrame, decisions: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Filter ``docs`` by keep/drop decisions, preserving all columns.

    ``decisions`` has the columns ``doc_id``, ``row_hash`` and ``stays``. Rows marked ``stays`` are
    deduplicated to one per key, which requires a matching decision row for every duplicate. Rows
    without a decision pass through unchanged, as do kept rows without duplicates. Bloom filters
    let nearly all pass-through rows skip the join.
    """
    decisions = decisions.selectExpr(
        "doc_id AS judged_id", "row_hash AS judged_hash", "stays"
    )
    decision_counts = decisions.groupBy(decisions.columns).agg(
        count("*").alias("n_copies")
    )
    decisions = checkpoint(
        decision_counts.where("NOT stays OR n_copies > 1").drop("n_copies")
    )
    hashes = decisions.selectExpr("judged_hash AS row_hash")
    candidates, passthrough = split_by_candidate_hashes(docs, hashes, max_filter_bytes)
    join_condition = expr("row_hash = judged_hash AND doc_id <=> judged_id")
    retained = checkpoint(
        candidates.join(decisions.hint("merge"), join_condition, "left").where(
            "stays IS NOT FALSE"
        )
    )
    deduplicated = first_row_per_group(
        retained.where("stays"), ["doc_id", "row_hash"], "xxhash64(string(row))"
    )
    parts = (passthrough, retained.where("stays IS NULL"), deduplicated)
    passthrough_docs, unmatched_docs, deduplicated_docs = (
        part.select("row.*") for part in parts
    )
    return passthrough_docs.union(unmatched_docs).union(deduplicated_docs)


def split_by_candidate_hashes(
    docs: DataFrame, hashes: DataFrame, max_filter_bytes: int
) -> list[DataFrame]:
    """Split ``docs`` into rows whose ``row_hash`` may be in ``hashes`` and all other rows.

    Both outputs hold the original columns in a ``row`` struct, and neither is shuffled. If the
    hashes exceed the capacity of one Bloom filter, the source files are bucketed into groups, each
    with its own filter, so the false positive rate does not grow with the corpus.
    """

    def split_group(
        group_docs: DataFrame, group_hashes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        rows = group_docs.select(struct("*").alias("row"), "doc_id", row_hash())
        return BloomFilter.of_hashes(group_hashes, "row_hash", max_filter_bytes).split(
            rows, "row_hash"
        )

    n_groups = required_filter_count(hashes.count(), max_filter_bytes)
    if n_groups == 1:
        return list(split_group(docs, hashes))
    group_id = pmod(xxhash64(_source_key(docs)), n_groups)
    hashes_by_group = docs.select(group_id.alias("group"), row_hash())
    hashes_by_group = checkpoint(
        hashes_by_group.join(hashes.hint("merge"), "row_hash", "left_semi").distinct()
    )
    splits = (
        split_group(docs.where(group_id == i), hashes_by_group.where(f"`group` = {i}"))
        for i in range(n_groups)
    )
    return [reduce(DataFrame.union, parts) for parts in zip(*splits)]


def _source_key(docs: DataFrame) -> Column:
    """Return the source file path, which enables file pruning, or ``doc_id`` if unavailable."""
    try:
        return docs.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return col("doc_id")
