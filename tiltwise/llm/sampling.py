"""Deterministic, size-bounded stratified sampling of labelled texts for classifier training."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

from tiltwise.llm.corpus import text_or_empty
from tiltwise.session import broadcast_if_small, checkpoint, create_small_dataframe


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    filter_expr: str = "true",
) -> DataFrame:
    """Sample up to ``max_rows`` untruncated texts that satisfy ``filter_expr``.

    Return ``label``, ``text`` and ``lot`` (the sampling order). ``labels`` has ``doc_id`` and
    ``label``; rows where either is null are skipped. Classes are interleaved using a hash of the
    id, so a rare class is fully sampled before a common one fills the sample, and the result does
    not depend on partitioning. Duplicate texts within a class count once.

    The first text of each class is always included, regardless of size. Further texts are added
    while they fit in ``max_bytes``: first within an equal quota per class, then within the
    remaining overall budget.
    """
    valid_labels = checkpoint(
        labels.dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = checkpoint(valid_labels.groupBy("label").count())
    sample_order = expr("(xxhash64(doc_id) / pow(2, 64) + 0.5) * `count`")
    sampled_labels = (
        valid_labels.join(
            broadcast_if_small(class_counts, class_counts.count()), "label"
        )
        .select("doc_id", "label", sample_order.alias("lot"))
        .where(col("lot") <= max_rows)
        .orderBy("lot", "doc_id", "label")
        .limit(max_rows)
    )
    sampled_texts = checkpoint(
        docs.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("label", "text")
        .agg(F.min("lot").alias("lot"), xxhash64("label", "text").alias("key"))
    )
    candidates = sampled_texts.where(filter_expr).select(
        "key", "label", octet_length("text"), "lot"
    )
    sizes = candidates.orderBy("lot", "key").limit(max_rows).drop("lot").collect()
    keys = create_small_dataframe(
        docs.sparkSession, zip(_select_within_budget(sizes, max_bytes)), "key bigint"
    )
    return sampled_texts.join(broadcast(keys), "key", "left_semi").drop("key")


def _select_within_budget(candidates: list[tuple], max_bytes: int) -> set[int]:
    """Select keys from ``(key, label, size)`` tuples: one per label, then any that still fit."""
    first_by_label = {label: (key, size) for key, label, size in reversed(candidates)}
    selected_keys = {key for key, _ in first_by_label.values()}
    bytes_by_label = Counter(
        {label: size for label, (_, size) in first_by_label.items()}
    )
    remaining_bytes = max_bytes - bytes_by_label.total()
    for quota in (max_bytes / max(len(first_by_label), 1), max_bytes):
        for key, label, size in candidates:
            if key not in selected_keys and size <= min(
                remaining_bytes, quota - bytes_by_label[label]
            ):
                selected_keys.add(key)
                bytes_by_label[label] += size
                remaining_bytes -= size
    return selected_keys
