"""Stratified hold-out splits and cross-validation folds with exact sizes.

Rows are shuffled by a seeded hash of their id, so assignments depend on neither row order nor
partitioning, and a retried task assigns the same folds.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiltwise.operators.ordering import with_global_index


def stratified_folds(
    rows: DataFrame, k: int, seed: int, key: str = "recording_id"
) -> DataFrame:
    """Add ``fold`` by shuffling within each class and assigning rows to folds round-robin.

    ``position`` is the row's global index, ordered by class, and its fold is ``position % k``.
    """
    _check_fold_count(k)
    return _shuffle_within_classes(rows, seed, key).selectExpr(
        "*", f"int(position % {k}) AS fold"
    )


def assign_ordered_folds(
    rows: DataFrame, k: int, order_by: Sequence[str] = ("file_name", "recording_id")
) -> DataFrame:
    """Add ``fold`` in sort order: each class fills fold 0 first, then fold 1, and so on.

    Per-class fold sizes match those of a round-robin assignment that starts with the class of the
    first row.
    """
    _check_fold_count(k)
    indexed = with_global_index(rows, ["label", *order_by])
    class_stats = indexed.groupBy("label").agg(
        expr("count(*) AS size"),
        expr("min(position) AS start"),
        expr(f"min(struct({', '.join(order_by)})) AS first"),
    )
    fold_starts, n_assigned = [], 0
    for stratum in class_stats.orderBy("first").collect():
        base_size, remainder = divmod(stratum.size, k)
        sizes = [
            base_size + ((fold - n_assigned) % k < remainder) for fold in range(k - 1)
        ]
        fold_starts += [
            (stratum.label, stratum.start + end) for end in accumulate(sizes)
        ]
        n_assigned += stratum.size
    indicators = [
        f"int(label = {label} AND position >= {start})" for label, start in fold_starts
    ]
    return indexed.selectExpr("*", f"{' + '.join(indicators) or '0'} AS fold")


def stratified_holdout(
    rows: DataFrame, fraction: float, seed: int, key: str = "recording_id"
) -> DataFrame:
    """Add ``part``: 'validation' for ``fraction`` of the rows, rounded up, and 'fit' for the rest.

    Held-out rows are allocated to classes proportionally, using the largest remainder method.
    """
    if not 0 < fraction < 1:
        raise ValueError("The held-out fraction must lie between 0 and 1.")
    indexed = _shuffle_within_classes(rows, seed, key)
    class_stats = indexed.groupBy("label").agg(
        expr("count(*) AS size"), expr("min(position) AS start")
    )
    strata = sorted(class_stats.collect())
    n_rows = sum(stratum.size for stratum in strata)
    n_held_out = math.ceil(Fraction(str(fraction)) * n_rows)
    strata.sort(key=lambda stratum: -(stratum.size * n_held_out % n_rows))
    quotas = [stratum.size * n_held_out // n_rows for stratum in strata]
    remainder = n_held_out - sum(quotas)
    holdout_conditions = [
        f"(label = {stratum.label} AND position < {stratum.start + quota + (rank < remainder)})"
        for rank, (stratum, quota) in enumerate(zip(strata, quotas))
    ]
    return indexed.selectExpr(
        "*",
        f"IF({' OR '.join(holdout_conditions) or 'false'}, 'validation', 'fit') AS part",
    )


def _shuffle_within_classes(rows: DataFrame, seed: int, key: str) -> DataFrame:
    return with_global_index(rows, ["label", f"xxhash64({int(seed)}L, {key})", key])


def _check_fold_count(k: int) -> None:
    if k < 2:
        raise ValueError("Cross-validation needs at least two folds.")
