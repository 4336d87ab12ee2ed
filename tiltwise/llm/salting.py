"""Key salting to mitigate data skew, so that no hot key produces an oversized task."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Only keys with more than 1 / MAX_SPLIT_GROUPS of the rows are salted, which bounds the broadcast.
MAX_SPLIT_GROUPS = 1 << 16
_MIN_ROWS_PER_SALT = 128


def with_salt(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    n_rows: int,
    size_col: str,
    spread_by: str,
) -> DataFrame:
    """Add a ``salt`` column that splits each hot key into buckets by a hash of ``spread_by``.

    ``groups`` holds the row count of each ``key`` in ``size_col``. ``n_rows`` is an upper bound on
    the total row count.
    """
    hot_keys = groups.select(
        key, _n_salt_buckets(size_col, n_rows).alias("n_parts")
    ).where("n_parts > 1")
    salt = pmod(xxhash64(spread_by), coalesce("n_parts", lit(1)))
    return (
        df.join(broadcast(hot_keys), key, "left")
        .withColumn("salt", salt)
        .drop("n_parts")
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    n_rows: int,
    size_col: str = "group_size",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join ``df`` to ``groups`` on a salted ``key``, replicating each group row once per salt."""
    salts = sequence(lit(0), _n_salt_buckets(size_col, n_rows) - 1)
    replicated_groups = groups.withColumn("salt", explode(salts))
    salted = with_salt(df, groups, key, n_rows, size_col, spread_by)
    return salted.join(replicated_groups.hint("merge"), [key, "salt"]).drop("salt")


def _n_salt_buckets(size_col: str, n_rows: int) -> Column:
    return ceil(
        col(size_col) / max(_MIN_ROWS_PER_SALT, math.ceil(n_rows / MAX_SPLIT_GROUPS))
    )
