"""Apply trees that are too large to broadcast, without collecting any nodes to the driver.

Trees are packed into shards of bounded size. Each partition (the ``lot`` column) holds one shard
and one hash bucket of the rows, sorted with the trees first, so a task buffers the trees and
streams the rows. A row is shuffled once per shard, so at most once per tree, which is the same as
when training deep trees.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tiltwise.session import broadcast_if_small, create_small_dataframe, union_all

Batches = Iterator[pa.RecordBatch]

# A shard is replicated once per this many rows, which are several times its size.
_ROWS_PER_LOT = 1_000_000


def apply_in_shards(
    rows: DataFrame,
    row_id_col: str,
    trees: DataFrame,
    apply_fn: Callable[[Batches, pa.Table], Batches],
    schema: StructType | str,
    max_nodes: int,
) -> DataFrame:
    """Run ``apply_fn`` on row batches and a tree shard, pairing every row with every shard.

    Both inputs are read twice, so they should be materialised. Rows are hash-partitioned by the
    unique ``row_id_col``. A shard holds up to ``max_nodes`` nodes, or a single larger tree.
    """
    spark = rows.sparkSession
    sizes = sorted(trees.select("forest_id", "tree_id", F.size("nodes")).collect())
    shards = list(assign_shards((size for _, _, size in sizes), max_nodes))
    n_shards = max(shards, default=0) + 1
    n_cores = spark.sparkContext.defaultParallelism
    n_buckets = math.ceil(max(rows.count() / _ROWS_PER_LOT, n_cores / n_shards))
    n_partitions = n_shards * n_buckets

    offsets = create_small_dataframe(
        spark,
        (
            (forest, tree, shard * n_buckets)
            for (forest, tree, _), shard in zip(sizes, shards)
        ),
        "forest_id bigint, tree_id bigint, first_lot int",
    )
    sharded = trees.join(
        broadcast_if_small(offsets, len(sizes)), ["forest_id", "tree_id"]
    )
    tree_partitions = sequence("first_lot", col("first_lot") + n_buckets - 1)
    bucket = pmod(xxhash64(row_id_col), lit(n_buckets)).cast("int")
    row_partitions = sequence(bucket, lit(n_partitions - 1), lit(n_buckets))
    replicated_dfs = (
        sharded.select(
            struct(*trees.columns).alias("tree"), explode(tree_partitions).alias("lot")
        ),
        rows.select(
            struct(*rows.columns).alias("row"), explode(row_partitions).alias("lot")
        ),
    )

    def process_partition(batches: Batches) -> Batches:
        tree_batches = []
        for batch in batches:
            tree_batches.append(_unpack_struct_column(batch, "tree"))
            if batch["tree"].null_count:
                row_batches = (
                    _unpack_struct_column(b, "row") for b in chain([batch], batches)
                )
                yield from apply_fn(row_batches, pa.Table.from_batches(tree_batches))

    partitioned = (
        union_all(replicated_dfs).repartitionById(n_partitions, "lot").drop("lot")
    )
    return partitioned.sortWithinPartitions(isnull("tree")).mapInArrow(
        process_partition, schema
    )


def assign_shards(tree_sizes: Iterable[int], max_nodes: int) -> Iterator[int]:
    """Yield a shard id per tree, filling shards in input order so each forest spans few shards."""
    shard = shard_size = 0
    for size in tree_sizes:
        if shard_size and shard_size + size > max_nodes:
            shard, shard_size = shard + 1, 0
        shard_size += size
        yield shard


def _unpack_struct_column(batch: pa.RecordBatch, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(batch[name].drop_null())
