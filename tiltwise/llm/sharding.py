"""Hilbert-curve sharding, which enables file skipping for filters on any of several columns.

Each dimension is bucketed by its exact quantiles, the resulting cells are sorted along a Hilbert
curve, and that order is range-partitioned into shards and then files. Boundaries are computed from
the keys alone, so the texts are shuffled only once, directly to their target file. A row hash
breaks ties within a cell, so skewed cells can be split like any other.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    input_file_name,
    lit,
    octet_length,
    row_number,
    struct,
)

from tiltwise.llm.corpus import text_or_empty
from tiltwise.llm.removal import row_hash
from tiltwise.operators.ordering import SlicedGroups
from tiltwise.session import checkpoint, run_in_parallel
from tiltwise.sources.workspace import Workspace

_SORT_KEY_DTYPE = np.dtype([("curve_index", np.int64), ("tie", np.int64)])


def text_size() -> Column:
    """Return the size of the text in UTF-8 bytes, plus one for its separator."""
    return (octet_length(text_or_empty()) + 1).cast("bigint").alias("size")


def assign_hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    balance: str = "rows",
    bits: int = 8,
    file_bytes: int = 64 << 20,
    max_files: int = 500_000,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` to ``docs``, with one partition per output file.

    ``dimensions`` are columns of any orderable type, each quantized to ``bits`` bits; nulls sort
    first. With ``balance="rows"`` shard sizes differ by at most one row, and with ``"bytes"`` each
    shard is within one text of the mean size. ``slot`` is the zero-based row number within a shard
    in curve order. Files hold about ``file_bytes`` of text, or more if the file count would
    otherwise exceed ``max_files``.

    Ties on the curve are broken by a hash of ``doc_id`` and text, so null and duplicate ids do not
    cause skew. Fully duplicate rows each get a slot, but are treated as one text when balancing by
    bytes. Null and empty texts have size 1, and long texts are never split. Existing columns with
    the three output names are replaced. Empty input produces empty output.
    """
    if balance not in ("rows", "bytes") or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Balance 'rows' or 'bytes', over dimensions of 1 to 63 bits in all."
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    rows = docs.select(
        struct("*").dropFields("curve_index", "shard", "slot").alias("row"),
        row_hash().alias("tie"),
        text_size(),
        *(col(name).alias(axis) for name, axis in zip(dimensions, axes)),
    )
    keys = checkpoint(rows.drop("row"))
    spark = docs.sparkSession
    quantiles = run_in_parallel(
        spark, [partial(_quantiles, keys, axis, bits) for axis in axes]
    )

    @arrow_udf("bigint")
    def curve_index(*columns: pa.Array) -> pa.Array:
        cells = [
            _quantize_column(column, *boundaries)
            for column, boundaries in zip(columns, quantiles)
        ]
        return pa.array(hilbert_index(np.array(cells), bits))

    curve_keys = checkpoint(
        keys.select(curve_index(*axes).alias("curve_index"), "tie", "size")
    )
    n_rows, n_bytes = curve_keys.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    file_boundaries = _compute_file_boundaries(
        curve_keys, n_shards, balance, max(file_bytes, math.ceil(n_bytes / max_files))
    )
    broadcast_boundaries = spark.sparkContext.broadcast(file_boundaries)

    @arrow_udf(
        "curve_index bigint, file int, shard int, first bigint, shard_start bigint"
    )
    def assign_file(index: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        start_keys, *file_metadata = broadcast_boundaries.value
        file_ids = (
            np.searchsorted(start_keys, _make_sort_keys(index, tiebreaker), "right") - 1
        ).astype(np.int32)
        names = ["curve_index", "file", "shard", "first", "shard_start"]
        return pa.StructArray.from_arrays(
            [index, file_ids, *(field[file_ids] for field in file_metadata)], names
        )

    file_window = Window.partitionBy("shard", "file").orderBy("curve_index", "tie")
    ordered = (
        rows.select("row", "tie", assign_file(curve_index(*axes), "tie").alias("to"))
        .select("row", "tie", "to.*")
        .repartitionById(max(1, len(file_boundaries[0])), "file")
        .withColumn("position", col("first") + row_number().over(file_window) - 1)
    )
    if balance == "rows":
        ordered = _assign_equal_shards(ordered, n_rows, n_shards)
    shards = ordered.selectExpr(
        "row.*", "curve_index", "shard", "position - shard_start AS slot"
    )
    return shards.sortWithinPartitions("shard", "slot")


def write_shards(
    shards: DataFrame, dimensions: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Write ``shards`` partitioned by shard, plus a ``manifest`` of per-file min/max statistics.

    Empty input produces two empty tables.
    """
    stored = workspace.write("shards", shards, partition_by=["shard"])
    manifest = stored.select(
        input_file_name().alias("file"), "shard", struct(*dimensions).alias("values")
    )
    columns = (col("values")[name] for name in dimensions)
    ranges = (
        struct(F.min(column).alias("low"), F.max(column).alias("high")).alias(name)
        for name, column in zip(dimensions, columns)
    )
    file_stats = (count("*").alias("n_rows"), struct(*ranges).alias("ranges"))
    workspace.write("manifest", manifest.groupBy("file", "shard").agg(*file_stats))
    return stored


def prune_files(manifest: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Filter the manifest to files that overlap every inclusive ``(low, high)`` column range."""
    overlap_conditions = (
        (col("ranges")[name]["high"] >= low) & (col("ranges")[name]["low"] <= high)
        for name, (low, high) in bounds.items()
    )
    return reduce(type(manifest).where, overlap_conditions, manifest)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells``, given coordinates below ``2**bits``.

    Uses the transform from J. Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1) == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & lower_bits)
            axes[0] ^= np.where(is_set, lower_bits, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _with_cumulative_sums(
    df: DataFrame, order_by: str, sums: Mapping[str, str]
) -> DataFrame:
    return (
        SlicedGroups.of(df.withColumn("whole", lit(0)), ["whole"], order_by)
        .scan(sums)
        .rows
    )


def _quantiles(keys: DataFrame, axis: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundary values and bucket ids of a column's ``2**bits`` quantile buckets."""
    counts = keys.where(col(axis).isNotNull()).groupBy(axis).agg(count("*").alias("n"))
    buckets = _with_cumulative_sums(counts, axis, {"seen": "n"}).selectExpr(
        axis,
        f"seen * {2**bits - 1} div seen_total AS cell",
        f"(seen - n) * {2**bits - 1} div seen_total AS previous",
    )
    boundaries = buckets.where("cell > previous").toArrow().sort_by("cell")
    return boundaries[axis].to_numpy(), np.concatenate(
        [[0], boundaries["cell"].to_numpy()]
    )


def _quantize_column(
    column: pa.Array, boundaries: np.ndarray, bucket_ids: np.ndarray
) -> np.ndarray:
    """Map values to quantile buckets.

    A value that spans several buckets gets the middle one, which separates it from its neighbours.
    """
    values = column.drop_null().to_numpy(zero_copy_only=False)
    low, high = (
        bucket_ids[np.searchsorted(boundaries, values, side)]
        for side in ("left", "right")
    )
    cells = np.zeros(len(column), np.int64)
    cells[column.is_valid().to_numpy(zero_copy_only=False)] = (low + high) // 2
    return cells


def _compute_file_boundaries(
    curve_keys: DataFrame, n_shards: int, balance: str, file_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each file's first sort key, shard, row offset and shard row offset, in curve order."""
    key_totals = curve_keys.groupBy(struct("curve_index", "tie").alias("place")).agg(
        count("*").alias("own_rows"), F.sum("size").alias("own_bytes")
    )
    offset_sql = f"cast(n_{balance} - own_{balance} AS decimal(19))"
    assignments = _with_cumulative_sums(
        key_totals, "place", {"n_rows": "own_rows", "n_bytes": "own_bytes"}
    ).selectExpr(
        "place",
        "n_rows - own_rows AS position",
        f"int({offset_sql} * {n_shards} div n_{balance}_total) AS shard",
        f"(n_bytes - own_bytes) div {file_bytes} AS run",
    )
    file_starts = assignments.groupBy("shard", "run").agg(
        F.min(struct("position", "place.*")).alias("first")
    )
    files = file_starts.select("shard", "first.*").toArrow().sort_by("position")
    shards = files["shard"].to_numpy()
    positions = files["position"].to_numpy()
    shard_starts = positions[np.searchsorted(shards, shards)]
    return (
        _make_sort_keys(files["curve_index"], files["tie"]),
        shards,
        positions,
        shard_starts,
    )


def _assign_equal_shards(ordered: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Reassign shards by ``position``, which also splits duplicate rows at a shard boundary."""
    sharded = ordered.withColumn(
        "shard", expr(f"int(position * {n_shards} div {max(n_rows, 1)})")
    )
    shard_start = expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    return sharded.withColumn("shard_start", shard_start)


def _make_sort_keys(curve_index: pa.Array, tiebreaker: pa.Array) -> np.ndarray:
    return (
        np.column_stack([curve_index.to_numpy(), tiebreaker.to_numpy()])
        .view(_SORT_KEY_DTYPE)
        .ravel()
    )
