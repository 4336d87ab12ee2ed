"""k-nearest-neighbour join that avoids a cross join.

Points are spatially partitioned into task-sized regions. Each query first searches its home
region, which gives an upper bound on the distance to its k-th neighbour; it is then replicated to
every other region whose examples' bounding box lies within that bound. Within a task, a ball tree
prunes most pairs. Both passes shuffle by region, and skewed regions are split into tiles of bounded
size. A task holds one tile's examples in memory and streams the queries against them.

Rows have a ``space`` and a ``point``. Spaces are searched independently in the same jobs, so a
whole cross-validation costs no more jobs than one search.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, xxhash64
from pyspark.sql.types import StructType

from tiltwise.functions.scalars import double
from tiltwise.operators.batches import to_matrix, to_vectors
from tiltwise.operators.cells import Boxes, Cells
from tiltwise.operators.distances import TileIndex
from tiltwise.operators.ordering import top_n_per_group
from tiltwise.session import broadcast_if_small, checkpoint, union_all

REGION_ROWS = 98_304
TILE_ROWS = 131_072

_MAX_REGIONS = 32_768
_SAMPLE_PER_REGION, _LEAST_SAMPLE = 24, 2048
_ROUTED_AT_ONCE = 512
_COPIED_AT_ONCE = 8192
_ASKED_AT_ONCE = 16_384
_SEARCH_RADIUS_STEPS = 10

_NEIGHBOURS_DDL = (
    "neighbours array<struct<distance: double, neighbour_id: bigint, label: int>>"
)
_TILE_KEYS = ["space", "region", "query_tile", "example_tile"]
# Struct column holding an example's id and label; null for query rows.
_EXAMPLE_COLUMN = "_example"
_EXAMPLE_FIELDS = pa.schema({"recording_id": pa.int64(), "label": pa.int32()})


class NeighbourIndex:
    """Index for finding the ``k`` nearest ``examples``, each with a ``recording_id`` and ``label``.

    Spaces are numbered from 0. Distance ties are broken by the lower ``recording_id``. ``keep``
    materialises the DataFrames that a search reads more than once.
    """

    def __init__(
        self,
        examples: DataFrame,
        k: int,
        n_spaces: int = 1,
        region_rows: int = REGION_ROWS,
        tile_rows: int = TILE_ROWS,
        keep: Callable[[DataFrame], DataFrame] = checkpoint,
    ):
        if k < 1:
            raise ValueError("k must be positive.")
        self._k = k
        self._tile_rows = tile_rows
        self._keep = keep
        # Among duplicate points, only the k lowest ids can ever be returned as neighbours.
        examples = examples.select("space", "recording_id", "label", "point")
        examples = top_n_per_group(
            examples, ["space", "point"], "recording_id", k
        ).drop("rank")
        examples = keep(examples)
        self._n_examples = examples.count()
        self._regions = _fit_regions(examples, self._n_examples, n_spaces, region_rows)
        self._n_regions = n_spaces * 2 ** self._regions[0].depth
        self._examples = _assign_home_region(examples, self._regions)

    def search(self, queries: DataFrame, reach: float = 1.0) -> DataFrame:
        """Replace each query's ``point`` with its ``neighbours``, nearest first.

        A query's ``p`` is 1 for Manhattan and 2 for Euclidean distance, and its other columns must
        uniquely identify it. The search is exact unless ``reach`` is below 1, in which case regions
        and cells are searched only within that fraction of the home region's distance bound.
        """
        return self._search(queries.selectExpr("*", f"{double(reach)} AS reach")).drop(
            "reach"
        )

    def reach_for_recall(
        self, queries: DataFrame, recall: float, n_probes: int
    ) -> float:
        """Return the smallest ``reach``, in steps of 0.1, that achieves the target ``recall``.

        Recall is measured against the exact search on up to ``n_probes`` hash-sampled queries.
        """
        keys = [name for name in queries.columns if name != "point"]
        probes = checkpoint(queries.orderBy(xxhash64(*keys)).limit(n_probes))
        reach_grid = f"transform(sequence(0, {_SEARCH_RADIUS_STEPS}), step -> step / {_SEARCH_RADIUS_STEPS})"
        results = self._search(
            probes.selectExpr("*", f"explode({reach_grid}) AS reach")
        )
        exact_neighbours = (
            f"max_by(neighbours, reach) OVER (PARTITION BY {', '.join(keys)})"
        )
        n_hits = "sum(size(array_intersect(neighbours, exact)))"
        recall_checks = (
            results.selectExpr("reach", "neighbours", f"{exact_neighbours} AS exact")
            .groupBy("reach")
            .agg(expr(f"{n_hits} >= {double(recall)} * sum(size(exact))"))
        )
        return min(
            (reach for reach, meets_recall in recall_checks.collect() if meets_recall),
            default=1.0,
        )

    def _search(self, queries: DataFrame) -> DataFrame:
        unbounded = queries.selectExpr("*", "double('inf') AS radius")
        is_multi_region = self._regions[0].depth > 0
        candidates = self._meet(
            _assign_home_region(unbounded, self._regions), with_points=is_multi_region
        )
        if is_multi_region:
            candidates = self._keep(candidates)
            radius_expr = f"coalesce(try_element_at(neighbours, {self._k}).distance, radius) AS radius"
            bounded = candidates.where("example_tile = 0").selectExpr(
                *queries.columns, radius_expr
            )
            replicated = bounded.mapInArrow(
                partial(
                    _replicate_queries,
                    regions=self._regions,
                    boxes=_compute_bounding_boxes(self._examples),
                ),
                _extend_schema(bounded, "region int"),
            )
            candidates = candidates.drop("point").unionByName(
                self._meet(replicated).where("size(neighbours) > 0")
            )
        keys = [name for name in queries.columns if name != "point"]
        top_k_expr = (
            f"slice(sort_array(flatten(collect_list(neighbours))), 1, {self._k})"
        )
        return candidates.groupBy(*keys).agg(expr(f"{top_k_expr} AS neighbours"))

    def _meet(self, routed_queries: DataFrame, with_points: bool = False) -> DataFrame:
        """Co-partition queries and examples by tile and search each tile.

        Tiles are assigned to tasks round-robin.
        """
        parallelism = routed_queries.sparkSession.sparkContext.defaultParallelism
        tile_counts = self._tiling(routed_queries, parallelism)
        n_tasks = max(parallelism, math.ceil(4 * self._n_examples / self._tile_rows))
        region_id = f"region * {len(self._regions)} + space"
        tile_id = (
            f"(({region_id}) * query_tiles + query_tile) * example_tiles + example_tile"
        )

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            salted = df.join(tile_counts, ["space", "region"]).selectExpr(
                "*",
                f"pmod(xxhash64({', '.join(df.columns)}), {side}_tiles) AS {side}_tile",
                f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}_tile",
            )
            return salted.selectExpr(
                *df.columns,
                "query_tile",
                "example_tile",
                f"int(({tile_id}) % {n_tasks}) AS task",
            )

        examples = self._examples.selectExpr(
            "space",
            "region",
            "point",
            f"struct(recording_id, label) AS {_EXAMPLE_COLUMN}",
        )
        # Sort by the first coordinate for locality: nearby queries in a batch share more bounds.
        tiled = (
            union_all(
                [
                    assign_tiles(routed_queries, "query", "example"),
                    assign_tiles(examples, "example", "query"),
                ]
            )
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions(*_TILE_KEYS, isnull(_EXAMPLE_COLUMN), col("point")[0])
        )
        passthrough = (
            tiled.drop(_EXAMPLE_COLUMN)
            if with_points
            else tiled.drop(_EXAMPLE_COLUMN, "point")
        )
        search = partial(_search_tiles, k=self._k, with_points=with_points)
        return tiled.mapInArrow(search, _extend_schema(passthrough, _NEIGHBOURS_DDL))

    def _tiling(self, routed_queries: DataFrame, parallelism: int) -> DataFrame:
        """Compute the number of query tiles and example tiles for each region that has queries.

        With few regions, queries are split further to keep all cores busy, as long as the
        resulting replication of examples stays proportional to the number of queries.
        """
        combined = routed_queries.selectExpr(
            "space", "region", "true AS is_query"
        ).unionByName(self._examples.selectExpr("space", "region", "false AS is_query"))
        region_counts = combined.groupBy("space", "region").agg(
            expr("count_if(is_query) AS n_queries"),
            expr("greatest(count_if(NOT is_query), 1) AS n_examples"),
        )
        target_tiles = min(parallelism, math.ceil(3 * parallelism / self._n_regions))
        min_query_tiles = f"least({target_tiles}, ceil(8 * n_queries / n_examples))"
        tile_counts = region_counts.where("n_queries > 0").selectExpr(
            "space",
            "region",
            f"greatest(ceil(n_queries / {self._tile_rows}), {min_query_tiles}) AS query_tiles",
            f"ceil(n_examples / {self._tile_rows}) AS example_tiles",
        )
        return broadcast_if_small(tile_counts, self._n_regions)


def _extend_schema(df: DataFrame, ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(ddl)])


def _fit_regions(
    examples: DataFrame, n_rows: int, n_spaces: int, region_rows: int
) -> list[Cells]:
    """Fit the region boundaries on a sample of a few points per region."""
    target_depth = math.ceil(math.log2(max(n_rows / n_spaces / region_rows, 1)))
    depth = min(target_depth, int(math.log2(max(_MAX_REGIONS / n_spaces, 1))))
    samples = {}
    if depth:
        n_sampled = n_spaces * max(_SAMPLE_PER_REGION * 2**depth, _LEAST_SAMPLE)
        uniform_hash = xxhash64("space", "recording_id") / 2.0**64 + 0.5
        sampled = (
            examples.where(uniform_hash < 2 * n_sampled / n_rows)
            .orderBy(uniform_hash)
            .limit(n_sampled)
        )
        batches = (
            sampled.select("space", "point").toArrow().combine_chunks().to_batches()
        )
        samples = {
            space: to_matrix(batch["point"])
            for space, batch in _split_by_space(batches)
        }
    return [
        Cells.around(samples.get(space, np.empty((0, 1))), depth)
        for space in range(n_spaces)
    ]


def _compute_bounding_boxes(examples: DataFrame) -> dict[int, Boxes]:
    """Return the bounding box of each region's examples, keyed by space."""
    extents = (
        examples.selectExpr("space", "region", "posexplode(point) AS (axis, value)")
        .groupBy("space", "region", "axis")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .toArrow()
        .sort_by([("region", "ascending"), ("axis", "ascending")])
    )
    boxes = {}
    for space, batch in _split_by_space(extents.combine_chunks().to_batches()):
        regions = np.unique(batch["region"])
        low, high = (
            batch[bound].to_numpy().reshape(len(regions), -1)
            for bound in ("low", "high")
        )
        boxes[space] = Boxes(regions, low, high)
    return boxes


def _split_by_space(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for space in pc.unique(batch["space"]).to_pylist():
            yield space, batch.filter(pc.equal(batch["space"], space))


def _assign_home_region(df: DataFrame, regions: list[Cells]) -> DataFrame:
    """Add each point's home ``region``.

    Implements ``Cells.home`` in SQL so that a task producing points needs no second Python worker.
    """
    depth = regions[0].depth
    if not depth:
        return df.selectExpr("*", "0 AS region")
    axes = ", ".join(str(axis) for cells in regions for axis in cells.axis)
    thresholds = ", ".join(
        double(threshold) for cells in regions for threshold in cells.cut
    )
    node_idx = f"space * {2**depth} + part"
    child_expr = f"2 * part + IF(point[array({axes})[{node_idx}]] > array({thresholds})[{node_idx}], 1, 0)"
    region_expr = f"aggregate(sequence(1, {depth}), 1, (part, level) -> {child_expr}) - {2**depth}"
    return df.selectExpr("*", f"{region_expr} AS region")


def _replicate_queries(
    batches: Iterator[pa.RecordBatch], *, regions: list[Cells], boxes: dict[int, Boxes]
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to the other regions within ``radius * reach``, or all if unbounded."""
    for space, batch in _split_by_space(batches):
        for (p, reach), indices in (
            _group_by_search_params(batch) if space in boxes else ()
        ):
            for start in range(0, len(indices), _ROUTED_AT_ONCE):
                queries = batch.take(indices[start : start + _ROUTED_AT_ONCE])
                points = to_matrix(queries["point"])
                radii = queries["radius"].to_numpy()
                radii = np.multiply(
                    radii, reach, out=radii.copy(), where=np.isfinite(radii)
                )
                home_regions = regions[space].home(points)
                for query_idx, region_ids in boxes[space].within(points, radii, p):
                    is_remote = region_ids != home_regions[query_idx]
                    yield queries.take(query_idx[is_remote]).append_column(
                        "region", pa.array(region_ids[is_remote])
                    )


def _group_by_search_params(
    queries: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct ``(p, reach)`` with the row indices of its queries."""
    powers = queries["p"].to_numpy()
    reaches = queries["reach"].to_numpy()
    for p in np.unique(powers).tolist():
        if p not in (1, 2):
            raise ValueError(f"p must be 1 or 2, not {p}.")
        for reach in np.unique(reaches[powers == p]):
            yield (p, reach), np.flatnonzero((powers == p) & (reaches == reach))


def _search_tiles(
    batches: Iterator[pa.RecordBatch], *, k: int, with_points: bool
) -> Iterator[pa.RecordBatch]:
    """Stream queries against each tile. Rows must be sorted by tile, with examples before queries."""
    for _, tile_batches in groupby(
        _split_at_tile_boundaries(batches),
        lambda batch: [*_tile_side_keys(batch[:1])[0, :-1]],
    ):
        examples = _EXAMPLE_FIELDS.empty_table()
        tile = None
        for is_query, side_batches in groupby(
            tile_batches, lambda batch: batch[_EXAMPLE_COLUMN].null_count > 0
        ):
            if not is_query:
                examples, tile = _index_examples(side_batches)
                continue
            for queries in _coalesce_batches(
                batch.drop_columns(_EXAMPLE_COLUMN) for batch in side_batches
            ):
                yield from _search_tile(
                    queries, examples, k=k, with_points=with_points, tile=tile
                ).to_batches()


def _tile_side_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's tile keys, followed by a flag that is set for queries."""
    return np.column_stack(
        [*batch.select(_TILE_KEYS).columns, batch[_EXAMPLE_COLUMN].is_null()]
    )


def _split_at_tile_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds only the examples or only the queries of a single tile."""
    for batch in filter(len, batches):
        boundaries = (
            np.flatnonzero(np.diff(_tile_side_keys(batch), axis=0).any(axis=1)) + 1
        )
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= _ASKED_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _index_examples(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, TileIndex]:
    """Return a tile's example ids and labels and its index, keeping no reference to ``batches``."""
    examples = pa.Table.from_batches(
        pa.RecordBatch.from_struct_array(batch[_EXAMPLE_COLUMN]).append_column(
            "point", batch["point"]
        )
        for batch in batches
    )
    return examples.drop_columns("point").sort_by("recording_id"), _build_tile_index(
        examples
    )


def _build_tile_index(examples: pa.Table) -> TileIndex:
    return TileIndex(
        _take_points(examples, pc.sort_indices(examples["recording_id"]).to_numpy())
    )


def _search_tile(
    queries: pa.Table,
    examples: pa.Table,
    *,
    k: int,
    with_points: bool = False,
    tile: TileIndex | None = None,
) -> pa.Table:
    """Add to each query its k nearest examples in this tile that lie within its radius.

    ``with_points`` keeps the query points, which are only needed to search other regions later.
    If a prebuilt ``tile`` index is given, ``examples`` needs no ``point`` column.
    """
    # Python workers are reused, and Arrow's allocator would retain memory freed by earlier tiles.
    pa.default_memory_pool().release_unused()
    order = pc.sort_indices(examples["recording_id"]).to_numpy()
    ids, labels = (
        examples[name].to_numpy()[order] for name in ("recording_id", "label")
    )

    def append_neighbours(
        query_rows: pa.Table,
        query_idx: np.ndarray,
        example_idx: np.ndarray,
        distances: np.ndarray,
    ):
        neighbours = pa.StructArray.from_arrays(
            [distances, ids[example_idx], labels[example_idx]],
            ["distance", "neighbour_id", "label"],
        )
        offsets = np.searchsorted(query_idx, np.arange(len(query_rows) + 1)).astype(
            np.int32
        )
        return query_rows.append_column(
            "neighbours", pa.ListArray.from_arrays(offsets, neighbours)
        )

    if not (len(queries) and len(examples)):
        query_rows = queries if with_points else queries.drop_columns("point")
        return append_neighbours(
            query_rows, np.empty(0, int), np.empty(0, int), np.empty(0)
        )
    tile = tile or _build_tile_index(examples)
    results = []
    metadata = queries.drop_columns("point").combine_chunks()
    point_col_idx = queries.column_names.index("point")
    for (p, reach), indices in _group_by_search_params(metadata):
        points = _take_points(queries, indices)
        radii = metadata["radius"].to_numpy()[indices]
        for chunk, pairs in tile.nearest_in_runs(points, radii, reach, k, p):
            query_rows = metadata.take(indices[chunk])
            if with_points:
                query_rows = query_rows.add_column(
                    point_col_idx, "point", to_vectors(points[chunk])
                )
            results.append(append_neighbours(query_rows, *pairs))
    return pa.concat_tables(results)


def _take_points(table: pa.Table, indices: np.ndarray) -> np.ndarray:
    """Gather the points at distinct row ``indices``, copying once from the table's batches."""
    points = np.empty((len(indices), len(table["point"][0])))
    positions = np.full(len(table), -1)
    positions[indices] = np.arange(len(indices))
    for batch in filter(len, table.select(["point"]).to_batches(_COPIED_AT_ONCE)):
        batch_positions, positions = np.split(positions, [len(batch)])
        points[batch_positions[batch_positions >= 0]] = to_matrix(batch["point"])[
            batch_positions >= 0
        ]
    return points
