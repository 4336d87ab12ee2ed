import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests import brute_force
from tests.helpers import frame, to_features_and_labels
from tests.test_scaling import get_query_plan
from tiltwise.operators import balls, distances, neighbours
from tiltwise.operators.batches import to_vectors
from tiltwise.operators.cells import Cells
from tiltwise.operators.neighbours import NeighbourIndex
from tiltwise.plans import detectors
from tiltwise.session import create_small_dataframe


def make_points_df(spark, *spaces: np.ndarray):
    rows = (
        (space, index, index % 2, point)
        for space, points in enumerate(spaces)
        for index, point in enumerate(points.tolist())
    )
    return create_small_dataframe(
        spark, rows, "space int, recording_id bigint, label int, point array<double>"
    )


def make_edge_case_spaces(n_points: int, seed: int) -> list[np.ndarray]:
    """Return four point sets: Gaussian, a grid with ties, one-third duplicates, and far outliers."""
    rng = np.random.default_rng(seed)
    with_duplicates, with_outliers = rng.normal(size=(2, n_points, 3))
    with_duplicates[::3] = 0.5
    with_outliers[:, 0], with_outliers[:3] = 1e6 + with_outliers[:, 0] * 1e-3, 1e15
    return [
        rng.normal(size=(n_points, 6)),
        rng.integers(0, 5, (n_points, 3)) * 1.0,
        with_duplicates,
        with_outliers,
    ]


def make_queries_df(spark, p_values: str, *spaces: np.ndarray):
    return make_points_df(spark, *spaces).selectExpr(
        "*", f"explode(array({p_values})) AS p"
    )


@pytest.mark.parametrize(
    ("k", "region_rows", "tile_rows"),
    [(7, 30, 20), (25, 8, 500), (3, 999, 150), (5, 999, 999)],
)
def test_search_is_exact_for_any_region_and_tile_size(spark, k, region_rows, tile_rows):
    examples = make_edge_case_spaces(400, 1)
    queries = make_edge_case_spaces(90, 2)
    index = NeighbourIndex(
        make_points_df(spark, *examples), k, len(examples), region_rows, tile_rows
    )
    result_df = index.search(make_queries_df(spark, "1, 2", *queries)).selectExpr(
        "space", "p", "recording_id", "neighbours.neighbour_id", "neighbours.distance"
    )
    groups = frame(result_df, "recording_id").groupby(["space", "p"])
    for (space, p), group in groups:
        expected_ids, expected_distances = brute_force.neighbours(
            examples[space], queries[space], k, p
        )
        np.testing.assert_array_equal(np.stack(group.neighbour_id), expected_ids)
        np.testing.assert_allclose(np.stack(group.distance), expected_distances)
    assert len(groups) == 2 * len(examples)


def test_search_returns_all_examples_when_fewer_than_k(spark):
    index = NeighbourIndex(
        make_points_df(spark, np.array([[3.0, 0.0], [2.0, 2.0]])), 10
    )
    (row,) = index.search(make_queries_df(spark, "1", np.zeros((1, 2)))).collect()
    assert [tuple(neighbour) for neighbour in row.neighbours] == [
        (3.0, 0, 0),
        (4.0, 1, 1),
    ]


def count_search_operations(
    examples: np.ndarray, queries: np.ndarray, k: int, p: int
) -> int:
    """Count the distances and bounds a tile search computes, and verify its first 200 queries."""
    operation_counts = []

    def with_counting(func):
        return (
            lambda *args: operation_counts.append((result := func(*args)).size)
            or result
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(distances, "_distances", with_counting(distances._distances))
        patch.setattr(balls, "_bounds", with_counting(balls._bounds))
        _, neighbour_indices, _ = distances.TileIndex(examples).nearest(
            queries, np.full(len(queries), np.inf), 1, k, p
        )
    expected = brute_force.neighbours(examples, queries[:200], k, p)[0]
    np.testing.assert_array_equal(neighbour_indices[: 200 * k], expected.ravel())
    return sum(operation_counts)


@pytest.mark.parametrize("p", [1, 2])
def test_tile_search_prunes_most_distance_computations(p):
    examples, queries = np.split(
        np.random.default_rng(0).normal(size=(20_200, 3)), [20_000]
    )
    assert count_search_operations(examples, queries, 10, p) < 0.1 * len(
        examples
    ) * len(queries)


@pytest.mark.parametrize("p", [1, 2])
def test_search_cost_grows_less_than_30x_for_10x_recordings(medium, p):
    # Sample synthetic recordings around real ones, matching each one's local neighbour spread.
    real_points = brute_force.project(*[to_features_and_labels(medium.train)[0]] * 2)[0]
    rng = np.random.default_rng(0)
    neighbour_offsets = (
        real_points[brute_force.neighbours(real_points, real_points, 30, 2)[0]]
        - real_points[:, None]
    )
    jitter = rng.normal(0, 0.15, (len(real_points), 50, 30)) @ neighbour_offsets
    points = rng.permutation((real_points[:, None] + jitter).reshape(-1, 15))
    sample_cost, full_cost = (
        count_search_operations(dataset, dataset, 24, p)
        for dataset in (points[::10], points)
    )
    assert full_cost < 30 * sample_cost and full_cost < 0.12 * len(points) ** 2


@settings(deadline=None)
@given(
    st.data(),
    st.integers(1, 30),
    st.sampled_from([1, 2]),
    st.sampled_from([1e-30, 1, 1e30]),
)
def test_tile_search_is_exact_with_ties_and_extreme_scales(data, k, p, scale):
    values = st.sampled_from([0, 1, 2, 1 + 1e-9, 1e7, -1e14]) | st.floats(
        -3, 3, width=32
    )
    points = st.integers(1, 150).flatmap(
        lambda n: arrays(float, (n, 3), elements=values)
    )
    examples = data.draw(points) * scale
    queries = data.draw(points) * scale
    _, neighbour_indices, _ = distances.TileIndex(examples).nearest(
        queries, np.full(len(queries), np.inf), 1, k, p
    )
    np.testing.assert_array_equal(
        neighbour_indices, brute_force.neighbours(examples, queries, k, p)[0].ravel()
    )


def test_calibrated_search_radius_approximates_target_recall(spark):
    examples, queries = np.split(
        np.random.default_rng(4).normal(size=(4300, 8)), [4000]
    )
    index = NeighbourIndex(make_points_df(spark, examples), 10, region_rows=64)
    radius_factor = index.reach_for_recall(
        make_queries_df(spark, "2", queries), 0.96, n_probes=150
    )
    result_df = index.search(make_queries_df(spark, "2", queries), radius_factor)
    approx_distances = np.stack(
        frame(
            result_df.select("recording_id", "neighbours.distance"), "recording_id"
        ).distance
    )
    _, exact_distances = brute_force.neighbours(examples, queries, 10, 2)
    assert radius_factor < 0.6
    assert 0.93 < (approx_distances <= exact_distances[:, -1:] + 1e-12).mean() < 1


@pytest.mark.parametrize(
    ("job", "p"),
    [
        (detectors.knn_manhattan_predictions, 1),
        (detectors.knn_euclidean_predictions, 2),
    ],
)
@pytest.mark.parametrize("settings", [{}, {"region_rows": 100}])
def test_predictions_match_brute_force(spark, medium_dir, medium, job, p, settings):
    x, labels = to_features_and_labels(medium.train)
    neighbour_indices, expected_distances = brute_force.neighbours(
        *brute_force.project(x, to_features_and_labels(medium.test)[0]), 10, p
    )
    predictions = frame(job(spark, medium_dir, **settings), "recording_id")
    np.testing.assert_array_equal(predictions.label, medium.test.label)
    np.testing.assert_allclose(
        predictions.probability, labels[neighbour_indices].mean(axis=1)
    )
    np.testing.assert_array_equal(
        predictions.prediction, labels[neighbour_indices].sum(axis=1) > 5
    )
    np.testing.assert_allclose(predictions.kth_distance, expected_distances[:, -1])


def test_approximate_neighbours_are_valid_training_rows(spark, medium_dir, medium):
    examples, queries = brute_force.project(
        to_features_and_labels(medium.train)[0], to_features_and_labels(medium.test)[0]
    )
    result = frame(
        detectors.approx_nearest_recordings(spark, medium_dir), "recording_id", "rank"
    )
    assert result["rank"].tolist() == list(range(1, 11)) * len(queries)
    train_indices = medium.train.recording_id.searchsorted(result.neighbour_id)
    np.testing.assert_array_equal(
        result.neighbour_label, medium.train.label[train_indices]
    )
    true_distances = np.linalg.norm(
        examples[train_indices] - queries.repeat(10, axis=0), axis=1
    )
    np.testing.assert_allclose(result.distance, true_distances)
    kth_distances = brute_force.neighbours(examples, queries, 10, 2)[1][:, -1]
    # Recall just below 1 confirms that the search skipped some cells.
    assert 0.9 <= (true_distances <= kth_distances.repeat(10) + 1e-9).mean() < 1


def test_region_assignment_does_not_use_python_udfs(spark, capsys):
    spaces = make_edge_case_spaces(300, 3)
    regions = [Cells.around(points[:100], 3) for points in spaces]
    assigned_df = neighbours._assign_home_region(
        make_points_df(spark, *spaces), regions
    ).drop("point")
    assert not re.search("Arrow|Pandas|Python", get_query_plan(assigned_df, capsys))
    expected_regions = np.concatenate(
        [cells.home(points) for cells, points in zip(regions, spaces)]
    )
    np.testing.assert_array_equal(
        frame(assigned_df, "space", "recording_id").region, expected_regions
    )


def test_tile_search_peak_memory_is_under_twice_result_size():
    points = np.random.default_rng(0).normal(size=(80_000, 3))
    ones = np.ones(80_000, int)
    examples = pa.table(
        {"recording_id": ones.cumsum(), "label": ones, "point": to_vectors(points)}
    )
    queries = pa.table(
        {"point": examples["point"], "p": ones, "reach": ones, "radius": ones * np.inf}
    )
    tracemalloc.start()
    try:
        result = neighbours._search_tile(queries, examples[:2000], k=24)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(result) == len(queries) and peak_bytes < 2 * result["neighbours"].nbytes


def make_batched_points(n_points: int, n_dims: int) -> pa.Table:
    """Build a table of points on a 2D plane embedded in a higher-dimensional space.

    The table works as both examples and queries, and is split into record batches like task input.
    """
    rng = np.random.default_rng(0)
    ones = np.ones(n_points, int)
    points = to_vectors(rng.normal(size=(n_points, 2)) @ rng.normal(size=(2, n_dims)))
    columns = {
        "recording_id": rng.permutation(n_points),
        "label": ones,
        "point": points,
    }
    table = pa.table(columns | {"p": 2 * ones, "reach": ones, "radius": ones * np.inf})
    return pa.Table.from_batches(table.to_batches(10_000))


def measure_search_memory(
    queries: pa.Table, examples: pa.Table, k: int
) -> tuple[pa.Table, int]:
    """Search a tile and return the result with the sum of peak NumPy and Arrow memory in bytes."""
    arrow_bytes = [pa.total_allocated_bytes()]
    original_run = distances._KnnSearch.run

    def run_spy(*args):
        arrow_bytes.append(pa.total_allocated_bytes())
        return original_run(*args)

    tracemalloc.start()
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(distances._KnnSearch, "run", run_spy)
            result = neighbours._search_tile(queries, examples, k=k)
        return (
            result,
            tracemalloc.get_traced_memory()[1] + max(arrow_bytes) - arrow_bytes[0],
        )
    finally:
        tracemalloc.stop()


def test_tile_search_limits_copies_of_high_dimensional_examples():
    examples = make_batched_points(100_000, 30)
    result, peak_bytes = measure_search_memory(examples[::2000], examples, 1)
    nearest_ids = [
        matches[0]["neighbour_id"] for matches in result["neighbours"].to_pylist()
    ]
    assert nearest_ids == result["recording_id"].to_pylist() and len(nearest_ids) == 50
    assert peak_bytes < 2.6 * examples["point"].nbytes


def test_tile_search_limits_copies_of_queries():
    queries = make_batched_points(100_000, 30)
    result, peak_bytes = measure_search_memory(queries, queries[:100], 1)
    assert (
        len(result) == len(queries)
        and peak_bytes - result.nbytes < 2.5 * queries["point"].nbytes
    )


@pytest.mark.parametrize("n_examples", [0, 50])
def test_tile_search_returns_point_column_only_when_requested(n_examples):
    queries = make_batched_points(200, 15)
    without_points = neighbours._search_tile(queries, queries[:n_examples], k=3)
    assert "point" not in without_points.column_names
    with_points = neighbours._search_tile(
        queries, queries[:n_examples], k=3, with_points=True
    )
    assert with_points.drop_columns("point") == without_points
    returned_queries = with_points.drop_columns("neighbours")
    assert returned_queries.sort_by("recording_id") == queries.sort_by("recording_id")
