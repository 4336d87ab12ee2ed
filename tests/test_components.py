import numpy as np
import pytest
from tiltwise.operators import batches
from tiltwise.operators.moments import Moments, grouped_moments
from tiltwise.session import create_small_dataframe


@pytest.mark.parametrize("merge_on_executors", [False, True])
def test_moments_merge_without_losing_precision(spark, monkeypatch, merge_on_executors):
    if merge_on_executors:
        monkeypatch.setattr(batches, "_MAX_COLLECTED_BYTES", 0)
        monkeypatch.setattr(batches, "_FAN_IN", 3)
    x = np.random.default_rng(0).normal([1e9, 0, 0.1], [1, 5, 0], (300, 3))
    rows = ((index % 3 - 1, *values) for index, values in enumerate(x.tolist()))
    df = create_small_dataframe(
        spark, rows, "part int, a double, b double, c double"
    ).repartition(11)
    moments_by_group = grouped_moments(df, ["a", "b", "c"], "part")
    assert {key: moments.count for key, moments in moments_by_group.items()} == {
        -1: 100,
        0: 100,
        1: 100,
    }
    scaler = Moments.union(moments_by_group.values()).scaler()
    np.testing.assert_allclose(scaler.scale[:2], x.std(axis=0)[:2], rtol=1e-7)
    assert (scaler.center[2], scaler.scale[2]) == (0.1, 1.0)


def test_zero_variance_component_projects_to_zero():
    collinear_points = np.array([[1.0, -2.0], [2.0, -4.0], [3.0, -6.0]])
    components = Moments.of(collinear_points).principal_components()
    np.testing.assert_allclose(components.eigenvalues, [3, 0], atol=1e-12)
    np.testing.assert_allclose(components.axes[:, 0], [0.5**0.5, -(0.5**0.5)])
    assert components.project(np.array([[9.0, 9.0]]), 2)[0, 1] == 0
