import numpy as np
import pytest
from tiltwise.operators.drift import feature_drift


def test_feature_drift_handles_ties_shifts_and_missing_values(spark, many_partitions):
    old_df = spark.range(900).selectExpr(
        "id % 3 same", "id moved", "id lost", "double(NULL) absent"
    )
    new_df = spark.range(300).selectExpr(
        "id % 3 + 1e-12 same",
        "3 * id + 450 moved",
        "double(NULL) lost",
        "double(NULL) absent",
    )
    drift = {
        row.feature: row
        for row in feature_drift(old_df, new_df, old_df.columns).collect()
    }
    assert (drift["same"][-2:], drift["moved"][-2:]) == (
        (0, False),
        (pytest.approx(0.5), True),
    )
    assert drift["lost"][1:] == (900, 0, 449.5, None, None, None)
    empty_input_drift = feature_drift(
        old_df.limit(0), new_df.limit(0), ["absent"]
    ).collect()
    assert (
        empty_input_drift
        == [drift["absent"]]
        == [("absent", 0, 0, None, None, None, None)]
    )
