"""Test that sliced scans match the equivalent window functions."""

import pytest

from tests.helpers import assert_same_rows
from tiltwise.operators.ordering import SLICE_COLUMN, SlicedGroups, with_global_index


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with one large group sorted between many tiny ones."""
    return spark.range(3000).selectExpr(
        "IF(id % 10 = 0, id DIV 20, 70) AS owner",
        "id * 7919 % 3001 AS at",
        "id % 5 - 1 AS amount",
    )


@pytest.mark.parametrize("kept", ["true", "at NOT BETWEEN 500 AND 2500", "false"])
def test_running_sums_and_lead_span_slices_including_empty_ones(
    many_partitions, rows, kept
):
    sliced = SlicedGroups.of(rows, ["owner"], "at").where(kept)
    scanned = sliced.scan({"paid": "amount"}, following={"next_at": "at"})
    window_clause = "OVER (PARTITION BY owner ORDER BY at)"
    expected_df = rows.where(kept).selectExpr(
        "*",
        f"sum(amount) {window_clause} AS paid",
        "sum(amount) OVER (PARTITION BY owner) AS paid_total",
        f"lead(at) {window_clause} AS next_at",
    )
    assert sliced.n_slices > 4
    assert_same_rows(scanned.rows.drop(SLICE_COLUMN), expected_df, ["at"])


def test_global_index_matches_zero_based_row_number(many_partitions, rows):
    expected_df = rows.selectExpr(
        "*", "row_number() OVER (ORDER BY owner, -at) - 1 AS position"
    )
    assert_same_rows(with_global_index(rows, ["owner", "-at"]), expected_df, ["at"])
