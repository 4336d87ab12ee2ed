"""Test helpers for writing input tables, running SQL and comparing results."""

from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tiltwise.plans.features_sql import DESIGN_MATRIX_SQL, feature_values_sql
from tiltwise.schema import CHANNELS, FEATURES
from tiltwise.sources.tables import SCHEMAS

_TIME = pa.timestamp("us")
_ARROW_SCHEMAS = {
    "recordings": {
        "recording_id": pa.int64(),
        "file_name": pa.string(),
        **dict.fromkeys(["activity", "repetition", "subject"], pa.int32()),
        "started_at": _TIME,
    },
    "sensor_samples": {
        **dict.fromkeys(["recording_id", "sample_idx"], pa.int64()),
        **dict.fromkeys(["tick", *CHANNELS], pa.float64()),
        "measured_at": _TIME,
    },
    "recording_files": {
        "file_name": pa.string(),
        "modified_at": _TIME,
        "content": pa.binary(),
    },
    "file_changes": {
        "change_id": pa.int64(),
        "file_name": pa.string(),
        "changed_at": _TIME,
        "is_deleted": pa.bool_(),
        "content": pa.binary(),
    },
    "logged_predictions": {
        "candidate_id": pa.int64(),
        "fold": pa.int32(),
        "split": pa.string(),
        "recording_id": pa.int64(),
        **dict.fromkeys(["label", "prediction"], pa.int32()),
        "score": pa.float64(),
        "logged_at": _TIME,
    },
}


def make_input_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema; timestamps are epoch microseconds."""
    schema = pa.schema(_ARROW_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_parquet_file(data_dir: Path, name: str, table: pa.Table) -> None:
    """Atomically append a Parquet part file to a table."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / ".upload")
    (table_dir / ".upload").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def load_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                pattern = path / "*" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def frame(rows: DataFrame | pa.Table | pd.DataFrame, *order: str) -> pd.DataFrame:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pandas()
    return rows.sort_values(list(order), ignore_index=True) if order else rows


def assert_same_rows(
    actual, expected, keys: list[str], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, keys are unique and Spark output contains no NaN."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
        assert (
            sum(column.null_count for column in actual)
            == frame(actual).isna().sum().sum()
        )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.schema.types == expected.schema.types
    actual, expected = frame(actual, *keys), frame(expected, *keys)
    assert not actual.duplicated(keys).any()
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=tolerance, atol=tolerance
    )


@dataclass(frozen=True)
class DesignArrays:
    """Train and test design matrices, computed without Spark and sorted by ``recording_id``."""

    train: pd.DataFrame
    test: pd.DataFrame

    @classmethod
    def load(cls, data_dir: str) -> "DesignArrays":
        feature_values = frame(run_sql(data_dir, feature_values_sql(DESIGN_MATRIX_SQL)))
        keys = ["recording_id", "file_name", "split", "label", "subject", "repetition"]
        wide_df = feature_values.pivot(
            index=keys, columns="feature", values="value"
        ).reset_index()
        return cls(
            *(
                wide_df[wide_df.split == split].reset_index(drop=True)
                for split in ("train", "test")
            )
        )


def to_features_and_labels(
    rows: pd.DataFrame, features=FEATURES
) -> tuple[np.ndarray, np.ndarray]:
    return rows[list(features)].to_numpy(float), rows.label.to_numpy()
