"""Schemas and batch and streaming readers for the input tables."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tiltwise.functions.file_names import HAS_GOOD_NAME
from tiltwise.schema import CHANNELS
from tiltwise.session import union_all
from tiltwise.sources.filesystem import HadoopPath
from tiltwise.sources.folders import FILE_NAME, list_folder, read_folder

TREE_NODES_TYPE = (
    "array<struct<node: bigint, feature: string, threshold: double, "
    "n_other: bigint, n_fall: bigint>>"
)

SCHEMAS = {
    "recordings": (
        "recording_id bigint, file_name string, activity int, repetition int, subject int, "
        "started_at timestamp_ntz"
    ),
    "sensor_samples": (
        "recording_id bigint, sample_idx bigint, tick double, "
        + "".join(f"{channel} double, " for channel in CHANNELS)
        + "measured_at timestamp_ntz"
    ),
    "recording_files": "file_name string, modified_at timestamp_ntz, content binary",
    "file_changes": (
        "change_id bigint, file_name string, changed_at timestamp_ntz, is_deleted boolean, "
        "content binary"
    ),
    "logged_predictions": (
        "candidate_id bigint, fold int, split string, recording_id bigint, label int, "
        "prediction int, score double, logged_at timestamp_ntz"
    ),
    "candidates": "candidate_id bigint, search_name string, params string",
    "linear_models": (
        "model_id bigint, family string, intercept double, terms array<struct<feature: string, "
        "center: double, scale: double, coefficient: double>>"
    ),
    "forest_trees": f"tree_id bigint, forest_id bigint, nodes {TREE_NODES_TYPE}",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default a file stream ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    path = table_path(data_dir, name)
    if not HadoopPath(spark, path).is_folder():
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return _file_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(path)


def is_flat_folder(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` holds raw files rather than a ``recording_files`` table."""
    return not HadoopPath(spark, table_path(data_dir, "recording_files")).exists()


def recording_files_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the ``recording_files`` table if it exists, otherwise ``data_dir``."""
    is_flat = is_flat_folder(spark, data_dir)
    return str(data_dir) if is_flat else table_path(data_dir, "recording_files")


def recording_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``file_name`` of every recording file, from the table or a flat directory."""
    if is_flat_folder(spark, data_dir):
        return list_folder(spark, str(data_dir)).select("file_name")
    return read_table(spark, data_dir, "recording_files").select("file_name")


def read_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``file_name`` and ``content`` of every recording file.

    In a flat directory, files with invalid names are not opened.
    """
    if is_flat_folder(spark, data_dir):
        return read_folder(spark, str(data_dir), HAS_GOOD_NAME)
    return read_table(spark, data_dir, "recording_files").select("file_name", "content")


def stream_recording_files(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the recording files as a stream, excluding a flat directory's ``passed_over_files``.

    Each file is read only once, so it must appear atomically: upload it with a different
    extension, then rename it.
    """
    if is_flat_folder(spark, data_dir):
        reader = _file_stream_reader(
            spark, _BINARY_FILE_SCHEMA, files_per_batch
        ).format("binaryFile")
        return reader.load(str(data_dir)).selectExpr(FILE_NAME, "content")
    files = stream_table(spark, data_dir, "recording_files", files_per_batch)
    return files.select("file_name", "content")


def fingerprint(spark: SparkSession, paths: list[str], settings: object) -> str:
    """Return a hash of ``settings`` and the current state of the given tables or flat directories.

    The hash uses file paths, sizes and modification times; file contents are not read.
    """
    hashes = []
    for path in paths:
        if path.endswith(".parquet"):
            files = spark.read.format("binaryFile").load(path).drop("content")
        else:
            files = list_folder(spark, path)
        hashes.append(files.selectExpr("xxhash64(*) AS file"))
    uris = [HadoopPath(spark, path).qualified() for path in paths]
    state = (
        *union_all(hashes).selectExpr("bit_xor(file)", "count(*)").first(),
        uris,
        settings,
    )
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def _file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
