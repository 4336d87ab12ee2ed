"""Spark session utilities for shared storage, checkpointing and concurrency."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000

# Optional tuning; jobs run on any session. These settings pack many small recording files into
# each task, let a task write a few partitions without sorting, cache generated code across
# iterations, speed up building column expressions, and clean up unreferenced checkpoints.
RECOMMENDED_SPARK_CONF = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SPARK_CONF)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tiltwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a ``with`` block, preserving lineage so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint_and_release(build: Callable[[Callable], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``build``, then release its intermediate caches and shuffle files.

    ``build`` receives a function that caches a DataFrame until the checkpoint is written. Without
    explicit cleanup, Spark retains shuffle files until their plan is garbage collected.
    """
    with ExitStack() as caches:

        def materialize(df: DataFrame) -> DataFrame:
            caches.enter_context(cached(df)).count()
            return df

        result = build(materialize)
        checkpointed = checkpoint(result)
    result.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with at most ``MAX_BROADCAST_ROWS`` rows."""
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or model parameters without triggering a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_in_parallel(
    spark: SparkSession, tasks: Iterable[Callable], threads: int = 4
) -> list:
    """Submit independent Spark jobs from a thread pool and return the results in input order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
