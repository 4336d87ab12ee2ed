"""Helpers for running checkpointed streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tiltwise.sources.workspace import Workspace

# Duplicates can arrive arbitrarily late, so deduplication keys never expire. Use RocksDB to keep
# this large state on disk instead of the heap, unless the session configures its own state store.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame,
    workspace: Workspace,
    write_batch: Callable[[DataFrame, int], None],
    poll_seconds: int | None = None,
    mode: str = "append",
) -> None:
    """Process all available input, or run until the query is stopped if ``poll_seconds`` is set.

    The last batch may be replayed after a restart, so ``write_batch`` should be idempotent.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", workspace.path("checkpoint"))
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _temporary_conf_defaults(workspace.spark, _STATE_STORE_DEFAULTS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: DataFrame,
    workspace: Workspace,
    table_name: str,
    keys: Sequence[str],
    poll_seconds: int | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table and return the table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        workspace.add(table_name, transform(batch), keys, batch_id)

    run_stream(stream, workspace, write_batch, poll_seconds, mode="update")
    return workspace.stage(table_name, lambda: transform(empty_batch(stream)))


def empty_batch(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
