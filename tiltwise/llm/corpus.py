"""Helpers for reading a corpus, selecting a holdout set and mapping texts in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiltwise.sources.tables import table_path

# Maps an array of texts to one or more output columns, each with one value per text.
TextMapper = Callable[[pa.Array], Sequence]

# Keep slices small: intermediate arrays use tens of times as much memory as the input text.
_SLICE_BYTES = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(one_in: int) -> Column:
    """Return whether ``doc_id`` is in the 1-in-``one_in`` holdout set. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % one_in).eqNullSafe(1)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with under ``n_bytes`` of ``text``, excluding their first row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.unique(np.cumsum(sizes) // n_bytes, return_index=True)[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    mapper_factory: Callable[[], TextMapper],
    output_ddl: str,
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Map each row of ``docs`` to its ``carry`` columns followed by the ``output_ddl`` columns.

    ``mapper_factory`` is called once per task, so the mapper can hold lookup tables and caches.
    """
    input_df = docs.select(*carry, text_or_empty())
    schema = StructType(
        input_df.schema.fields[:-1] + StructType.fromDDL(output_ddl).fields
    ).toNullable()
    batch_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in split_batches(batches):
            mapper = mapper or mapper_factory()
            *passthrough, texts = batch.columns
            yield pa.record_batch([*passthrough, *mapper(texts)], schema=batch_schema)

    return input_df.mapInArrow(map_partition, schema)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches of narrow rows, flushing whenever the buffer reaches ``n_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
