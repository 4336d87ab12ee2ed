"""Store a corpus as token ids in document order, compressed with one Re-Pair grammar per shard.

A store is a folder with two tables. ``shards`` has one row per few megabytes of text:

- ``part`` and ``offset``: the partition that wrote the shard, and its token offset within it;
- ``n_ids``, plus ``doc_ids`` and ``doc_lengths`` with one entry per document;
- the packed grammar: ``n_terminals``, ``rules``, their expansion ``lengths``, and ``symbols``.

``parts`` is written last and holds each partition's global offset (``part_start``) and token count
(``part_ids``). Any token range can therefore be located without reading other partitions, and
decoded without expanding the rest of a shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from tiltwise.llm.corpus import ddl_to_arrow_schema, split_batches, text_or_empty
from tiltwise.llm.repair import Grammar
from tiltwise.llm.text import segment_offsets
from tiltwise.llm.tokenization import broadcast_encoder
from tiltwise.operators.ordering import SlicedGroups
from tiltwise.session import broadcast_if_small
from tiltwise.sources.workspace import Workspace

_GRAMMAR_COLUMNS = ("n_terminals", "rules", "lengths", "symbols")
_SHARDS_SCHEMA = (
    "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "n_terminals int, rules binary, lengths binary, symbols binary"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKEN_RANGES_SCHEMA = "start bigint, ids binary"


@dataclass(frozen=True)
class TokenStore:
    """A compressed, tokenized corpus.

    Read methods return ``ids`` as little-endian uint32 bytes, with their global ``start`` offset.
    """

    shards: DataFrame
    parts: DataFrame

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        workspace: Workspace,
        shard_bytes: int = 4 << 20,
        min_count: int = 6,
    ) -> "TokenStore":
        """Write each text's token ids followed by ``end_id``, in ascending ``doc_id`` order.

        Texts are shuffled once, to range-partition them by id. Each shard holds about
        ``shard_bytes`` of whole texts; a symbol pair gets a grammar rule if it occurs at least
        ``min_count`` times in the shard.

        A null or empty text is stored as just ``end_id``, and a long text enlarges its shard. Null
        ids sort first. Rows with duplicate ids are all stored, ordered by the hash of their text.
        Other columns are ignored, and empty input gives an empty store.
        """
        encode = broadcast_encoder(docs.sparkSession, tokenizer_path)
        schema = ddl_to_arrow_schema(_SHARDS_SCHEMA)

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            offset = 0
            for batch in split_batches(batches, shard_bytes):
                ids, lengths = encode(batch["text"])
                ids = np.insert(ids, lengths.cumsum(), end_id)
                lengths = lengths + 1
                packed = Grammar.of(ids, lengths.cumsum(), min_count).pack()
                row = (
                    partition_id,
                    offset,
                    len(ids),
                    batch["doc_id"].to_pylist(),
                    lengths,
                    *packed,
                )
                yield pa.record_batch([[value] for value in row], schema=schema)
                offset += len(ids)

        sort_keys = ("doc_id", xxhash64("text"))
        texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = workspace.write(
            "shards", sorted_texts.mapInArrow(compress, _SHARDS_SCHEMA)
        )
        part_sizes = shards.groupBy("part").agg(
            expr("sum(n_ids) AS part_ids"), expr("0 AS store")
        )
        part_ends = (
            SlicedGroups.of(part_sizes, ["store"], "part")
            .scan({"part_end": "part_ids"})
            .rows
        )
        parts = part_ends.selectExpr(
            "part", "part_end - part_ids AS part_start", "part_ids"
        )
        return cls(
            shards,
            workspace.write(
                "parts", parts.withColumn("shards", _shards_version(workspace))
            ),
        )

    @classmethod
    def open(cls, workspace: Workspace) -> "TokenStore":
        """Open an existing store. Raises ``FileNotFoundError`` if its last write was interrupted."""
        parts = workspace.read("parts")
        if not parts.where(col("shards") != _shards_version(workspace)).isEmpty():
            raise FileNotFoundError(
                f"The token store at {workspace.root} is incomplete."
            )
        return cls(workspace.read("shards"), parts)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every stored document."""
        schema = ddl_to_arrow_schema(_DOCUMENTS_SCHEMA)

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _iter_grammars(batches):
                offsets = segment_offsets(shard["doc_lengths"])
                ids = _to_binary_array(grammar.expand(0, shard["n_ids"]), offsets)
                starts = shard["start"] + offsets[:-1]
                yield pa.record_batch(
                    [shard["doc_ids"], starts, np.diff(offsets), ids], schema
                )

        return _with_global_offsets(
            self.shards, self.parts, self.parts.count()
        ).mapInArrow(decode, _DOCUMENTS_SCHEMA)

    def between(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as ``start`` and ``ids`` per overlapping shard."""
        schema = ddl_to_arrow_schema(_TOKEN_RANGES_SCHEMA)

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _iter_grammars(batches):
                local_start, local_stop = np.subtract(
                    [start, stop], shard["start"]
                ).clip(0, shard["n_ids"])
                ids = grammar.expand(local_start, local_stop).tobytes()
                yield pa.record_batch([[shard["start"] + local_start], [ids]], schema)

        def overlaps_range(start_col: str, length_col: str) -> str:
            return f"greatest({start_col}, {start:d}L) < least({start_col} + {length_col}, {stop:d}L)"

        parts = self.parts.where(overlaps_range("part_start", "part_ids"))
        n_parts, *part_bounds = parts.agg(
            count("*"), F.min("part"), F.max("part")
        ).first()
        shards = _with_global_offsets(
            self.shards.where(col("part").between(*part_bounds)), parts, n_parts
        )
        return shards.where(overlaps_range("start", "n_ids")).mapInArrow(
            decode, _TOKEN_RANGES_SCHEMA
        )


def _shards_version(workspace: Workspace) -> Column:
    return lit(workspace.location("shards").rpartition("/")[2])


def _with_global_offsets(
    shards: DataFrame, parts: DataFrame, n_parts: int
) -> DataFrame:
    part_starts = broadcast_if_small(parts.select("part", "part_start"), n_parts)
    return shards.join(part_starts, "part").withColumn(
        "start", expr("part_start + offset")
    )


def _iter_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            yield shard, Grammar.unpack(*(shard[name] for name in _GRAMMAR_COLUMNS))


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.py_buffer((ids.itemsize * offsets).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )
