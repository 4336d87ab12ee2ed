"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance ``r``, their distances
to any pivot differ by at most ``r``. A table of distances to many pivots therefore prunes nearly
every pair by its largest coordinate difference, leaving few candidates for exact comparison.

Pivot distances concentrate around 32, which makes them a poor partition key. Distinct fingerprints
are instead hashed into buckets (the ``cell`` column) of a few hundred rows, once for each of
``r + 1`` disjoint bit bands. Near duplicates agree on at least one band, so they share a bucket
and are found by its pivot table. Oversized buckets are split recursively on additional bits, which
also preserves every match.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct

from tiltwise.llm.bloom import MAX_FILTER_BYTES
from tiltwise.llm.components import connected_components, local_connected_components
from tiltwise.llm.corpus import map_texts
from tiltwise.llm.removal import apply_keep_decisions, row_hash
from tiltwise.llm.salting import salted_join
from tiltwise.llm.text import split_passages
from tiltwise.session import broadcast_if_small, checkpoint, union_all

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# The first pivots prune the table block by block; the rest are checked only on remaining pairs.
_BLOCK_ROWS, _BLOCK_PIVOTS = 128, 8


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detector based on SimHash fingerprints of ``shingle_words``-word shingles.

    Fingerprints match when their Hamming distance is at most ``max_distance``. The other settings
    affect only performance: the number of pivots, the target bucket size, and the size above which
    a bucket is split again.
    """

    shingle_words: int = 3
    max_distance: int = 2
    n_pivots: int = 32
    cell_rows: int = 256
    max_cell_rows: int = 2048

    def near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

        ``component_id`` is the lowest id in the row's connected component, and is null only if the
        component has no non-null id. Every shingle contributes to the fingerprint, regardless of
        text length, and tied bits are 0. Null, empty and blank texts have fingerprint 0 and are
        matched like any other. Duplicate rows get the same result. Other columns are ignored, and
        empty input produces empty output.
        """
        rows = self._grouped(docs, ["doc_id"])
        return rows.selectExpr("doc_id", "fingerprint", "winner.doc_id AS component_id")

    def drop_near_duplicates(
        self, docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
    ) -> DataFrame:
        """Keep exactly one row per ``near_duplicates`` component, preserving all columns.

        The row with the lowest id is kept, with ties broken by a content hash.
        """
        rows = self._grouped(docs, ["doc_id", row_hash()])
        decisions = rows.withColumn("stays", expr("row_hash = winner.row_hash"))
        return apply_keep_decisions(
            docs, decisions.where("group_size > 1 OR NOT stays"), max_filter_bytes
        )

    def fingerprint(self, text: bytes) -> int:
        """Compute the bitwise majority of the shingles' XXH64 hashes as a signed 64-bit integer.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than
        one shingle is treated as a single shingle.
        """
        shingles = map(b" ".join, chain.from_iterable(self._shingles_by_passage(text)))
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
        votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - len(batch)
        return int(np.packbits(votes > 0).view("<i8")[0])

    def links(self, fingerprints: DataFrame, n_fingerprints: int) -> DataFrame:
        """Return edges ``a``, ``b`` with the same connected components as the full match graph.

        Each bucket emits only a spanning forest, which keeps the edge count low for dense groups.
        """

        def build_spanning_forest(bucket: pa.Table) -> pa.Table:
            members = np.unique(bucket["fingerprint"].to_numpy())
            roots = local_connected_components(
                len(members), *self.close_pairs(members.view(np.uint64))
            )
            is_non_root = roots != np.arange(len(members))
            return pa.table(
                {"a": members[roots[is_non_root]], "b": members[is_non_root]}
            )

        return union_all(
            buckets.groupBy("cell").applyInArrow(
                build_spanning_forest, "a bigint, b bigint"
            )
            for buckets in self._deal(fingerprints, n_fingerprints)
        )

    def close_pairs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return all pairs within ``max_distance`` bits as a ``(2, n)`` array of indexes."""
        verified = [
            pairs[
                :,
                np.bitwise_count(np.bitwise_xor(*fingerprints[pairs]))
                <= self.max_distance,
            ]
            for pairs in self.survivors(fingerprints)
        ]
        return np.concatenate(verified, axis=1)

    def survivors(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        """Yield blocks of pairs whose pivot distances all differ by at most ``max_distance``."""
        pivots = np.random.PCG64(_HASH_SEED).random_raw(self.n_pivots)
        distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
        order = np.argsort(distances[0], kind="stable")
        distances = distances.take(order, axis=1)
        for start in range(0, len(order), _BLOCK_ROWS):
            block = distances[:_BLOCK_PIVOTS, start : start + _BLOCK_ROWS]
            end = np.searchsorted(
                distances[0], int(block[0, -1]) + self.max_distance, "right"
            )
            lower_bounds = np.abs(
                block[:, :, None] - distances[:_BLOCK_PIVOTS, None, start:end]
            ).max(axis=0)
            pairs = start + np.array(np.nonzero(lower_bounds <= self.max_distance))
            pairs = pairs[:, pairs[0] < pairs[1]]
            lower_bounds = np.abs(distances[:, pairs[0]] - distances[:, pairs[1]]).max(
                axis=0
            )
            yield order[pairs[:, lower_bounds <= self.max_distance]]

    def _shingles_by_passage(self, text: bytes) -> Iterator[Iterable[Sequence[bytes]]]:
        words, n_words = [], 0
        for passage in split_passages(text):
            passage_words = passage.lower().split()
            words = words[max(0, len(words) - self.shingle_words + 1) :] + passage_words
            n_words += len(passage_words)
            yield zip(*(islice(words, i, None) for i in range(self.shingle_words)))
        if 0 < n_words < self.shingle_words:
            yield [words]

    def _grouped(self, docs: DataFrame, key_cols: Sequence[str | Column]) -> DataFrame:
        """Return each row's fingerprint, its ``group_size`` and its component's ``winner``."""

        def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
            return [
                [self.fingerprint(text) for text in texts.cast("binary").to_pylist()]
            ]

        rows = checkpoint(
            map_texts(
                docs, lambda: compute_fingerprints, "fingerprint bigint", key_cols
            )
        )
        min_key = F.min(struct(isnull("doc_id").alias("lacks_id"), *rows.columns[:-1]))
        groups = checkpoint(
            rows.groupBy("fingerprint").agg(
                min_key.alias("own"), count("*").alias("group_size")
            )
        )
        n_groups, n_rows = groups.selectExpr(
            "count(*)", "coalesce(sum(group_size), 0)"
        ).first()
        components = connected_components(self.links(groups, n_groups))
        members = checkpoint(
            groups.join(
                components.toDF("fingerprint", "component"), "fingerprint", "left"
            )
        )
        matched = members.where("component IS NOT NULL")
        singletons = members.where("component IS NULL")
        representatives = checkpoint(
            matched.groupBy("component").agg(
                F.min("own").alias("winner"), count("*").alias("n")
            )
        )
        matched = salted_join(
            matched, representatives, "component", n_groups, "n", "fingerprint"
        )
        assignments = union_all(
            [matched, singletons.withColumnRenamed("own", "winner")]
        )
        assignments = checkpoint(
            assignments.select("fingerprint", "group_size", "winner")
        )
        return salted_join(rows, assignments, "fingerprint", n_rows)

    def _deal(self, fingerprints: DataFrame, n_rows: int) -> Iterator[DataFrame]:
        """Yield ``cell``, ``fingerprint`` DataFrames so that each matching pair shares a bucket."""
        n_bands = self.max_distance + 1
        rows, masks = fingerprints.selectExpr("fingerprint", "0 AS way"), [0]
        while True:
            masks = [
                refined_mask
                for mask in masks
                for refined_mask in _refine_mask(mask, n_bands)
            ]
            bands_sql = (
                f"explode(sequence(way * {n_bands}, (way + 1) * {n_bands} - 1)) AS way"
            )
            masked_bits_sql = (
                f"fingerprint & array({', '.join(f'{mask}L' for mask in masks)})[way]"
            )
            n_buckets = max(1, math.ceil(n_rows * n_bands / self.cell_rows))
            rows = rows.selectExpr("fingerprint", bands_sql).selectExpr(
                f"pmod(xxhash64(way, {masked_bits_sql}), {n_buckets}) AS cell",
                "fingerprint",
                "way",
            )
            bucket_sizes = rows.groupBy("cell").count()
            oversized = checkpoint(
                bucket_sizes.where(col("count") > self.max_cell_rows)
            )
            n_oversized, n_rows = oversized.selectExpr("count(*)", "sum(count)").first()
            # With k unmasked bits, at most 2**k distinct fingerprints can share a masked value.
            max_collisions = 2 ** max(len(_unmasked_bits(mask)) for mask in masks)
            if not n_oversized or max_collisions <= max(self.max_cell_rows, 2**n_bands):
                yield rows.drop("way")
                return
            oversized = broadcast_if_small(oversized, n_oversized)
            yield rows.join(oversized, "cell", "left_anti").drop("way")
            rows = checkpoint(
                rows.join(oversized, "cell", "left_semi").drop("cell").distinct()
            )


def _unmasked_bits(mask: int) -> np.ndarray:
    bits = 1 << np.arange(64, dtype=np.int64)
    return bits[bits & mask == 0]


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unmasked bits into ``n_bands`` disjoint bands and extend ``mask`` with each."""
    return [
        mask | int(_unmasked_bits(mask)[band::n_bands].sum()) for band in range(n_bands)
    ]
