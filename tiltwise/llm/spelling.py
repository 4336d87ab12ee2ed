"""Map rare spelling variants of a word to its most frequent spelling.

Neighbours are found with a trie of letter counts (see ``frequency_trie``). The trie is split into
task-sized partitions (branches), so even a skewed leaf holding a third of all words is spread out.
Each word is routed to the partitions that index it and to those its search probes. Neighbour pairs
are never shuffled: each task returns only a neighbour count and the most frequent one per word.
"""

import math
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from tiltwise.llm.corpus import ddl_to_arrow_schema, coalesce_batches, text_or_empty
from tiltwise.llm.frequency_trie import TriePartitioner, FrequencyTrie, Spellings
from tiltwise.operators.ordering import with_global_index
from tiltwise.session import broadcast_if_small, checkpoint

# Word characters: A-Z, a-z and the upper quarter of Latin-1, which holds its letters.
LETTERS = r"A-Za-zÀ-ÿ"

_SAMPLES_PER_PARTITION = 256
_ROUTING_BATCH_SIZE = 1 << 15
# ``filed`` is a bitmask of which of the word's four halves are indexed in the partition.
_VISITS = "branch int, word string, n bigint, filed int"
_HALF_BITS = (1, 2, 4, 8)
_NEIGHBOURS_SCHEMA = (
    "word string, n bigint, n_near bigint, near_word string, near_n bigint"
)


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by ``min_length`` and ``min_count``.

    Words are maximal runs of ``LETTERS`` with A-Z lowercased; length is measured in code points.
    Null and empty texts have no words, long texts are not truncated, and duplicate rows are counted
    each time. Only the ``text`` column is read.
    """
    matches = regexp_extract_all(
        text_or_empty(), lit(f"[{LETTERS}]{{{min_length},}}+"), 0
    )
    words = docs.select(explode(matches).alias("run"))
    counts = words.groupBy(translate("run", ascii_uppercase, ascii_lowercase)).count()
    return counts.toDF("word", "n").where(col("n") >= min_count)


def group_spellings(
    words: DataFrame, min_ratio: float = 10, words_per_partition: int = 50_000
) -> DataFrame:
    """Add ``n_near``, ``form``, ``form_n`` and ``root`` to each distinct ``word`` and count ``n``.

    Two words are neighbours if their Levenshtein distance in code points is 1. ``form`` is a word's
    most frequent neighbour (ties broken by code-point order) if that is at least ``min_ratio``
    times as frequent, otherwise null. ``root`` is the end of the chain of forms, or the word itself
    if it has no form.

    Rows without a word or a positive count are skipped. Other columns are ignored, and empty input
    gives empty output. ``words_per_partition`` controls task size and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variants, or forms may run in circles."
        )
    valid_words = words.selectExpr("word", "bigint(n) AS n").where(
        "word IS NOT NULL AND n > 0"
    )
    valid_words = checkpoint(valid_words)
    n_words, max_ratio = valid_words.agg(count("*"), F.max("n") / F.min("n")).first()
    top_neighbour = min_by("near_word", struct(-col("near_n"), "near_word"))
    has_form = F.max("near_n") >= min_ratio * col("n")
    word_forms = checkpoint(
        _find_neighbours(valid_words, n_words, words_per_partition)
        .groupBy("word", "n")
        .agg(
            F.sum("n_near").alias("n_near"),
            when(has_form, top_neighbour).alias("form"),
            when(has_form, F.max("near_n")).alias("form_n"),
        )
    )
    roots = _resolve_roots(
        word_forms.where("form IS NOT NULL"), math.log(max_ratio or 1, min_ratio)
    )
    return word_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _find_neighbours(
    words: DataFrame, n_words: int, words_per_partition: int
) -> DataFrame:
    """Return a ``_NEIGHBOURS_SCHEMA`` row per word and partition that indexes or matches it."""
    n_cores = words.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(n_cores, n_words // _SAMPLES_PER_PARTITION)
    n_partitions = max(math.ceil(n_words / words_per_partition), min_partitions, 1)
    schema = ddl_to_arrow_schema(_NEIGHBOURS_SCHEMA)
    return (
        words.mapInArrow(
            partial(
                _route_words, branches=_build_partitioner(words, n_words, n_partitions)
            ),
            _VISITS,
        )
        .repartitionById(n_partitions, "branch")
        .groupBy("branch")
        .applyInArrow(
            lambda partition: _search_partition(partition, schema), _NEIGHBOURS_SCHEMA
        )
    )


def _build_partitioner(
    words: DataFrame, n_words: int, n_partitions: int
) -> TriePartitioner:
    """Build a balanced range partitioner from a sample sorted in trie order.

    Only the partition boundaries are collected to the driver.
    """

    def compute_trie_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            spellings = Spellings.of(batch["word"])
            for half in spellings.halves():
                yield pa.record_batch({"vector": spellings.vectors(), "half": half})

    sample_fraction = _SAMPLES_PER_PARTITION * n_partitions / max(n_words, 1)
    sampled_words = words.where(xxhash64("word") / 2.0**64 + 0.5 < sample_fraction)
    trie_keys = checkpoint(
        sampled_words.mapInArrow(compute_trie_keys, "vector bigint, half bigint")
    )
    indexed_keys = with_global_index(trie_keys, ["vector", "half"])
    step = math.ceil(trie_keys.count() / n_partitions) or 1
    bounds = (
        indexed_keys.where(f"position > 0 AND position % {step} = 0")
        .toArrow()
        .sort_by("position")
    )
    return TriePartitioner(bounds["vector"].to_numpy(), bounds["half"].to_numpy())


def _route_words(
    batches: Iterator[pa.RecordBatch], branches: TriePartitioner
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _ROUTING_BATCH_SIZE):
        words = Spellings.of(batch["word"])
        vectors, halves = words.vectors(), words.halves()
        owner_ids = np.array([branches.holding(vectors, half) for half in halves])
        routes = [
            *branches.entered(vectors, halves),
            *((np.arange(len(batch)), ids) for ids in owner_ids),
        ]
        pairs = pc.unique(
            np.concatenate([rows << 32 | ids for rows, ids in routes])
        ).to_numpy()
        rows, partition_ids = pairs >> 32, pairs.astype(np.int32)
        indexed_mask = (_HALF_BITS @ (owner_ids[:, rows] == partition_ids)).astype(
            np.int32
        )
        columns = [
            partition_ids,
            batch["word"].take(rows),
            batch["n"].take(rows),
            indexed_mask,
        ]
        yield pa.record_batch(columns, ["branch", "word", "n", "filed"])


def _search_partition(partition: pa.Table, schema: pa.Schema) -> pa.Table:
    (partition,) = partition.sort_by("word").combine_chunks().to_batches()
    counts = partition["n"].to_numpy()
    is_indexed = np.bitwise_and.outer(_HALF_BITS, partition["filed"].to_numpy()) > 0
    frequency_order = np.argsort(-counts, kind="stable")
    ranks = np.argsort(frequency_order)
    n_near = np.zeros(len(partition), np.int64)
    best_rank = np.full(len(partition), len(partition) - 1)
    if is_indexed.any():
        for pair in FrequencyTrie(Spellings.of(partition["word"]), is_indexed).near():
            for left, right in (pair, pair[::-1]):
                np.add.at(n_near, left, 1)
                np.minimum.at(best_rank, left, ranks[right])
    neighbours = partition.take(pa.array(frequency_order[best_rank], mask=n_near == 0))
    columns = [
        partition["word"],
        counts,
        n_near,
        neighbours["word"],
        pc.fill_null(neighbours["n"], 0),
    ]
    return pa.table(columns, schema=schema).filter(
        is_indexed.any(axis=0) | (n_near > 0)
    )


def _resolve_roots(variants: DataFrame, max_chain_length: float) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a ``form`` by pointer jumping.

    Each self-join doubles the distance covered. A word has a bounded number of neighbours and
    counts grow geometrically along a chain, so the join key is not skewed.
    """
    roots = variants.selectExpr("word", "form AS root")
    n_variants = variants.count()
    for _ in range(math.ceil(math.log2(max(max_chain_length, 1)))):
        ancestors = broadcast_if_small(roots.toDF("root", "further"), n_variants)
        joined = roots.join(ancestors, "root", "left")
        roots = checkpoint(joined.selectExpr("word", "coalesce(further, root) AS root"))
    return broadcast_if_small(roots, n_variants)
