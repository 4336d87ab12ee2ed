"""Text scoring with an open-vocabulary log-bilinear language model.

Tokens are ASCII-lowercased words, plus an end token after each text. The neural model predicts
*symbols* (word classes): each frequent word has a dedicated symbol, and other words are bucketed by
suffix hash. Within a symbol, probability is split by exact corpus counts with add-0.5 smoothing;
each suffix bucket reserves another 0.5 for unseen words. Every word therefore has its own
probability, and the probabilities sum to one.

Counts stay in a DataFrame, which is joined with one row per (text, word). Only the most frequent
words in the training or scored texts are broadcast, which removes hot keys from that join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tiltwise.llm.corpus import (
    TextMapper,
    coalesce_batches,
    map_texts,
    split_batches,
    text_or_empty,
)
from tiltwise.llm.log_bilinear import LogBilinear, Predictor
from tiltwise.llm.salting import MAX_SPLIT_GROUPS
from tiltwise.llm.text import (
    Words,
    iter_passage_batches,
    lookup_indices,
    segment_offsets,
    segment_indices,
    segment_sums,
)
from tiltwise.session import checkpoint

# Words are never empty, so the end token cannot collide with one.
_END, _END_SYMBOL = "", 0
_SUFFIX_BYTES = 3
_PSEUDO_COUNT = 0.5
_COUNT_BATCH_SIZE = 800_000
# The mini-batch size grows as a task sees more tokens; larger batches are cheaper per token.
_FIRST_BATCH_TOKENS = 1024
_LAST_BATCH_TOKENS = 4096
# Hot key detection: sample 1 in N rows and require a minimum sample count to broadcast a word.
_DRAW_ONE_IN, _MIN_DRAWN = 64, 4


@dataclass(frozen=True)
class Lexicon:
    """The end token followed by the most frequent ``words``, with their ``counts``.

    The first ``n_own`` words have dedicated symbols, followed by ``n_endings`` suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_endings: int

    def look_up(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct token's lexicon position (-1 if absent) and its symbol."""
        indices = lookup_indices(self.words, tokens.distinct)
        positions = np.full(len(tokens.distinct), -1)
        positions[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        suffix_symbols = self.n_own + _hash_suffixes(tokens.distinct, self.n_endings)
        symbols = np.where(
            (positions >= 0) & (positions < self.n_own), positions, suffix_symbols
        )
        return positions, symbols.astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``vocabulary`` holds each training ``word`` and its count ``n``. ``masses`` holds the total
    smoothed count of each symbol.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    masses: np.ndarray
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        context_size: int = 2,
        n_dimensions: int = 16,
        n_word_symbols: int = 512,
        n_suffix_buckets: int = 512,
        n_rounds: int = 3,
        max_broadcast_words: int = 100_000,
    ) -> "LanguageModel":
        """Count every token in ``docs`` and train for one epoch, without sampling.

        The epoch is split into ``n_rounds`` rounds of doubling size. In each round, every task
        trains a replica of the network on its partition and the replicas are averaged. Task retries
        are deterministic, but repartitioning the corpus gives a slightly different network.
        """
        texts = docs.select("doc_id", text_or_empty())
        vocabulary = checkpoint(_count_words(texts, n_suffix_buckets))
        bucket_stats = (
            vocabulary.groupBy("ending").agg(F.sum("n"), count("*")).toArrow()
        )
        buckets, n_tokens, n_distinct = (
            column.to_numpy() for column in bucket_stats.columns
        )
        words, counts = _collect_frequent_words(vocabulary, max_broadcast_words)
        lexicon = Lexicon(
            words, counts, min(n_word_symbols, len(words)), n_suffix_buckets
        )

        top_counts = counts[: lexicon.n_own]
        bucket_masses = np.bincount(
            buckets, n_tokens + _PSEUDO_COUNT * n_distinct, n_suffix_buckets
        )
        top_buckets = _hash_suffixes(words[: lexicon.n_own], n_suffix_buckets)
        bucket_masses = bucket_masses - np.bincount(
            top_buckets, top_counts + _PSEUDO_COUNT * (top_counts > 0), n_suffix_buckets
        )
        masses = np.concatenate([top_counts, bucket_masses]) + _PSEUDO_COUNT

        noise_probs = masses / masses.sum()
        network = LogBilinear.initial(noise_probs, context_size, n_dimensions)
        accumulators = network.with_values(np.ones_like(network.flat()))
        lexicon_bc = docs.sparkSession.sparkContext.broadcast(vars(lexicon))
        doc_round = floor(log2(pmod(xxhash64("doc_id"), lit(2**n_rounds - 1)) + 1.5))
        for round_id in range(n_rounds):
            round_texts = texts.where(doc_round == round_id).select("text")
            network, accumulators = _train(
                round_texts, lexicon_bc, noise_probs, network, accumulators, round_id
            )
        totals = int(n_tokens.sum()), int(n_distinct.sum())
        return cls(vocabulary.drop("ending"), *totals, lexicon, masses, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Scores are log10 probabilities of the whole text: ``base_score`` uses only the smoothed
        unigram counts, and ``score`` uses the full model. A null or empty text is scored as a single
        end token, and long texts are not truncated. Rows with null or duplicate ids are scored
        normally. Other columns are ignored; empty input gives empty output.
        """
        model_state = (vars(self.lexicon), vars(self.network), self.masses)
        model_bc = docs.sparkSession.sparkContext.broadcast(model_state)
        context_size = self.network.context

        def create_mapper() -> TextMapper:
            lexicon, network, masses = model_bc.value
            lexicon, predictor = Lexicon(**lexicon), Predictor(LogBilinear(**network))
            return lambda texts: _score_frequent_words(
                texts, lexicon, predictor, masses, context_size
            )

        schema = (
            "n_tokens bigint, n_known bigint, log_counts double, log_rates double, "
            "rare array<struct<word: string, times: bigint>>"
        )
        scored = map_texts(docs, create_mapper, schema)
        scored = checkpoint(scored.withColumn("row_id", monotonically_increasing_id()))
        log_count = log10(coalesce("n", lit(0)) + _PSEUDO_COUNT)
        rare_word_stats = (
            self.with_counts(scored.select("row_id", inline("rare")))
            .groupBy("row_id")
            .agg(
                expr("sum(if(n > 0, times, 0)) AS rare_known"),
                F.sum(col("times") * log_count).alias("rare_log_counts"),
            )
        )
        log_counts_sql = "log_counts + coalesce(rare_log_counts, 0)"
        log_total = math.log10(self.n_tokens + _PSEUDO_COUNT * (self.n_distinct + 1))
        return scored.join(rare_word_stats, "row_id", "left").select(
            "doc_id",
            "n_tokens",
            expr("n_known + coalesce(rare_known, 0) AS n_known"),
            (expr(log_counts_sql) - col("n_tokens") * log_total).alias("base_score"),
            expr(f"{log_counts_sql} + log_rates AS score"),
        )

    def with_counts(self, doc_words: DataFrame) -> DataFrame:
        """Left-join the training count ``n`` onto materialized (``row_id``, ``word``) rows.

        A hash-based sample detects hot words (fewer than ``MAX_SPLIT_GROUPS``). These use a
        broadcast join and all other rows use a sort-merge join, so sampling never affects results.
        """
        sample = doc_words.where(
            pmod(xxhash64("row_id", "word"), lit(_DRAW_ONE_IN)) == 0
        )
        sample_counts = checkpoint(
            sample.groupBy("word").count().where(col("count") >= _MIN_DRAWN)
        )
        n_sampled = sample_counts.selectExpr("coalesce(sum(count), 0)").first()[0]
        is_hot = col("count") * MAX_SPLIT_GROUPS > n_sampled
        hot_words = broadcast(sample_counts.where(is_hot).select("word"))
        hot_counts = broadcast(self.vocabulary.join(hot_words, "word", "left_semi"))
        hot_rows = doc_words.join(hot_words, "word", "left_semi").join(
            hot_counts, "word", "left"
        )
        cold_rows = doc_words.join(hot_words, "word", "left_anti")
        return hot_rows.unionByName(
            cold_rows.join(self.vocabulary.hint("merge"), "word", "left")
        )


class _ExampleBatch(NamedTuple):
    """A batch of tokens from the texts in ``rows``, with their target and context symbols.

    ``positions`` holds the lexicon position of each distinct token.
    """

    rows: slice
    tokens: Words
    positions: np.ndarray
    contexts: np.ndarray
    targets: np.ndarray


def _iter_token_batches(texts: pa.Array) -> Iterator[tuple[slice, Words]]:
    """Tokenize texts in batches. Long texts are chunked; only the last chunk gets the end token."""
    for rows, passages, is_complete in iter_passage_batches(texts):
        tokens = Words.of(pc.ascii_lower(passages))
        if is_complete:
            tokens = Words(
                pa.concat_arrays(
                    [tokens.distinct, pa.array([_END], tokens.distinct.type)]
                ),
                np.insert(tokens.index, tokens.offsets[1:], len(tokens.distinct)),
                tokens.offsets + np.arange(len(tokens.offsets)),
            )
        if len(tokens.index):
            yield rows, tokens


def _hash_suffixes(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Bucket words by a hash of their last bytes, a good signal of language and part of speech."""
    suffixes = pc.binary_slice(words.cast(pa.binary()), -_SUFFIX_BYTES)
    offsets = segment_offsets(pc.binary_length(suffixes).to_numpy())
    suffix_bytes = np.frombuffer(suffixes.buffers()[2], np.uint8)[: offsets[-1]].astype(
        np.int64
    )
    packed = segment_sums(
        suffix_bytes << 8 * segment_indices(0, np.diff(offsets)), offsets
    )
    return (packed * 0x9E3779B1 & 0xFFFFFFFF) * n_buckets >> 32


def _examples(
    texts: pa.Array, lexicon: Lexicon, context_size: int
) -> Iterator[_ExampleBatch]:
    """Yield example batches. Texts are left-padded with end tokens; context spans their chunks."""
    stream = np.full(context_size, _END_SYMBOL, np.int32)
    for rows, tokens in _iter_token_batches(texts):
        positions, symbols = lexicon.look_up(tokens)
        stream = np.concatenate([stream[-context_size:], symbols[tokens.index]])
        lagged = [stream[context_size - 1 : -1]]
        for lag in range(2, context_size + 1):
            is_padding = lagged[-1] == _END_SYMBOL
            lagged.append(
                np.where(is_padding, _END_SYMBOL, stream[context_size - lag : -lag])
            )
        yield _ExampleBatch(
            rows, tokens, positions, np.column_stack(lagged), stream[context_size:]
        )


def _count_words(texts: DataFrame, n_suffix_buckets: int) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for _, tokens in _iter_token_batches(batch["text"]):
                yield pa.record_batch(
                    [tokens.distinct, np.bincount(tokens.index)], ["word", "n"]
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in coalesce_batches(count_batches(batches), _COUNT_BATCH_SIZE):
            words = counts["word"].dictionary_encode()
            totals = np.bincount(words.indices, counts["n"]).astype(np.int64)
            columns = [
                words.dictionary,
                _hash_suffixes(words.dictionary, n_suffix_buckets),
                totals,
            ]
            yield pa.record_batch(columns, ["word", "ending", "n"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, ending bigint, n bigint"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _collect_frequent_words(
    vocabulary: DataFrame, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect the end token and the top ``max_words`` words with their counts, most frequent first.

    A histogram of counts provides a frequency cutoff, which keeps the input to the top-k small.
    """
    count_bin = floor(8 * log2("n"))
    histogram = sorted(vocabulary.groupBy(count_bin).count().collect(), reverse=True)
    n_bins = 1 + np.searchsorted(
        np.cumsum([n_words for _, n_words in histogram]), max_words
    )
    min_bin = min((bin_id for bin_id, _ in histogram[:n_bins]), default=0)
    is_end = col("word") == _END
    candidates = vocabulary.where(is_end | (count_bin >= min_bin)).select("word", "n")
    top_words = (
        candidates.orderBy(is_end.desc(), desc("n"), "word")
        .limit(1 + max_words)
        .toArrow()
    )
    if not len(top_words):
        return pa.array([_END]), np.zeros(1, np.int64)
    return top_words["word"].combine_chunks(), top_words["n"].to_numpy()


def _train(
    texts: DataFrame,
    lexicon_bc: Broadcast,
    noise_probs: np.ndarray,
    network: LogBilinear,
    accumulators: LogBilinear,
    seed: int,
) -> tuple[LogBilinear, LogBilinear]:
    """Train one replica per task; return the token-weighted mean network and AdaGrad accumulators."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, local_accumulators = (
            params.with_values(params.flat()) for params in (network, accumulators)
        )
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        n_tokens = 0
        for batch in split_batches(batches):
            for examples in _examples(
                batch["text"], Lexicon(**lexicon_bc.value), replica.context
            ):
                batch_size = min(
                    _FIRST_BATCH_TOKENS + n_tokens // 128, _LAST_BATCH_TOKENS
                )
                replica.learn(
                    examples.contexts,
                    examples.targets,
                    noise_probs,
                    local_accumulators,
                    rng,
                    batch_size,
                )
                n_tokens += len(examples.targets)
        if n_tokens:
            values = replica.flat()
            columns = [
                np.arange(len(values)),
                values,
                local_accumulators.flat(),
                [n_tokens] * len(values),
            ]
            yield pa.record_batch(columns, ["place", "value", "square", "n"])

    replicas = texts.mapInArrow(
        train_partition, "place bigint, value float, square float, n bigint"
    )
    weighted_means = (
        expr(f"sum(double({name}) * n) / sum(n)") for name in ("value", "square")
    )
    averaged = replicas.groupBy("place").agg(*weighted_means).toArrow().sort_by("place")
    if not len(averaged):
        return network, accumulators
    return tuple(
        network.with_values(column.to_numpy()) for column in averaged.columns[1:]
    )


def _score_frequent_words(
    texts: pa.Array,
    lexicon: Lexicon,
    predictor: Predictor,
    masses: np.ndarray,
    context_size: int,
) -> list:
    """Return each text's partial scores from the lexicon, and the rare words still to be looked up.

    A token's probability is its smoothed count times its *rate*: the network's probability of its
    symbol, divided by the symbol's mass.
    """
    n_tokens, n_known, n_rare = np.zeros((3, len(texts)), np.int64)
    (log_counts, log_rates), rare_words = np.zeros((2, len(texts))), []
    for rows, tokens, positions, contexts, targets in _examples(
        texts, lexicon, context_size
    ):
        log_probs = predictor.log_probabilities(contexts, targets) / math.log(10)
        is_rare = positions < 0
        counts = np.where(is_rare, 0, lexicon.counts[positions])
        n_tokens[rows] += np.diff(tokens.offsets)
        n_known[rows] += tokens.sums((counts > 0).astype(np.int64))
        n_rare[rows] += tokens.sums(is_rare.astype(np.int32))
        log_counts[rows] += tokens.sums(
            np.where(is_rare, 0, np.log10(counts + _PSEUDO_COUNT))
        )
        log_rates[rows] += segment_sums(
            log_probs - np.log10(masses)[targets], tokens.offsets
        )
        rare_words.append(tokens.distinct.take(tokens.index[is_rare[tokens.index]]))
    rare_counts = _count_words_per_segment(pa.concat_arrays(rare_words), n_rare)
    return [n_tokens, n_known, log_counts, log_rates, rare_counts]


def _count_words_per_segment(words: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``words`` by ``lengths`` and return each segment's (``word``, ``times``) counts."""
    encoded = words.dictionary_encode()
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    keys, counts = np.unique(
        segment_ids << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    offsets = segment_offsets(np.bincount(keys >> 32, minlength=len(lengths))).astype(
        np.int32
    )
    fields = [encoded.dictionary.take(keys & 0xFFFFFFFF), pa.array(counts)]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["word", "times"])
    )
