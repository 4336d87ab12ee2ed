"""A toxicity classifier that applies a linear softmax to mean-pooled subword embeddings.

Each word is a bag of character 3- to 6-grams hashed into a fixed-size table, so an unseen
misspelling still shares most of its vectors with the original word. The embeddings and the softmax
layer are trained jointly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, log, sqrt

from tiltwise.llm.corpus import map_texts, split_batches, text_or_empty
from tiltwise.llm.sampling import draw_sample
from tiltwise.llm.text import (
    Words,
    iter_character_blocks,
    iter_passage_batches,
    ngram_hashes,
    lookup_indices,
    segment_offsets,
    segment_indices,
    segment_sums,
)
from tiltwise.session import checkpoint

TOXICITY_THRESHOLD = 0.7

_SHORTEST, _LONGEST = 3, 6
_TABLE_BITS = 21
_MIN_EVIDENCE = 0.5
_CHUNK_WORDS = 2048
_RATE, _DECAY = 1.0, 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model with ``embeddings`` for the hash buckets in ``subwords``; others are zero."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        max_bytes: int = 16 << 20,
        n_dimensions: int = 16,
        n_steps: int = 300,
    ) -> "ToxicityModel":
        """Train on ``labels`` (``doc_id``, ``toxic`` 0 or 1; other values are skipped).

        Uses a class-balanced sample of at most ``max_rows`` texts and ``max_bytes``. Long texts are
        not truncated, and a class is learned even if each of its texts exceeds the byte limit.
        A few words can determine whether a long text is toxic, so feature selection keeps noise out
        of the mean: a bucket stays zero unless there is evidence that it is associated with a
        class. If a class has no examples, no buckets are selected and no text is classed as toxic.
        """
        labels = labels.selectExpr("doc_id", "int(toxic) AS label").where(
            "label IN (0, 1)"
        )
        sample = draw_sample(docs, labels, max_rows, max_bytes, r"text RLIKE r'\S'")
        selected_features = _subword_evidence(sample).toArrow().sort_by("subword")
        subwords, evidence = (column.to_numpy() for column in selected_features.columns)
        if not len(subwords):
            zero_weights = np.zeros((n_dimensions, 2))
            return cls(subwords, np.zeros((0, n_dimensions)), zero_weights, np.zeros(2))
        bags = map_texts(
            sample,
            lambda: lambda texts: _build_subword_bags(texts, subwords),
            "subword array<int>, share array<float>",
            carry=["lot", "label"],
        )
        examples = bags.toArrow().sort_by(
            [("lot", "ascending"), ("label", "ascending")]
        )
        return cls(subwords, *_train(examples, evidence, n_dimensions, n_steps))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic.

        The model is linear, so embeddings are projected to logits before they are averaged.
        """
        logits, (logit_sums, n_subwords) = np.zeros(
            1 << _TABLE_BITS, np.float32
        ), np.zeros((2, len(texts)))
        logits[self.subwords] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        for rows, passages, _ in iter_passage_batches(texts):
            words = Words.of(passages)
            n_words = len(words.distinct)
            word_logit_sums, subwords_per_word = np.zeros((2, n_words))
            for word_indices, buckets in _iter_subword_blocks(words.distinct):
                word_logit_sums += np.bincount(
                    word_indices, logits.take(buckets), n_words
                )
                subwords_per_word += np.bincount(word_indices, minlength=n_words)
            logit_sums[rows] += words.sums(word_logit_sums)
            n_subwords[rows] += words.sums(subwords_per_word)
        margins = logit_sums / np.maximum(n_subwords, 1) + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -margins)) * (n_subwords > 0)

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``) per row.

        Null, empty and wordless texts score 0, and long texts are not truncated. Rows with null or
        duplicate ids are scored normally. Other columns are ignored, and empty input gives empty
        output.
        """
        predicted = (col("score") >= threshold).cast("int")
        scores = docs.select(
            "doc_id", self._text_score(docs.sparkSession).alias("score")
        )
        return scores.withColumn("predicted", predicted)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Keep rows that score below ``threshold``, with all their columns. Does not shuffle."""
        return docs.where(self._text_score(docs.sparkSession) < threshold)

    def _text_score(self, spark: SparkSession) -> Column:
        broadcast_params = spark.sparkContext.broadcast(vars(self))

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            model = ToxicityModel(**broadcast_params.value)
            batch = pa.record_batch({"text": texts})
            scores = (
                model.probabilities(chunk["text"]) for chunk in split_batches([batch])
            )
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return toxicity(text_or_empty())


def _iter_subword_blocks(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash bucket of each character n-gram, in blocks.

    Words are trimmed of punctuation, lowercased and wrapped in boundary markers. Block size stays
    bounded even within a single very long word, such as an embedded file.
    """
    padded_words = pc.binary_join_element_wise(
        "<", pc.utf8_lower(pc.ascii_trim(words, punctuation)), ">", ""
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(padded_words)], padded_words), ""
    )
    offsets = segment_offsets(pc.utf8_length(padded_words).to_numpy())
    for block, codes in iter_character_blocks(joined[0].as_py(), overlap=_LONGEST - 1):
        lengths = np.diff(offsets.clip(block.start, block.start + len(codes)))
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        for n, ngrams in enumerate(ngram_hashes(codes, _LONGEST), 1):
            if n >= _SHORTEST:
                is_within_word = word_indices[: len(ngrams)] == word_indices[n - 1 :]
                is_within_word[len(block) :] = False
                buckets = ngrams[is_within_word] >> (32 - _TABLE_BITS)
                yield word_indices[n - 1 :][is_within_word], buckets.view(np.int32)


def _extract_subwords(words: pa.Array) -> list[np.ndarray]:
    return [np.concatenate(blocks) for blocks in zip(*_iter_subword_blocks(words))]


def _subword_evidence(sample: DataFrame) -> DataFrame:
    """Select subwords by evidence: the absolute class log rate ratio minus two standard errors.

    A word counts once in a short text. In a long text its weight is the square root of the number
    of chunks containing it, which limits the influence of a single repetitive text. If the sample
    is too small for any subword to pass the threshold, fall back to the highest-scoring subwords.
    """

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            text_indices = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
            is_chunk_start = (
                segment_indices(0, np.diff(words.offsets)) % _CHUNK_WORDS == 0
            )
            pairs = pc.unique(
                is_chunk_start.cumsum() - 1 << 32 | words.index
            ).to_numpy()
            pairs = pc.value_counts(
                text_indices[is_chunk_start][pairs >> 32] << 32 | pairs & 0xFFFFFFFF
            ).flatten()
            pairs, weights = pairs[0].to_numpy(), np.sqrt(pairs[1].to_numpy())
            labels = batch["label"].to_numpy()[pairs >> 32]
            word_indices, buckets = _extract_subwords(words.distinct)
            encoded = pa.array(buckets).dictionary_encode()
            counts = []
            for label in (0, 1):
                masked_weights = weights * (labels == label)
                word_counts = np.bincount(
                    pairs & 0xFFFFFFFF, masked_weights, len(words.distinct)
                )
                counts.append(
                    np.bincount(encoded.indices, word_counts[word_indices]).astype(
                        float
                    )
                )
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["subword", "clean", "toxic"]
            )

    counts = checkpoint(
        sample.mapInArrow(count_subwords, "subword int, clean double, toxic double")
        .groupBy("subword")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    n_clean, n_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    toxic = col("toxic") + 0.5
    clean = col("clean") + 0.5
    log_ratio = log(
        toxic / clean * lit(n_clean / n_toxic if n_clean and n_toxic else None)
    )
    evidence = (F.abs(log_ratio) - 2 * sqrt(1 / toxic + 1 / clean)).alias("evidence")
    scored = counts.select("subword", evidence)
    if (
        max_evidence := scored.agg(F.max("evidence")).first()[0]
    ) is not None and max_evidence <= _MIN_EVIDENCE:
        scored = scored.withColumn(
            "evidence", col("evidence") - max_evidence + 2 * _MIN_EVIDENCE
        )
    return scored.where(col("evidence") > _MIN_EVIDENCE)


def _build_subword_bags(texts: pa.Array, subwords: np.ndarray) -> list[pa.ListArray]:
    """Return each text's indices into ``subwords`` and their frequencies among all its subwords."""
    words = Words.of(texts)
    word_indices, buckets = _extract_subwords(words.distinct)
    n_subwords = words.sums(np.bincount(word_indices, minlength=len(words.distinct)))
    feature_ids = lookup_indices(buckets, pa.array(subwords))
    word_indices = word_indices[feature_ids >= 0]
    feature_ids = feature_ids[feature_ids >= 0]
    feature_ids = feature_ids[np.argsort(word_indices, kind="stable")]
    n_features = np.bincount(word_indices, minlength=len(words.distinct))
    occurrences = feature_ids[
        segment_indices(
            segment_offsets(n_features)[words.index], n_features[words.index]
        )
    ]
    text_indices = np.repeat(np.arange(len(texts)), words.sums(n_features))
    pairs, counts = np.unique(text_indices << 32 | occurrences, return_counts=True)
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(np.int32)
    columns = (
        pairs.astype(np.int32),
        (counts / n_subwords[pairs >> 32]).astype(np.float32),
    )
    return [pa.ListArray.from_arrays(offsets, column) for column in columns]


def _train(
    examples: pa.Table, evidence: np.ndarray, n_dimensions: int, n_steps: int
) -> list[np.ndarray]:
    """Fit the embeddings, softmax weights and bias by minimising full-batch cross-entropy.

    Uses Adam with one second-moment estimate per array rather than per element, so rare subwords
    get smaller updates than common ones. Each embedding is also scaled by its squared evidence.
    """
    feature_ids, frequencies = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("subword", "share")
    )
    lengths = pc.list_value_length(examples["subword"]).to_numpy()
    offsets = segment_offsets(lengths)
    labels = examples["label"].to_numpy()
    scale = evidence**2 / np.mean(
        segment_sums(frequencies * evidence[feature_ids] ** 2, offsets)
    )
    inputs = frequencies * scale[feature_ids]
    embeddings = np.zeros((len(evidence), n_dimensions))
    bias = np.zeros(2)
    weights = np.random.default_rng(0).normal(0, n_dimensions**-0.5, (n_dimensions, 2))
    parameters = [embeddings, weights, bias]
    first_moments = [np.zeros_like(array) for array in parameters]
    second_moments = np.zeros(len(parameters))
    # With two classes, the softmax depends only on the difference between the logits.
    contrast = np.array([-1.0, 1.0])
    for step in range(1, n_steps + 1):
        direction = weights @ contrast
        margins = (
            segment_sums(inputs * (embeddings @ direction)[feature_ids], offsets)
            + bias @ contrast
        )
        errors = (np.exp(-np.logaddexp(0, -margins)) - labels) / len(labels)
        feature_gradients = np.bincount(
            feature_ids, inputs * np.repeat(errors, lengths), len(evidence)
        )
        gradients = (
            np.outer(feature_gradients, direction) + _DECAY * embeddings,
            np.outer(feature_gradients @ embeddings, contrast) + _DECAY * weights,
            errors.sum() * contrast,
        )
        learning_rate = _RATE * (1 - step / (n_steps + 1))
        for i, gradient in enumerate(gradients):
            first_moments[i] += 0.1 * (gradient - first_moments[i])
            second_moments[i] += max(0.05, 1 / step) * (
                np.vdot(gradient, gradient) - second_moments[i]
            )
            parameters[i] -= (
                learning_rate / (second_moments[i] ** 0.5 + 1e-12) * first_moments[i]
            )
    return [embeddings * scale[:, None], weights, bias]
