"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is represented as a unit vector of hashed character 1- to 3-grams. Document frequencies
and rejection thresholds use all labelled documents; only the clustering uses a bounded sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tiltwise.llm.corpus import TextMapper, map_texts, split_batches, text_or_empty
from tiltwise.llm.sampling import draw_sample
from tiltwise.llm.text import (
    iter_character_blocks,
    case_folding_table,
    ngram_hashes,
    segment_offsets,
    segment_sums,
)

UNDETERMINED = "und"

_BUCKET_BITS, _LONGEST = 16, 3
_N_BUCKETS = 1 << _BUCKET_BITS
# Short texts are further from every centroid, so thresholds are set per length band.
# Band b starts at 4**b letters.
_N_BANDS, _MIN_BAND_TEXTS = 16, 20
_DISTANCE_STEPS = 1000
_MIN_CLUSTER_SHARE, _CLUSTERING_STEPS = 0.05, 8

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Nearest-centroid language classifier.

    ``centroids`` has one unit vector per column, and ``owners`` maps each to its language index.
    ``max_distances`` holds the cosine distance threshold for each language and length band.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    max_distances: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_centroids: int = 4,
        rejection_rate: float = 0.01,
        max_rows: int = 4_000,
        max_bytes: int = 12 << 20,
        max_languages: int = 256,
    ) -> "LanguageIdentifier":
        """Fit the model on the rows with a non-null ``lang``.

        Spherical k-means finds up to ``n_centroids`` per language on a language-balanced sample of
        at most ``max_rows`` texts and ``max_bytes``. Long texts are not truncated, and a language
        is learned even if all its texts exceed the byte limit. Thresholds are calibrated to reject
        about ``rejection_rate`` of the labelled texts. Raises ``ValueError`` if there are more than
        ``max_languages`` labels.
        """
        labelled = docs.where(col("lang").isNotNull()).select(
            "doc_id", "lang", text_or_empty()
        )
        idf = _inverse_document_frequencies(labelled)
        labels = labelled.selectExpr("doc_id", "string(lang) AS label")
        sample = draw_sample(
            labelled, labels, max_rows, max_bytes, r"text RLIKE r'\p{L}'"
        )
        vectors = _vectors_by_label(sample, idf)
        if len(vectors) > max_languages:
            raise ValueError(
                f"The labels name {len(vectors)} languages, over {max_languages}."
            )
        clusters = [
            _spherical_kmeans(lang_vectors, n_centroids)
            for lang_vectors in vectors.values()
        ]
        model = cls(
            languages=list(vectors),
            idf=idf,
            centroids=np.vstack(
                [np.zeros((0, _N_BUCKETS), np.float32), *clusters]
            ).T.copy(),
            owners=np.repeat(
                np.arange(len(clusters)), [len(centroids) for centroids in clusters]
            ),
            max_distances=np.ones((len(clusters), _N_BANDS)),
        )
        return replace(
            model, max_distances=model._usual_distances(labelled, rejection_rate)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``nearest_lang``, cosine ``score`` and ``rejected`` for every row.

        A text is rejected if it is further from its nearest language than training texts of similar
        length, as expected for an unknown language. Null texts and texts without letters are
        rejected as ``und`` with score 0, as is every text if the model has no languages. Long texts
        are not truncated, and ties are broken by language name. Rows with null or duplicate ids are
        classified normally. Other columns are ignored, and empty input produces an empty result.
        """
        return self._nearest(docs, "doc_id").drop("band")

    def _nearest(self, docs: DataFrame, passthrough_col: str) -> DataFrame:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def make_mapper() -> TextMapper:
            model = LanguageIdentifier(**broadcast_model.value)
            letters = case_folding_table(keep_digits=False)
            classify = partial(model._classify, letters=letters)
            return lambda texts: list(zip(*map(classify, texts.to_pylist())))

        output_ddl = "nearest_lang string, score double, rejected boolean, band int"
        return map_texts(docs, make_mapper, output_ddl, [passthrough_col])

    def _classify(self, text: str, letters: np.ndarray) -> tuple[str, float, bool, int]:
        buckets, counts, n_letters = _ngram_counts(text, letters)
        if not (n_letters and self.languages):
            return UNDETERMINED, 0.0, True, 0
        similarities = _normalized_tfidf(buckets, counts, self.idf)[
            1
        ] @ self.centroids.take(buckets, axis=0)
        lang_idx = self.owners[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        band = min((n_letters.bit_length() - 1) // 2, _N_BANDS - 1)
        is_rejected = 1 - score >= self.max_distances[lang_idx, band]
        return self.languages[lang_idx], score, bool(is_rejected), band

    def _usual_distances(
        self, labelled: DataFrame, rejection_rate: float
    ) -> np.ndarray:
        """Compute thresholds as upper distance quantiles of the correctly classified texts.

        Quantiles are estimated from a histogram. A band with too few texts inherits the threshold
        of the next shorter band, if there is one.
        """
        band_window = Window.partitionBy("nearest_lang", "band")
        thresholds = (
            self._nearest(labelled, "lang")
            .where("nearest_lang = string(lang) AND score > 0")
            .groupBy(
                "nearest_lang",
                "band",
                expr(f"int((1 - score) * {_DISTANCE_STEPS}) step"),
            )
            .count()
            .withColumn(
                "further", F.sum("count").over(band_window.orderBy(desc("step")))
            )
            .withColumn("n", F.sum("count").over(band_window))
            .where(f"n >= {_MIN_BAND_TEXTS} AND further > {rejection_rate} * n")
            .groupBy("nearest_lang", "band")
            .agg(F.max("step"))
        )
        distances = self.max_distances.copy()
        for language, band, step in sorted(thresholds.collect()):
            distances[self.languages.index(language), band:] = (
                step + 1
            ) / _DISTANCE_STEPS
        return distances


def _ngram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return n-gram buckets, their counts and the letter count. Non-letter runs are collapsed."""
    blocks = _iter_bucket_blocks(text, letters)
    block_buckets, n_letters = next(blocks)
    buckets, counts = np.unique(block_buckets, return_counts=True)
    for block_buckets, n_block_letters in blocks:
        totals = np.bincount(block_buckets, minlength=_N_BUCKETS)
        totals[buckets] += counts
        buckets = np.flatnonzero(totals)
        counts = totals[totals > 0]
        n_letters = n_letters + n_block_letters
    return buckets, counts, n_letters


def _iter_bucket_blocks(
    text: str, letters: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """For each text block, yield the buckets of the n-grams ending in it and its letter count."""
    overlap = letters[:0]
    for _, block in iter_character_blocks(f" {text} "):
        codes = np.concatenate([overlap, letters.take(block)])
        is_letter = codes != 0
        codes = codes[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
        by_length = enumerate(ngram_hashes(codes + 1, _LONGEST))
        hashes = np.concatenate(
            [ngrams[max(0, len(overlap) - n) :] for n, ngrams in by_length]
        )
        yield hashes >> (32 - _BUCKET_BITS), int(
            np.count_nonzero(is_letter[len(overlap) :])
        )
        overlap = codes[1 - _LONGEST :]


def _normalized_tfidf(
    buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> SparseVector:
    """Return a unit TF-IDF vector. Square-root TF keeps its direction independent of length."""
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(buckets)
    return buckets, weights / np.sqrt(weights @ weights)


def _vectors_by_label(
    sample: DataFrame, idf: np.ndarray
) -> dict[str, list[SparseVector]]:
    """Collect TF-IDF vectors by label. Only the vectors, of bounded size, reach the driver."""

    def make_mapper() -> TextMapper:
        letters = case_folding_table(keep_digits=False)

        def vectorize(text: str) -> SparseVector:
            buckets, counts, _ = _ngram_counts(text, letters)
            return _normalized_tfidf(buckets.astype(np.int32), counts, idf)

        return lambda texts: list(zip(*map(vectorize, texts.to_pylist())))

    output_ddl = "buckets array<int>, weights array<float>"
    table = map_texts(sample, make_mapper, output_ddl, ["label", "lot"]).toArrow()
    vectors = {}
    table = table.sort_by([("label", "ascending"), ("lot", "ascending")]).drop_columns(
        "lot"
    )
    for label, *parts in zip(*table.columns):
        vectors.setdefault(label.as_py(), []).append(
            [part.values.to_numpy() for part in parts]
        )
    return vectors


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every bucket. An extra bucket holds the total document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = case_folding_table(keep_digits=False)
        doc_freqs = np.zeros(_N_BUCKETS + 1, np.int64)
        for batch in split_batches(batches):
            doc_freqs[-1] += len(batch)
            for text in batch["text"].to_pylist():
                doc_freqs[_ngram_counts(text, letters)[0]] += 1
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["bucket", "n"]
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "bucket bigint, n bigint"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    doc_freqs = np.bincount(buckets.to_numpy(), totals.to_numpy(), _N_BUCKETS + 1)
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _spherical_kmeans(vectors: list[SparseVector], n_clusters: int) -> np.ndarray:
    """Run spherical k-means, dropping undersized clusters such as those of mislabelled texts."""
    buckets, weights = (np.concatenate(part) for part in zip(*vectors))
    lengths = [len(indices) for indices, _ in vectors]
    offsets = segment_offsets(lengths)
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_CLUSTERING_STEPS):
        sizes = np.bincount(assignments)
        flat_idx = np.repeat(assignments * _N_BUCKETS, lengths) + buckets
        sums = np.bincount(flat_idx, weights, len(sizes) * _N_BUCKETS).reshape(
            -1, _N_BUCKETS
        )
        sums = sums[sizes >= min(_MIN_CLUSTER_SHARE * len(vectors), sizes.max())]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        similarities = [
            segment_sums(centroid.take(buckets) * weights, offsets)
            for centroid in centroids
        ]
        assignments = np.argmax(similarities, axis=0)
    return centroids
