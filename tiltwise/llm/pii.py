"""Detect and redact PII using candidate generators and boosted trees.

Well-formed values that pass validation are always reported. In addition, high-recall patterns
generate overlapping candidates, boosted trees score each on its format and context, and a per-kind
threshold on the calibrated probability selects the spans to add. Detection requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, struct, substring, when, xxhash64

from tiltwise.llm.boosting import BoostedTrees, fit_isotonic_curve
from tiltwise.llm.corpus import (
    ddl_to_arrow_schema,
    map_texts,
    split_batches,
    text_or_empty,
)
from tiltwise.llm.pii_candidates import PII_KINDS, find_validated_spans
from tiltwise.llm.pii_examples import make_example
from tiltwise.llm.pii_features import featurize_candidates
from tiltwise.llm.sampling import draw_sample
from tiltwise.operators.batches import to_vectors

_ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
_EXAMPLES_SCHEMA = (
    "lot bigint, kind bigint, start bigint, end bigint, label boolean, x array<float>"
)
_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, probability: double, "
    "certain: boolean>>"
)
_PASSAGE_LENGTH = 4096

Finding = tuple[str, int, int, float, bool]


def generate_synthetic_annotations(
    docs: DataFrame,
    n_examples: int = 6_000,
    max_rows: int = 500,
    max_bytes: int = 1 << 20,
) -> DataFrame:
    """Generate training texts with labeled ``spans`` by inserting synthetic values in corpus text.

    Passages are prefixes of texts from a sample capped at ``max_rows`` and ``max_bytes``. Words
    that could themselves be PII are removed first.
    """
    sample = draw_sample(
        docs, docs.selectExpr("doc_id", "0 AS label"), max_rows, max_bytes
    )
    prefix = substring("text", 1, _PASSAGE_LENGTH)
    sanitized = sample.select(regexp_replace(prefix, r"(?<!\S)\S*[\d@=:]\S*", ""))
    passages = sorted(row[0] for row in sanitized.collect()) or [""]
    schema = ddl_to_arrow_schema(_ANNOTATED_SCHEMA)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            examples = (
                make_example(seed, passages) for seed in batch["id"].to_pylist()
            )
            yield pa.record_batch(list(zip(*examples)), schema=schema)

    return docs.sparkSession.range(n_examples).mapInArrow(
        generate_batches, _ANNOTATED_SCHEMA
    )


@dataclass(frozen=True)
class PiiDetector:
    """PII span classifier. The calibration ``curve`` maps ``trees`` margins to probabilities."""

    trees: BoostedTrees
    curve: tuple[np.ndarray, np.ndarray]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        min_precision: float = 0.98,
        max_candidates: int = 40_000,
        n_trees: int = 50,
        depth: int = 5,
    ) -> "PiiDetector":
        """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

        Uses at most ``max_candidates`` candidates, sampled by text hash. Candidates from a quarter
        of the texts are held out to calibrate the probabilities and to select, for each kind, the
        lowest threshold of at least 0.5 that achieves ``min_precision``.
        """
        examples = _label_candidates(annotated).orderBy("lot", "kind", "start", "end")
        examples = examples.limit(max_candidates).toArrow()
        text_hashes, kinds, labels = (
            examples[name].to_numpy() for name in ("lot", "kind", "label")
        )
        is_held_out = text_hashes % 4 == 0
        if is_held_out.all() or not is_held_out.any():
            raise ValueError(
                "The annotated texts hold too few candidates to fit and calibrate."
            )
        features = (
            examples["x"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(text_hashes), -1)
        )
        trees = BoostedTrees.fit(
            features[~is_held_out], labels[~is_held_out], n_trees, depth
        )
        features, kinds, labels = (
            features[is_held_out],
            kinds[is_held_out],
            labels[is_held_out],
        )
        margins = trees.margins(features)
        curve = fit_isotonic_curve(margins, labels)
        probs = np.interp(margins, *curve)
        thresholds = {
            kind: _select_threshold(
                probs[kinds == i], labels[kinds == i], min_precision
            )
            for i, kind in enumerate(PII_KINDS)
        }
        return cls(trees, curve, thresholds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the detected ``spans`` for each row, sorted by kind and then start.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``
        and a ``certain`` flag for validated matches. Overlapping candidates are resolved by highest
        probability, then longest span. Null and empty texts have no spans, and long texts are not
        truncated. Null or duplicate document IDs are processed as is, and other columns are ignored.
        Empty input returns an empty DataFrame.
        """
        return map_texts(
            docs,
            lambda: lambda texts: [self.spans(texts.to_pylist())],
            _FINDINGS_SCHEMA,
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span detected by ``find`` with a placeholder for its kind, e.g. ``[EMAIL]``.

        Null texts stay null, and other columns are unchanged.
        """

        def redact_batch(column: pa.Array) -> list[list[str]]:
            texts = column.to_pylist()
            return [list(map(_redact_text, texts, self.spans(texts)))]

        # Replace the text in the passthrough struct with a not-null flag to avoid sending it twice.
        passthrough = (
            struct("*").withField("text", col("text").isNotNull()).alias("row")
        )
        rows = map_texts(docs, lambda: redact_batch, "redacted string", [passthrough])
        redacted_row = col("row").withField(
            "text", when(col("row.text"), col("redacted"))
        )
        return rows.select(redacted_row.alias("row")).select("row.*")

    def spans(self, texts: list[str]) -> list[list[Finding]]:
        accepted = [[] for _ in texts]
        thresholds = np.array([self.thresholds[kind] for kind in PII_KINDS])
        for text_indices, spans, features in featurize_candidates(texts):
            probs = np.interp(self.trees.margins(features), *self.curve)
            for i in np.flatnonzero(probs >= thresholds[spans[:, 0]]):
                kind, start, end = spans[i].tolist()
                accepted[text_indices[i]].append(
                    (PII_KINDS[kind], start, end, float(probs[i]), False)
                )
        return list(map(_resolve_overlaps, texts, accepted))


def _label_candidates(annotated: DataFrame) -> DataFrame:
    """Featurize all candidates and label exact matches of ground-truth spans as positive."""
    schema = ddl_to_arrow_schema(_EXAMPLES_SCHEMA)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            true_spans = {
                (i, span["kind"], span["start"], span["end"])
                for i, spans in enumerate(batch["spans"].to_pylist())
                for span in spans or []
            }
            for text_indices, spans, features in featurize_candidates(
                batch["text"].to_pylist()
            ):
                candidates = zip(text_indices.tolist(), spans.tolist())
                labels = [
                    (i, PII_KINDS[kind], *bounds) in true_spans
                    for i, (kind, *bounds) in candidates
                ]
                columns = [
                    batch["lot"].take(text_indices),
                    *spans.T,
                    labels,
                    to_vectors(features),
                ]
                yield pa.record_batch(columns, schema=schema)

    rows = annotated.select(xxhash64("text").alias("lot"), text_or_empty(), "spans")
    return rows.mapInArrow(label_batches, _EXAMPLES_SCHEMA)


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold meeting ``min_precision``, or infinity to reject everything."""
    for threshold in np.linspace(0.5, 1, 51):
        selected = labels[probs >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _resolve_overlaps(text: str, accepted: list[Finding]) -> list[Finding]:
    """Combine validated spans with accepted candidates, by descending probability and then length.

    A candidate is skipped if validated spans fully cover it or it overlaps a selected candidate.
    """
    findings = [(*span, 1.0, True) for span in find_validated_spans(text)]
    if accepted:
        is_validated, is_selected = np.zeros((2, len(text)), bool)
        for _, start, end, *_ in findings:
            is_validated[start:end] = True
        for finding in sorted(
            accepted, key=lambda span: (-span[3], span[1] - span[2], span)
        ):
            span_slice = slice(*finding[1:3])
            if not (is_validated[span_slice].all() or is_selected[span_slice].any()):
                is_selected[span_slice] = True
                findings.append(finding)
    return sorted(findings, key=lambda span: (PII_KINDS.index(span[0]), span[1:3]))


def _redact_text(text: str, findings: list[Finding]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged under the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(findings, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
