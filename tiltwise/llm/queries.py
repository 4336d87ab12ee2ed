"""Job entry points that run each corpus operator on a data directory and summarize the result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, lit, lower, lpad

from tiltwise.llm.corpus import held_out, read_corpus_table, text_or_empty
from tiltwise.llm.decontamination import Decontaminator
from tiltwise.llm.exact_dedup import find_exact_duplicates
from tiltwise.llm.language_id import LanguageIdentifier
from tiltwise.llm.language_model import LanguageModel
from tiltwise.llm.licenses import scan_licenses
from tiltwise.llm.packing import tokenize_and_chunk, pack
from tiltwise.llm.periodic_runs import RunDetector
from tiltwise.llm.pii import PiiDetector, generate_synthetic_annotations
from tiltwise.llm.sharding import assign_hilbert_shards, text_size, write_shards
from tiltwise.llm.simhash import SimHash
from tiltwise.llm.spelling import count_words, group_spellings
from tiltwise.llm.token_store import TokenStore
from tiltwise.llm.toxicity import ToxicityModel
from tiltwise.sources.workspace import Workspace

SHARD_DIMENSIONS = ("lang", "source", "n_chars")
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return Decontaminator().contamination(_read_documents(spark, data_dir), benchmark)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 16,
) -> DataFrame:
    """Write row-balanced shards clustered by language, source and length; return their layout."""
    shards = assign_hilbert_shards(
        _read_documents(spark, data_dir), SHARD_DIMENSIONS, n_shards, "rows"
    )
    return write_shards(shards, SHARD_DIMENSIONS, Workspace(spark, output_dir)).select(
        "doc_id",
        text_size(),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses matched in each document, with their spans and maximum coverage."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(matches)) AS n_matches",
        "array_join(array_sort(array_distinct(matches.license)), ',') AS licenses",
        "coalesce(array_max(matches.coverage), 0) AS coverage",
        f"{_format_spans_sql('matches', 'license')} AS spans",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    docs = _read_documents(spark, data_dir)
    detections = PiiDetector.fit(generate_synthetic_annotations(docs)).find(docs)
    return detections.withColumn(
        "base", expr("filter(spans, span -> span.certain)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({_format_spans_sql('base', 'kind')}, 256) AS base_sha256",
        f"{_format_spans_sql('spans', 'kind')} AS spans",
        "bigint(size(spans)) AS n_spans",
        "size(spans) > 0 AS has_pii",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the labels are held out of training."""
    scores = toxicity_model(spark, data_dir).score(_read_documents(spark, data_dir))
    return _with_held_out_flag(scores, held_out(3))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the ``labels`` table, holding out a third of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out(3))
    return ToxicityModel.fit(_read_documents(spark, data_dir), labels)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate component."""
    components = SimHash().near_duplicates(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model, holding out a fifth, and return each document's log10 probability."""
    docs = _read_documents(spark, data_dir)
    model = LanguageModel.fit(docs.where(~held_out(5)))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    columns = ("doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score")
    return _with_held_out_flag(model.score(docs).select(*columns), held_out(5))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag unreliable predictions. A third is held out."""
    docs = _read_documents(spark, data_dir)
    predictions = LanguageIdentifier.fit(docs.where(~held_out(3))).identify(docs)
    return _with_held_out_flag(
        predictions.withColumnRenamed("nearest_lang", "lang_pred"), held_out(3)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep from it."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_sequence_layout(_read_documents(spark, data_dir))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    chunks = tokenize_and_chunk(
        docs, _tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write grammar-compressed token ids in document order, then read back and checksum them."""
    docs = _read_documents(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    stored = TokenStore.write(docs, _tokenizer_path(), END_ID, workspace).documents()
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sufficiently long word to a much more frequent spelling at edit distance 1."""
    return group_spellings(count_words(_read_documents(spark, data_dir)))


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of repeated words and its text with the repetition removed."""
    return RunDetector().find(_read_documents(spark, data_dir))


def _tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _format_spans_sql(spans_col: str, name: str) -> str:
    """Build SQL that formats an array of spans as comma-separated ``name:start:end`` entries."""
    return f"array_join(transform({spans_col}, s -> concat_ws(':', s.{name}, s.start, s.end)), ',')"


def _with_held_out_flag(rows: DataFrame, is_held_out: Column) -> DataFrame:
    return rows.select("doc_id", is_held_out.alias("held_out"), *rows.columns[1:])
