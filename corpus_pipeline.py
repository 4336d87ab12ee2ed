"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last are filters that preserve the
input schema and row values. Null text is treated as empty, null or duplicate ids are allowed, and
empty input produces empty output; see each operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession

from tiltwise.llm.corpus import read_corpus_table
from tiltwise.llm.decontamination import Decontaminator
from tiltwise.llm.exact_dedup import drop_exact_duplicates
from tiltwise.llm.queries import build_sequence_layout, toxicity_model
from tiltwise.llm.simhash import SimHash
from tiltwise.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each connected component of SimHash near-duplicates."""
    return SimHash().drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return Decontaminator().drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and assign its chunks to positions in training sequences."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    workspace = Workspace(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs
