"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tiltwise.session import create_small_dataframe

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    row row_hash row_id key page word words tokens template position width digest fingerprint cell
    mask salt stays winner group_size label lot score size tie file shard slot length spans count
""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha ve on ip dar"
) -> str:
    rng = Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, or from texts with ids starting at 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def make_benchmark_df(spark, *texts: str | None) -> DataFrame:
    return create_small_dataframe(
        spark, enumerate(texts), "item_id bigint, text string"
    )


LONG_TEXT = generate_text(1, 60_000)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "xx", "a", 0),
    (3, " \t\n", "xx", "a", 3),
    (4, LONG_TEXT, "xx", None, len(LONG_TEXT)),
    (5, "Twice the very same row", "xx", "b", 23),
    (5, "Twice the very same row", "xx", "b", 23),
    (6, "one id with two texts", "yy", "b", 21),
    (6, "and the other of these", "yy", "b", 21),
    (None, "a text that has no id", "yy", "b", 21),
    (None, "another nameless piece of writing", None, "b", 21),
    (-(2**63), "12345 !!! \0 😀", "xx", "", -1),
    (2**63 - 1, "x" * 50_000, "xx", "b", 50_000),
]


def make_edge_case_documents(spark) -> DataFrame:
    """Create documents that cover edge cases.

    Includes nulls in every base column, empty and very long texts, duplicate rows and ids, and
    conflicting column names.
    """
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    extra_columns["with.dot"] = create_map(lit("a"), lit(1))
    return create_small_dataframe(spark, EDGE_CASE_ROWS, DOCUMENT_COLUMNS).withColumns(
        extra_columns
    )


def make_empty_documents(spark) -> DataFrame:
    return create_small_dataframe(spark, [], DOCUMENT_COLUMNS)
