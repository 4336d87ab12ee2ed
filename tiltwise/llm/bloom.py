"""A blocked Bloom filter of 64-bit hashes, built and probed using only SQL functions.

Each hash sets four bits of one 64-bit word, one per 16-bit lane. Its low 16 bits select the bits
and the rest select the word, so a filter of 2**n words can be folded to any smaller power of two.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    get,
    map_from_entries,
    shiftrightunsigned,
    struct,
)

from tiltwise.session import checkpoint

MAX_FILTER_BYTES = 64 << 20
LANES, LANE_BITS = 4, 16

# Four hashes per word keeps the false positive rate under 1%.
_HASHES_PER_WORD = 4
_PAGE_WORDS = 64


def required_word_count(n_hashes: int) -> int:
    """Return the number of words needed to hold ``n_hashes``, as a power of two."""
    return max(_PAGE_WORDS, 1 << (n_hashes // _HASHES_PER_WORD).bit_length())


def max_word_count(max_bytes: int) -> int:
    """Return the largest power-of-two word count that fits in ``max_bytes`` (at least one page)."""
    return max(_PAGE_WORDS, 1 << (max_bytes // 16).bit_length())


def required_filter_count(n_hashes: int, max_bytes: int) -> int:
    """Return the number of filters needed to hold ``n_hashes`` without exceeding their capacity."""
    return n_hashes // (_HASHES_PER_WORD * max_word_count(max_bytes)) + 1


def word_index(hash_col: str, n_words: int) -> Column:
    return shiftrightunsigned(hash_col, 16) % n_words


def bit_mask(hash_col: str) -> Column:
    shifts = (
        f"{lane * LANE_BITS} + int({hash_col} >> {4 * lane} & 15)"
        for lane in range(LANES)
    )
    return expr(" | ".join(f"shiftleft(1L, {shift})" for shift in shifts))


@dataclass(frozen=True)
class BloomFilter:
    """A filter of at most ``max_bytes``, stored as a table of pages that is broadcast for lookups.

    It has no false negatives. Beyond ``max_bytes / 2`` members the false positive rate rises,
    which adds work for callers but never changes their results.
    """

    pages: DataFrame
    n_words: int

    @classmethod
    def of_hashes(cls, df: DataFrame, hash_col: str, max_bytes: int) -> "BloomFilter":
        n_words = required_word_count(df.count())
        words = df.select(
            word_index(hash_col, n_words).alias("word"),
            bit_mask(hash_col).alias("bits"),
        )
        return cls.of_words(words, n_words, max_bytes)

    @classmethod
    def of_words(cls, words: DataFrame, n_words: int, max_bytes: int) -> "BloomFilter":
        """Build a filter by folding (``word``, ``bits``) rows from one of at least ``n_words``."""
        n_words = min(n_words, max_word_count(max_bytes))
        page_expr = (
            f"transform(sequence(0, {_PAGE_WORDS - 1}), i -> coalesce(filled[i], 0L))"
        )
        pages = (
            words.groupBy((col("word") % n_words).alias("word"))
            .agg(bit_or("bits").alias("bits"))
            .selectExpr(
                f"word div {_PAGE_WORDS} AS page",
                f"int(word % {_PAGE_WORDS}) i",
                "bits",
            )
            .groupBy("page")
            .agg(map_from_entries(collect_list(struct("i", "bits"))).alias("filled"))
            .selectExpr("page", f"{page_expr} AS page_words")
        )
        return cls(checkpoint(pages), n_words)

    def split(self, df: DataFrame, hash_col: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible members and definite non-members, without a shuffle."""
        word = word_index(hash_col, self.n_words)
        bits = bit_mask(hash_col)
        probed_df = df.withColumn("page", floor(word / _PAGE_WORDS)).join(
            broadcast(self.pages), "page", "left"
        )
        matched_bits = get("page_words", (word % _PAGE_WORDS).cast("int")).bitwiseAND(
            bits
        )
        is_member = matched_bits.eqNullSafe(bits)
        return tuple(
            probed_df.where(cond).select(df.columns) for cond in (is_member, ~is_member)
        )
