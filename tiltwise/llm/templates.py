"""Convert texts to templates with typed placeholders for numbers, names and units, in pure SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

# Words treated as numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Words treated as units, with or without a plural s.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile acre hectare mph kph knot
    mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml l milliliter liter millilitre litre cup pint quart gallon
    ms sec second min minute hr hour day week month year
    cent dollar euro pence yen rupee percent degree watt kw kwh volt joule calorie kb mb gb tb
""".split()

# Symbols always treated as units.
UNIT_SYMBOLS = "$€£¥%°"

# Words that are often capitalised at the start of a sentence but are not names.
SENTENCE_OPENERS = """
    the an this that these those each every all some there he she it we you they his her its their
    what which who when where why how if then and but or so as at by for from in of on to with
    after before is are was were do does did can will find compute calculate solve let given suppose
""".split()

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿\x{20000}-\x{3FFFF}"

# Matches a word or one letter of an unspaced script; a number with its separators; a unit symbol
# next to a number; or an operator between two numbers, excluding the slash in a fraction.
_TOKEN = (
    rf"\p{{L}}(?:(?<![{_UNSPACED_SCRIPT_RANGES}])[[^{_UNSPACED_SCRIPT_RANGES}]&&[\p{{L}}\p{{M}}]]*+)?+"
    r"|\p{N}++(?:[.,]\p{N}++)*+"
    rf"|[{UNIT_SYMBOLS}](?:(?=\p{{N}})|(?<=\p{{N}}.)(?![{UNIT_SYMBOLS}]))"
    r"|[-+*/×÷^=<>](?<=[\p{N})] ?.)(?<!\p{N}/)(?= ?[\p{N}(])"
)

# Placeholder codes. Every other token in a template is encoded as its hash.
_NUMBER, _NAME, _UNIT = 1, 2, 3


def tokenize_and_encode(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``tokens``, their ``codes`` and the ``starts`` of its spans.

    Each input row produces two rows. In the ``verbatim`` row, every token is its own span, encoded
    as a case-insensitive hash. In the template row, up to three consecutive numbers or names merge
    into one span; longer runs are treated as lists and stay separate. The last element of
    ``starts`` is the end offset.
    """
    units = [
        *(word + plural for word in UNIT_WORDS for plural in ("", "s")),
        *UNIT_SYMBOLS,
    ]
    openers = [word.capitalize() for word in SENTENCE_OPENERS]
    hashes = {word: expr(f"xxhash64('{word}')") for word in NUMBER_WORDS + units}

    def matches_any(word_hash: Column, words: list[str]) -> Column:
        return word_hash.isin([hashes[word] for word in words])

    def is_number(i: Column) -> Column:
        starts_with_digit = F.ascii(get("tokens", i)).between(ord("0"), ord("9"))
        return starts_with_digit | matches_any(get("hashes", i), NUMBER_WORDS)

    def encode_token(word_hash: Column, i: Column) -> Column:
        token = get("tokens", i)
        is_unit = matches_any(word_hash, units)
        # Spark interprets lambdas instead of using codegen, so check the common case first.
        is_plain = token.between("a", "{") & ~matches_any(
            word_hash, NUMBER_WORDS + units
        )
        return (
            when(is_plain, word_hash)
            .when(is_number(i), _NUMBER)
            .when(is_unit & is_number(i - 1), _UNIT)
            .when(token.rlike(r"^\p{Lu}\p{Ll}") & ~token.isin(openers), _NAME)
            .when(is_unit, _UNIT)
            .otherwise(word_hash)
        )

    def is_span_start(i: Column) -> Column:
        code = get("codes", i)
        same_code = {
            offset: get("codes", i + offset).eqNullSafe(code) for offset in range(-3, 3)
        }
        is_list = (
            same_code[-2] & (same_code[-3] | same_code[1]) | same_code[1] & same_code[2]
        )
        return when(code.isin(_NUMBER, _NAME), ~same_code[-1] | is_list).otherwise(True)

    return (
        df.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN), 0))
        .withColumn("hashes", transform("tokens", lambda token: xxhash64(lower(token))))
        .withColumn("codes", transform("hashes", encode_token))
        .withColumn("each", sequence(lit(0), size("tokens")))
        .withColumn("starts", F.filter("each", is_span_start))
        .withColumn("verbatim", explode(lit([True, False])))
        .withColumn("codes", expr("if(verbatim, hashes, codes)"))
        .withColumn("starts", expr("if(verbatim, each, starts)"))
        .drop("text", "hashes", "each")
    )


def hash_windows(encoded_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per sliding window, with its ``width``, ``position`` and hash ``key``.

    Expects the output of ``tokenize_and_encode``. Template windows must contain both slots and
    literal tokens: a window without slots duplicates a verbatim window, and one with only slots (as
    in any numeric table) is uninformative unless the values also match.
    """
    key_cases, slot_count_cases = [], []
    starts = [get("starts", col("position") + i) for i in range(max(widths))]
    for width in widths:
        codes = [f"code_{i}" for i in range(width)]
        key_cases.append(f"WHEN {width} THEN xxhash64({', '.join(codes)})")
        slot_count_cases.append(
            f"WHEN {width} THEN {' + '.join(f'int({is_slot(code)})' for code in codes)}"
        )
    # Use an outer explode and a non-nullable key so that Spark does not infer filters that would
    # evaluate the template or the key twice.
    return (
        encoded_df.select("*", posexplode_outer("starts").alias("position", "start"))
        .withColumn(
            "width", explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
        )
        .where("position + width < size(starts)")
        .withColumns(
            {f"code_{i}": get("codes", start) for i, start in enumerate(starts)}
        )
        .where(f"verbatim OR (CASE width {' '.join(slot_count_cases)} END) % width > 0")
        .withColumn("key", expr(f"CASE width {' '.join(key_cases)} ELSE 0 END"))
    )


def is_slot(code: str) -> str:
    return f"{code} IN ({_NUMBER}, {_NAME}, {_UNIT})"


def slot_value(tokens: str) -> str:
    """Return SQL that joins a slot's tokens, lowercases them and strips a trailing plural s."""
    return f"regexp_replace(lower(concat_ws(' ', {tokens})), '(?<=..)s$', '')"
