"""Generate synthetic training examples for the PII span classifier when a corpus is unlabeled.

Each example is a corpus excerpt with inserted synthetic PII or hard negatives, such as dates and
order numbers, each optionally preceded by a context keyword. All values are randomly generated.
"""

import string
from collections.abc import Sequence
from random import Random

from tiltwise.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    Span,
    iban_remainder,
    passes_luhn,
)

# Format placeholders: # digit, N digit 2-9, % hex digit, ? letter or digit, U uppercase letter,
# ^ uppercase letter or digit, ~ word. Unambiguous formats may appear without a context keyword.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~## AT ~ DOT ~ DOT de",
    ),
    "ip": (
        "2001:%%%:%%%%::%%%%:%%",
        "%%%%:%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%%",
        "fe80::%%%:%%%%",
    ),
    "card": (
        "4###.####.####.####",
        "37## ###### #####",
        "34#############",
        "5###-####-####-####",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0# ## ## ## ##",
        "+N# ### ######",
    ),
    "ssn": ("N##-##-####", "1##-##-####"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00" + "#" * 23,
        "GB00 ^^^^ #### #### #### ##",
    ),
    "secret": (
        "AKIA" + "^" * 15 + "#",
        "ghp_" + "?" * 35 + "#",
        "sk-" + "?" * 31 + "#",
    ),
}
_CONTEXT_DEPENDENT_FORMATS = {
    "email": ("~ at ~.com", "~ @ ~.org"),
    "ip": ("1## ## ### ##", "1#-1##-#-##"),
    "card": ("#" * 16, "#### #### #### ####"),
    "phone": (
        "N#########",
        "N## ####",
        "N##-####",
        "0## #######",
        "0###/######",
        "### ### ###",
    ),
    "ssn": ("#########", "### ## ####"),
    "iban": ("ES## #### #### #### #### ####",),
    "secret": (
        *(
            "%" * 18,
            "%" * 32,
            "%" * 40,
            "?" * 9,
            "?" * 14,
            "?" * 24,
            "~####",
            "~_~##",
            "%" * 256,
        ),
        *("?" * 86 + "==", "?" * 400, "?" * 35 + "#." + "?" * 150 + ".???_" + "?" * 39),
    ),
}
# Non-PII values that can follow a PII keyword: code identifiers, plain words, dates and amounts.
_WORD_FORMATS = (
    "~",
    "~",
    "~_~",
    "~_~_~",
    "~.~",
    "~-~",
    "~()",
    "~(~)",
    "~[~]",
    "~U~",
    "U~",
    "~ ~",
)
_NUMERIC_FORMATS = (
    "20##-0#-1#",
    "1#.0#.19##",
    "20##-1#-0# 1#:3#",
    "N#####.##",
    "19##-20##",
)
_NON_PII_FORMATS = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "20##-1#-0# 1#:3#:0#",
        "19##-20##",
        "1#:4#:2#",
    ),
    *(
        "N ### ###",
        "N.###.###.###",
        "N#####.##",
        "#.######",
        "978-#-###-#####-#",
        "#####-####",
    ),
    *(
        "## ## ### # ## ###",
        "19## 19## 20## 20##",
        "#.## #.## #.## #.##",
        "#.#.####.###",
    ),
    *("#" * 8, "#" * 9, "#" * 10, "#" * 13, "#" * 18, "%" * 32, "%" * 40, "%" * 64),
    *(
        "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
        "~-~-~-20##",
        "~/~/~_v#/~",
        "AB## #### ####",
    ),
    *(
        "~: ~",
        "~ = ~",
        '~="~"',
        "~=######",
        "https://~.org/~/####",
        "~ at ~.com",
        "~ at #.##",
    ),
    *("base64," + "?" * 300, "sha512-" + "?" * 86 + "==", "%" * 128),
)
_ALPHABETS = {
    "#": string.digits,
    "N": string.digits[2:],
    "%": string.hexdigits[:16],
    "?": string.ascii_letters + string.digits,
    "U": string.ascii_uppercase,
    "^": string.ascii_uppercase + string.digits,
}


def make_example(seed: int, passages: Sequence[str]) -> tuple[str, list[Span]]:
    """Mix two synthetic values with words from a random passage; return the text and PII spans."""
    rng = Random(seed)
    words = rng.choice(passages).split() or ["text"]
    text, spans = "", []
    for _ in range(2):
        start = rng.randrange(len(words))
        text += "".join(f"{word} " for word in words[start : start + rng.randrange(12)])
        kind, prefix, value, suffix = _generate_mention(rng)
        text += prefix.upper() if rng.random() < 0.1 else prefix
        if kind != "harmless":
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + suffix + rng.choice([" ", " ", ". ", ", ", "\n", "!! ", " | "])
    return text + rng.choice(words), spans


def _generate_mention(rng: Random) -> tuple[str, str, str, str]:
    """Return a random PII or non-PII mention as (kind, prefix, value, suffix)."""
    kind = "harmless" if rng.random() < 0.5 else rng.choice(list(_UNAMBIGUOUS_FORMATS))
    keyword_kind = kind
    has_keyword = rng.random() < 0.5
    if kind == "harmless" and rng.random() < 0.3:
        keyword_kind = rng.choice(["secret", rng.choice(list(_UNAMBIGUOUS_FORMATS))])
        has_keyword = True
        formats = (
            _WORD_FORMATS
            if keyword_kind == "secret"
            else _WORD_FORMATS + 3 * _NUMERIC_FORMATS
        )
        value = _fill_format(rng.choice(formats), rng)
    elif kind == "harmless":
        value = _fill_format(rng.choice(_NON_PII_FORMATS), rng)
    elif rng.random() < 0.5:
        value = _with_check_digits(
            kind, _fill_format(rng.choice(_UNAMBIGUOUS_FORMATS[kind]), rng)
        )
    else:
        value = _fill_format(rng.choice(_CONTEXT_DEPENDENT_FORMATS[kind]), rng)
        has_keyword = True
    if rng.random() < 0.1:
        value = value.upper()
    if not has_keyword:
        return kind, "", value, ""
    if kind == "secret" and len(value) > 30 and rng.random() < 0.3:
        separator, quote = rng.choice([" ", " is "]), ""
    elif keyword_kind == "secret" or rng.random() < 0.2:
        separator = rng.choice(["=", " = ", ": "])
        quote = rng.choice(["", '"', "'"])
    else:
        separator = rng.choice([" ", ": ", " is ", " number ", " no. ", " me on "])
        quote = ""
    return (
        kind,
        rng.choice(CONTEXT_KEYWORDS[keyword_kind]) + separator + quote,
        value,
        quote,
    )


def _fill_format(fmt: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, fmt))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))[:-1]
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value
