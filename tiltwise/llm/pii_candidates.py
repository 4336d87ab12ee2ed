"""Pattern matching for validated PII spans and candidate spans.

Every pattern runs in linear time, even on a megabyte of digits or letters.
"""

import re
import string
from collections.abc import Iterator

import numpy as np

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]
PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Candidate patterns, which trade precision for recall.
_DIGITS = re.compile(r"[0-9]+")
# Captures an optional prefix, a digit group, and the separator that may join it to the next group.
_NUMBER_GROUP = re.compile(r"([+(]{0,2})([0-9]++)(\)?[ ./-]{0,3})")
_DIGIT_COUNT_RANGES = {"ip": (4, 12), "card": (13, 19), "phone": (7, 15), "ssn": (9, 9)}
_MAX_GROUPS = 7
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_OBFUSCATED_DOMAIN = re.compile(
    rf"{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,6}}", re.IGNORECASE
)
_IPV6 = re.compile(r"(?<![\w:])[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}(?![\w:])")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([^\s"',;]{5,}[^\s"',;.!])""")
_SECRET_CHAR_CLASS = "[A-Za-z0-9_/+-]"
_LONG_TOKEN = re.compile(
    rf"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9]){_SECRET_CHAR_CLASS}{{16,}}+(?!\w)(?:\.{_SECRET_CHAR_CLASS}{{16,}}+)*+=?=?"
)

# Keywords that typically precede each kind of PII, or a similar-looking non-PII value ("harmless").
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "paid with",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "transfer to", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
    ),
    "harmless": (
        *(
            "order",
            "invoice",
            "isbn",
            "serial",
            "tracking",
            "part",
            "ref",
            "version",
            "build",
        ),
        *(
            "date",
            "time",
            "total",
            "price",
            "page",
            "commit",
            "checksum",
            "sha",
            "md5",
            "id",
        ),
    ),
}


def find_validated_spans(text: str) -> Iterator[Span]:
    """Yield spans of valid emails, IPv4 addresses, card numbers and international phone numbers.

    Matches are leftmost and do not overlap within a kind. Those that fail validation are dropped.
    """
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()
    if not _has_digit(text):
        return
    for match in _IP.finditer(text):
        if _are_valid_octets(match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def candidate_spans(text: str) -> np.ndarray:
    """Return all candidate PII spans as rows of (index into ``PII_KINDS``, start, end).

    Candidates may overlap, and the same span may appear under several kinds.
    """
    spans = {("secret", *match.span(1)) for match in _ASSIGNED_VALUE.finditer(text)}
    for domain in _OBFUSCATED_DOMAIN.finditer(text):
        prefix = text[max(0, domain.start() - 64) : domain.start()]
        if local_part_len := len(prefix) - len(prefix.rstrip(_LOCAL_PART_CHARS)):
            spans.add(("email", domain.start() - local_part_len, domain.end()))
    if has_digit := _has_digit(text):
        for kind, pattern in (("ip", _IPV6), ("iban", _IBAN), ("secret", _LONG_TOKEN)):
            spans.update((kind, *match.span()) for match in pattern.finditer(text))
    rows = np.fromiter(
        ((PII_KINDS.index(kind), *bounds) for kind, *bounds in sorted(spans)), (int, 3)
    )
    return np.concatenate([rows, *_find_number_spans(text)]) if has_digit else rows


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return bool(digits) and (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 when the check digits are valid."""
    iban = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_number_spans(text: str) -> Iterator[np.ndarray]:
    """Yield spans of adjacent digit groups for each kind whose digit count range they match."""
    parts = _NUMBER_GROUP.split(text)[:-1]
    lengths = np.fromiter(map(len, parts), int, len(parts)).reshape(-1, 4)
    starts, _, ends, _ = lengths.cumsum().reshape(-1, 4).T
    sequence_ids = np.cumsum(lengths[:, 0] > 0)
    cumulative_digits = np.append(0, lengths[:, 2].cumsum())
    for n_groups in range(1, min(_MAX_GROUPS, len(lengths)) + 1):
        n_digits = cumulative_digits[n_groups:] - cumulative_digits[:-n_groups]
        n_digits *= sequence_ids[n_groups - 1 :] == sequence_ids[: len(n_digits)]
        for kind, (min_digits, max_digits) in _DIGIT_COUNT_RANGES.items():
            first_groups = np.flatnonzero(
                (min_digits <= n_digits) & (n_digits <= max_digits)
            )
            if len(first_groups) and (kind != "ip" or n_groups == 4):
                kinds = np.full(len(first_groups), PII_KINDS.index(kind))
                yield np.column_stack(
                    [kinds, starts[first_groups], ends[first_groups + n_groups - 1]]
                )


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in string.digits)


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _are_valid_octets(groups: list[str]) -> bool:
    octets = [group.lstrip("0").zfill(3) for group in groups]
    return len(groups) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )
