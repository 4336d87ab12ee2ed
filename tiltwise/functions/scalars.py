"""SQL literals and small numeric expressions."""

from collections.abc import Iterable

from tiltwise.schema import TICK_SECONDS


def double(value: float) -> str:
    """Return a SQL double literal that round-trips ``value`` exactly."""
    return f"({float(value)!r}D)"


def string_array_literal(values: Iterable[str]) -> str:
    """Return a SQL array literal of strings that need no escaping, such as column names."""
    return "array(" + ", ".join(f"'{value}'" for value in values) + ")"


def nan_to_null(value: str) -> str:
    """Cast to double and replace NaN with null, since aggregates skip null but not NaN."""
    return f"nanvl(CAST({value} AS DOUBLE), NULL)"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return a SQL division that evaluates to 0 when the denominator is 0."""
    return f"IF(({denominator}) = 0, 0D, try_divide({numerator}, {denominator}))"


def sigmoid(margin: str) -> str:
    return f"(1D / (1D + exp(-({margin}))))"


def ticks_to_seconds(tick: str, tick_seconds: float = TICK_SECONDS) -> str:
    return f"({nan_to_null(tick)} * {double(tick_seconds)})"
