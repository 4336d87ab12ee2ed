"""Classification metrics over the columns ``tp``, ``fp``, ``fn`` and ``tn``.

A fall is the positive class. A ratio with a zero denominator is 0.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nanvl, try_divide, zeroifnull

from tiltwise.functions.scalars import double, safe_divide_sql

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# A key of ``METRICS``, or a custom function of the four counts as doubles. Higher is better.
Metric = str | Callable[[Column, Column, Column, Column], Column]


def fbeta(beta: float) -> str:
    """Return SQL for the F-score that weights recall ``beta`` times as much as precision."""
    weighted_tp = f"{double(1 + beta**2)} * tp"
    return safe_divide_sql(weighted_tp, f"{weighted_tp} + {double(beta**2)} * fn + fp")


METRICS = {
    "accuracy": safe_divide_sql("tp + tn", "tp + fp + fn + tn"),
    "precision": safe_divide_sql("tp", "tp + fp"),
    "recall": safe_divide_sql("tp", "tp + fn"),
    "f1": fbeta(1),
    "f2": fbeta(2),
    "f4": fbeta(4),
    # Cast to double: products of counts overflow 64-bit integers long before the counts do.
    "mcc": safe_divide_sql(
        "double(tp) * tn - double(fp) * fn",
        "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))",
    ),
    "false_alarm_rate": safe_divide_sql("fp", "fp + tn"),
}

REPORT_METRICS = ("accuracy", "precision", "recall", "f1", "f2", "f4", "mcc")


def metric_columns(*names: str) -> list[str]:
    return [f"{METRICS[name]} AS {name}" for name in names]


def metric_name(metric: Metric) -> str:
    """Return the metric's name or function name, falling back to 'score' if it is anonymous."""
    name = metric if isinstance(metric, str) else getattr(metric, "__name__", "")
    return name if name.isidentifier() else "score"


def metric_column(metric: Metric) -> Column:
    """Build the metric's column, replacing null or NaN from a custom function with 0."""
    if isinstance(metric, str):
        return expr(METRICS[metric]).alias(metric)
    score = metric(*(col(name).cast("double") for name in CONFUSION_COLUMNS)).cast(
        "double"
    )
    return nanvl(zeroifnull(score), lit(0.0)).alias(metric_name(metric))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide columns in a custom metric, returning 0 instead of failing on a zero denominator."""
    return zeroifnull(try_divide(numerator, denominator))
