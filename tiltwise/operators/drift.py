"""Per-feature distribution drift detection between two datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tiltwise.functions.scalars import double, string_array_literal
from tiltwise.operators.batches import vector
from tiltwise.operators.ordering import SlicedGroups
from tiltwise.session import create_small_dataframe, union_all

# Asymptotic critical value of the scaled Kolmogorov-Smirnov statistic at the 5% significance level.
_KS_CRITICAL_VALUE = 1.358
_DATASET_NAMES = ("old", "new")


def feature_drift(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str], decimals: int = 9
) -> DataFrame:
    """Test each feature for distribution drift between ``old_df`` and ``new_df``.

    Returns one row per ``feature`` with ``n_old``, ``n_new``, ``mean_old``, ``mean_new``,
    ``distance`` (the exact two-sample Kolmogorov-Smirnov statistic of the rounded values) and
    ``drifted`` (whether it is significant at the 5% level). Null values are ignored; ``distance``
    and ``drifted`` are null if that leaves either dataset empty. Equal values are aggregated before
    sorting, and each feature is sorted in range partitions rather than by a single task.
    """
    exploded_dfs = [
        df.selectExpr(
            f"'{side}' AS side", f"posexplode({vector(features)}) AS (number, value)"
        )
        for side, df in zip(_DATASET_NAMES, (old_df, new_df))
    ]
    feature_ids = create_small_dataframe(
        old_df.sparkSession, zip(range(len(features))), "number int"
    )
    value_counts = (
        union_all([*exploded_dfs, feature_ids])
        .groupBy("number", F.round("value", decimals).alias("step"))
        .agg(
            *(
                expr(f"count(value) FILTER (WHERE side = '{side}') n_{side}")
                for side in _DATASET_NAMES
            ),
            *(
                expr(f"sum(value) FILTER (WHERE side = '{side}') sum_{side}")
                for side in _DATASET_NAMES
            ),
        )
    )
    cumulative = SlicedGroups.of(value_counts, ["number"], "step").scan(
        {side: f"n_{side}" for side in _DATASET_NAMES}
    )
    summary = cumulative.rows.groupBy("number").agg(
        *(expr(f"sum(n_{side}) AS n_{side}") for side in _DATASET_NAMES),
        *(
            expr(f"try_divide(sum(sum_{side}), sum(n_{side})) AS mean_{side}")
            for side in _DATASET_NAMES
        ),
        expr(
            "max(abs(try_divide(old, old_total) - try_divide(new, new_total))) AS distance"
        ),
    )
    threshold = f"{double(_KS_CRITICAL_VALUE)} * sqrt(try_divide(1, n_old) + try_divide(1, n_new))"
    return summary.selectExpr(
        f"{string_array_literal(features)}[number] AS feature",
        *summary.columns[1:],
        f"distance > {threshold} AS drifted",
    )
