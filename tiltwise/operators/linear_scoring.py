"""Score features with saved linear models, each an intercept and a list of scaled terms."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit, struct, to_json
from pyspark.sql.types import ArrayType

from tiltwise.functions.scalars import string_array_literal
from tiltwise.operators.batches import vector
from tiltwise.operators.mesh import mesh_points
from tiltwise.operators.ordering import with_global_index
from tiltwise.schema import FEATURES
from tiltwise.session import checkpoint, union_all

# A model has at most 63 terms, so this many models take only a few megabytes.
MAX_BROADCAST_MODELS = 1024


def linear_margins(
    features: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    max_broadcast_models: int = MAX_BROADCAST_MODELS,
) -> DataFrame:
    """Compute the ``margin`` per feature row and model; null if a feature the model uses is null.

    The models are sent to the tasks as a literal to avoid a shuffle. They are counted first and,
    if there are more than ``max_broadcast_models``, applied sequentially in shards.
    """
    vectors = features.selectExpr(*keys, f"{vector(FEATURES)} AS x")
    n_shards = math.ceil(models.count() / max_broadcast_models)
    if n_shards <= 1:
        return _compute_margins(vectors, models)
    vectors = checkpoint(vectors)
    shards = (
        models.where(f"pmod(xxhash64(model_id), {n_shards}) = {i}")
        for i in range(n_shards)
    )
    return union_all(checkpoint(_compute_margins(vectors, shard)) for shard in shards)


def _compute_margins(vectors: DataFrame, models: DataFrame) -> DataFrame:
    model_structs = models.select(struct(*_model_columns()).alias("model"))
    models_json = ",".join(
        model for (model,) in model_structs.select(to_json("model")).collect()
    )
    models_literal = from_json(
        lit(f"[{models_json}]"), ArrayType(model_structs.schema["model"].dataType)
    )
    term_expr = "term.coefficient * (x[term.feature_idx] - term.center) / term.scale"
    return vectors.select("*", inline(models_literal)).selectExpr(
        "model_id",
        *vectors.drop("x").columns,
        f"intercept + aggregate(terms, 0D, (total, term) -> total + {term_expr}) AS margin",
        "is_logistic",
    )


def alarm_episodes(margins: DataFrame, length: int, stride: int) -> DataFrame:
    """Merge alarms in consecutive windows into episodes, per model and recording."""
    keys = ["model_id", "recording_id"]
    alarms = checkpoint(
        margins.where("margin > 0").select(*keys, "window_idx", "margin")
    )
    # Gaps and islands: window index minus row number is constant within a run of consecutive windows.
    runs = with_global_index(alarms, [*keys, "window_idx"]).selectExpr(
        "*", "window_idx - position AS run"
    )
    episodes = runs.groupBy(*keys, "run").agg(
        F.expr(f"min(window_idx) * {stride} AS start_idx"),
        F.expr(f"max(window_idx) * {stride} + {length - 1} AS end_idx"),
        F.expr("count(*) AS n_windows"),
        F.expr("max(margin) AS peak_margin"),
    )
    return episodes.drop("run")


def decision_mesh(features: DataFrame, models: DataFrame, step: float) -> DataFrame:
    """Classify a mesh grid covering the scaled ``features``, for each model with two terms."""
    feature_ranges = (
        features.selectExpr(f"posexplode({vector(FEATURES)}) AS (feature_idx, value)")
        .groupBy("feature_idx")
        .agg(F.expr("min(value) AS low"), F.expr("max(value) AS high"))
    )
    axes = _explode_terms(models.where("size(terms) = 2")).join(
        feature_ranges, "feature_idx"
    )
    scaled_bounds = "(low - center) / scale, (high - center) / scale"
    axis_exprs = {
        "low": f"least({scaled_bounds})",
        "high": f"greatest({scaled_bounds})",
        "coefficient": "coefficient",
    }
    planes = axes.groupBy("model_id", "intercept").agg(
        *(
            F.expr(f"max({expr}) FILTER (WHERE term = {term}) AS {name}{term + 1}")
            for term in (0, 1)
            for name, expr in axis_exprs.items()
        )
    )
    points = mesh_points(planes, step)
    margin = "intercept + coefficient1 * x1 + coefficient2 * x2"
    return points.selectExpr(
        "model_id", "i1", "i2", "x1", "x2", f"int({margin} > 0) AS prediction"
    )


def _explode_terms(models: DataFrame) -> DataFrame:
    """Return one row per model and term."""
    terms = models.select(*_model_columns()).selectExpr(
        "*", "posexplode(terms) AS (term, saved)"
    )
    return terms.select("model_id", "intercept", "term", "saved.*")


def _model_columns() -> list[Column]:
    """Return the model columns, with each term's feature name resolved to a ``feature_idx``.

    Constant features are saved with scale 0, which is replaced with 1.
    """
    term_fields = (
        f"int(array_position({string_array_literal(FEATURES)}, saved.feature) - 1) AS feature_idx, "
        "saved.center AS center, IF(saved.scale = 0, 1D, saved.scale) AS scale, "
        "saved.coefficient AS coefficient"
    )
    terms_expr = f"transform(terms, saved -> struct({term_fields})) AS terms"
    return [
        *map(
            F.expr,
            ["model_id", "family = 'logistic' AS is_logistic", "intercept", terms_expr],
        )
    ]
