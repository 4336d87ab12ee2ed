"""Per-row values and derivatives of the logistic and hinge losses.

Both take the rows' signed margins (target times margin) at every iterate so far, latest last,
and the smoothing width used at each iterate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Maximum fraction of the distance to its bound that a dual variable can move in one step.
_DUAL_STEP = 0.9
# A warm start with at most this smoothing width is assumed to have every row on its final side
# of the hinge.
CONVERGED_SMOOTHING_WIDTH = 0.02


class LossTerms(NamedTuple):
    """Per-row loss, smoothed loss, duality gap due to smoothing, and derivatives.

    ``slope`` is the first derivative and ``bend`` is the curvature used for Newton steps.
    """

    loss: np.ndarray
    smoothed: np.ndarray
    gap: np.ndarray
    slope: np.ndarray
    bend: np.ndarray


@dataclass(frozen=True)
class Loss:
    """A loss function. ``tolerance`` is the relative optimality gap at which training stops."""

    terms: Callable[[np.ndarray, Sequence[float]], LossTerms]
    tolerance: float
    is_smooth: bool


def _logistic_terms(margins: np.ndarray, widths: Sequence[float]) -> LossTerms:
    margin = margins[-1]
    exp_neg_abs = np.exp(-np.abs(margin))
    loss = np.maximum(-margin, 0.0) + np.log1p(exp_neg_abs)
    gradient = -np.where(margin > 0, exp_neg_abs, 1.0) / (1 + exp_neg_abs)
    return LossTerms(
        loss, loss, np.zeros_like(loss), gradient, exp_neg_abs / (1 + exp_neg_abs) ** 2
    )


def _hinge_terms(margins: np.ndarray, widths: Sequence[float]) -> LossTerms:
    """Compute the hinge loss (u + |u|) / 2, smoothing |u| to sqrt(u^2 + width^2).

    The residual u is 1 - margin. Plain Newton steps converge slowly as the width shrinks. A dual
    variable per row, which estimates the sign of u at the minimum, keeps the steps large (Chan,
    Golub and Mulet, 1999). The dual variables are recomputed from the iterate history, so tasks
    are stateless between passes.
    """
    residuals = 1 - margins
    magnitudes = np.sqrt(residuals**2 + np.square(widths)[:, None])
    signs = residuals / magnitudes
    dual = signs[0] * (1 - widths[0]) * (widths[0] <= CONVERGED_SMOOTHING_WIDTH)
    for sign, magnitude, delta in zip(signs, magnitudes, np.diff(residuals, axis=0)):
        dual_estimate = sign + (1 - dual * sign) * delta / magnitude
        dual = np.clip(
            dual_estimate,
            dual - _DUAL_STEP * (1 + dual),
            dual + _DUAL_STEP * (1 - dual),
        )
    residual = residuals[-1]
    magnitude = magnitudes[-1]
    sign = signs[-1]
    loss = np.maximum(residual, 0.0)
    neg_gradient = (1 + sign) / 2
    curvature = np.maximum(1 - dual * sign, 0.0) / (2 * magnitude)
    return LossTerms(
        loss,
        (residual + magnitude) / 2,
        loss - neg_gradient * residual,
        -neg_gradient,
        curvature,
    )


LOGISTIC = Loss(_logistic_terms, tolerance=1e-8, is_smooth=True)
HINGE = Loss(_hinge_terms, tolerance=5e-4, is_smooth=False)
