"""Minimise a quadratic in the model weights, with an optional L1 penalty."""

import numpy as np

# Some features are exactly collinear (range = max - min), so the Hessian can be singular.
_DAMPING = 1e-13
_MAX_SWAPS_PER_TERM = 50


def minimize_quadratic(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise ``gradient @ d + d @ hessian @ d / 2 + l1 @ abs(start + d)``; return ``start + d``.

    Uses feature-sign search (Lee, Battle, Raina and Ng, 2007): terms enter and leave an active set
    one at a time, so coefficients eliminated by the L1 penalty are exactly 0.
    """
    hessian = hessian + np.eye(len(start)) * (_DAMPING * np.trace(hessian))
    if not l1.any():
        return start - np.linalg.solve(hessian, gradient)
    rhs = hessian @ start - gradient
    point = start.copy()
    signs = np.sign(start) * (l1 > 0)
    for _ in range(_MAX_SWAPS_PER_TERM * len(start)):
        active = (signs != 0) | (l1 == 0)
        candidate = np.zeros_like(point)
        candidate[active] = np.linalg.solve(
            hessian[active][:, active], (rhs - l1 * signs)[active]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if len(sign_flips):
            step_sizes = point[sign_flips] / (point[sign_flips] - candidate[sign_flips])
            point += step_sizes.min() * (candidate - point)
            leaving = sign_flips[step_sizes.argmin()]
            point[leaving] = signs[leaving] = 0.0
            continue
        point = candidate
        residual = np.where(active, 0.0, rhs - hessian @ point)
        entering = np.argmax(np.abs(residual) - l1)
        if abs(residual[entering]) <= l1[entering] * (1 + 1e-9):
            return point
        signs[entering] = np.sign(residual[entering])
    raise ArithmeticError("The choice of terms under an L1 penalty did not converge.")
