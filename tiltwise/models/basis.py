"""Linear and RBF basis expansions for margin-based models."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np

from tiltwise.operators.moments import Scaler

_KERNEL_JITTER = 1e-8
# Smaller kernel values are negligible, and their products would be slow subnormal numbers.
_MIN_EXPONENT = -60.0
# Kernel values per tile, sized to fit in the per-core CPU cache.
_TILE_VALUES = 1 << 17
# Maximum number of distances cached for reuse by later bases with the same landmarks.
_MAX_CACHED_VALUES = 12 << 20


@dataclass(frozen=True, eq=False)
class Basis:
    """Standardised features, or their RBF kernel values to ``landmarks``, plus an intercept column.

    With landmarks this is the Nystroem approximation of a kernel machine (Williams and Seeger,
    2001), which is exact when every training row is a landmark.
    """

    scaler: Scaler
    landmarks: np.ndarray | None = None
    gamma: float | None = None

    @property
    def size(self) -> int:
        return 1 + len(self.scaler.center if self.landmarks is None else self.landmarks)

    def with_landmarks(self, x: np.ndarray) -> "Basis":
        """Return a copy with ``x`` added as landmarks, stored as float32 to cut transfer size."""
        landmarks = np.vstack([self.landmarks, self.scaler.apply(x)], dtype=np.float32)
        return replace(self, landmarks=landmarks)

    def with_scaler(self, scaler: Scaler) -> "Basis":
        """Return a copy that uses another fit's scaler, rescaling any landmarks to match."""
        if self.landmarks is None:
            return Basis(scaler)
        unscaled_landmarks = self.landmarks * self.scaler.scale + self.scaler.center
        return Basis(
            scaler, scaler.apply(unscaled_landmarks).astype(np.float32), self.gamma
        )

    def norm(self) -> np.ndarray:
        """Return the matrix of the decision function's squared norm, excluding the intercept."""
        norm = np.zeros((self.size, self.size))
        norm[:-1, :-1] = np.eye(self.size - 1)
        if self.landmarks is not None:
            kernel = _rbf_kernel(_lifted(self.landmarks), self.exponents())[:, :-1]
            norm[:-1, :-1] = kernel + _KERNEL_JITTER * norm[:-1, :-1]
        return norm

    def exponents(self) -> np.ndarray:
        """Return the matrix that maps a lifted row to -gamma times its squared landmark distances.

        The last column is all zeros, so exponentiation turns it into the intercept column.
        """
        *coords, ones, squared_norms = _lifted(self.landmarks).T
        coefficients = -self.gamma * np.vstack(
            [-2 * np.array(coords), squared_norms, ones]
        )
        return np.column_stack([coefficients, np.zeros(len(coefficients))])


class BasisExpansion:
    """Expands a feature matrix in successive bases, standardising only when the scaler changes.

    Consecutive bases with the same landmarks, as in a gamma sweep, also reuse cached distances.
    """

    def __init__(self, x: np.ndarray):
        self._x = x
        self._scaler = self._lifted = self._landmarks = self._kept = None

    def tiles(
        self, basis: Basis, least_rows: int = 1
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(row slice, design matrix)`` tiles, at least one even for empty input.

        The matrix buffer is reused, so each tile overwrites the previous one.
        """
        self._standardize(basis.scaler)
        if basis.landmarks is None:
            yield slice(None), self._lifted[:, :-1]
            return
        n_rows = max(_TILE_VALUES // basis.size, least_rows)
        cached_exponents = self._kept_exponents(basis)
        buffer = np.empty((n_rows, basis.size))
        exponents = basis.exponents() if cached_exponents is None else None
        for start in range(0, max(len(self._x), 1), n_rows):
            row_slice = slice(start, start + n_rows)
            out = buffer[: len(self._x) - start]
            if cached_exponents is None:
                yield row_slice, _rbf_kernel(self._lifted[row_slice], exponents, out)
            else:
                yield row_slice, _exp_in_place(
                    np.multiply(cached_exponents[row_slice], basis.gamma, out=out)
                )

    def runs(
        self, basis: Basis, gammas: Collection[float], least_rows: int = 1
    ) -> Iterator[tuple[slice, float, np.ndarray]]:
        """Yield ``(row slice, gamma, design matrix)`` for each tile and gamma of an RBF basis.

        Distances are computed once per tile. Each matrix overwrites the previous one.
        """
        self._standardize(basis.scaler)
        n_rows = max(_TILE_VALUES // basis.size, least_rows)
        is_sweep = len(gammas) > 1
        exponents = replace(basis, gamma=1.0 if is_sweep else min(gammas)).exponents()
        buffers = np.empty((1 + is_sweep, min(n_rows, len(self._x)), basis.size))
        for start in range(0, len(self._x), n_rows):
            row_slice = slice(start, start + n_rows)
            out = buffers[:, : len(self._x) - start]
            np.matmul(self._lifted[row_slice], exponents, out=out[0])
            for gamma in gammas:
                values = np.multiply(out[0], gamma, out=out[1]) if is_sweep else out[0]
                yield row_slice, gamma, _exp_in_place(values)

    def margins(self, basis: Basis, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([tile @ weights for _, tile in self.tiles(basis)])

    def _standardize(self, scaler: Scaler) -> None:
        if scaler is not self._scaler:
            self._scaler, self._lifted = scaler, _lifted(scaler.apply(self._x))
            self._landmarks = self._kept = None

    def _kept_exponents(self, basis: Basis) -> np.ndarray | None:
        """Return the cached exponents of all rows at gamma = 1, or None if not cached.

        The cache is filled when the same landmarks are used twice in a row, size permitting.
        """
        if basis.landmarks is not self._landmarks:
            self._landmarks, self._kept = basis.landmarks, None
        elif self._kept is None and len(self._x) * basis.size <= _MAX_CACHED_VALUES:
            self._kept = self._lifted @ replace(basis, gamma=1.0).exponents()
        return self._kept


def _lifted(points: np.ndarray) -> np.ndarray:
    """Append 1 and the squared norm to each point, making squared distances a matrix product."""
    points = np.asarray(points, float)
    return np.column_stack(
        [points, np.ones(len(points)), np.einsum("ij,ij->i", points, points)]
    )


def _rbf_kernel(
    lifted: np.ndarray, exponents: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    return _exp_in_place(np.matmul(lifted, exponents, out=out))


def _exp_in_place(values: np.ndarray) -> np.ndarray:
    return np.exp(values.clip(_MIN_EXPONENT, 0.0, out=values), out=values)
