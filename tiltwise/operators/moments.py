"""First and second moments of feature vectors, and the scalers and PCA derived from them.

Moments of disjoint sets of rows merge exactly (Chan, Golub and LeVeque, 1979). One pass grouped by
fold therefore yields the scaler, the principal components and the least-squares system of every
union of folds, without rescanning the data.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiltwise.functions.scalars import double
from tiltwise.operators.batches import (
    Summaries,
    reduce_batches,
    to_matrix,
    to_vectors,
    vector,
)

# Components with less variance than this are treated as floating-point noise.
MIN_EIGENVALUE = 1e-9

MAX_GROUPS = 4096


@dataclass(frozen=True, eq=False)
class Scaler:
    """Z-score scaler using the population standard deviation; constant features have scale 1."""

    center: np.ndarray
    scale: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.center) / self.scale

    def columns(self, features: Sequence[str]) -> list[str]:
        """Return SQL expressions that replace each feature with its z-score."""
        return [
            f"({name} - {double(center)}) / {double(scale)} AS {name}"
            for name, center, scale in zip(
                features, self.center, self.scale, strict=True
            )
        ]


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """PCA of standardised features: descending eigenvalues, with unit eigenvectors in ``axes``.

    Each column of ``axes`` is signed so that its largest-magnitude entry is positive.
    """

    scaler: Scaler
    eigenvalues: np.ndarray
    axes: np.ndarray

    def project(self, x: np.ndarray, n_components: int) -> np.ndarray:
        axes = (self.axes * (self.eigenvalues >= MIN_EIGENVALUE))[:, :n_components]
        # Unlike a matrix product, a fixed-order sum gives identical rows identical projections.
        return sum(map(np.multiply.outer, self.scaler.apply(x).T, axes))

    def transform(
        self, df: DataFrame, features: Sequence[str], n_components: int
    ) -> DataFrame:
        """Replace the feature columns with ``point``, their projection onto the top components."""
        passthrough_cols = [name for name in df.columns if name not in features]
        vectors = df.selectExpr(*passthrough_cols, f"{vector(features)} AS point")

        def project_batches(batches):
            for batch in filter(len, batches):
                points = self.project(to_matrix(batch["point"]), n_components)
                yield batch.set_column(
                    len(passthrough_cols), "point", to_vectors(points)
                )

        return vectors.mapInArrow(project_batches, vectors.schema)

    def explained(self, n_components: int) -> float | None:
        """Return the cumulative explained variance ratio of the top ``n_components``."""
        total = self.eigenvalues.sum()
        return float(self.eigenvalues[:n_components].sum() / total) if total else None


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, mean and scatter matrix (the summed outer products of deviations from the mean).

    For a constant feature, the mean is exactly its value and the scatter is exactly 0.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> "Moments":
        mean = x[0] + (x - x[0]).mean(axis=0)
        deviations = x - mean
        return cls(len(x), mean, deviations.T @ deviations)

    @classmethod
    def union(cls, partials: Iterable["Moments"]) -> "Moments | None":
        partials = list(partials)
        return reduce(cls.merge, partials) if partials else None

    def merge(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(count, mean, self.scatter + other.scatter + between_scatter)

    def scaler(self) -> Scaler:
        std = np.sqrt(np.diag(self.scatter) / self.count)
        return Scaler(self.mean, np.where(std > 0, std, 1.0))

    def scaled(self, scaler: Scaler) -> "Moments":
        scatter = self.scatter / np.outer(scaler.scale, scaler.scale)
        return Moments(self.count, scaler.apply(self.mean), scatter)

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either feature is constant."""
        norms = np.sqrt(np.diag(self.scatter))
        norms = np.where(norms > 0, norms, np.nan)
        return np.clip(self.scatter / np.outer(norms, norms), -1.0, 1.0)

    def principal_components(self) -> PrincipalComponents:
        scaler = self.scaler()
        eigenvalues, axes = np.linalg.eigh(
            self.scaled(scaler).scatter / max(self.count - 1, 1)
        )
        eigenvalues = np.maximum(eigenvalues[::-1], 0.0)
        axes = axes[:, ::-1]
        magnitudes = np.abs(axes)
        largest_idx = (magnitudes >= magnitudes.max(axis=0) - 1e-12).argmax(axis=0)
        signs = np.sign(axes[largest_idx, np.arange(len(eigenvalues))])
        return PrincipalComponents(scaler, eigenvalues, axes * signs)


def grouped_moments(
    df: DataFrame, features: Sequence[str], group_expr: str
) -> dict[int, Moments]:
    """Compute moments for each value of the integer SQL expression ``group_expr``.

    ``df`` must be materialised and have no null features.
    """

    def check_group_limit(keys: Sequence[int]) -> Sequence[int]:
        if len(keys) > MAX_GROUPS:
            raise ValueError(f"Moments are kept for at most {MAX_GROUPS} groups.")
        return keys

    def summarize(batch: pa.RecordBatch) -> Summaries:
        groups = batch["group"].to_numpy()
        x = to_matrix(batch["x"])
        keys = check_group_limit(np.unique(groups))
        return ((int(key), astuple(Moments.of(x[groups == key]))) for key in keys)

    vectors = df.selectExpr(
        f"bigint({group_expr}) AS `group`", f"{vector(features)} AS x"
    )
    totals = reduce_batches(
        vectors,
        summarize,
        merge=lambda left, right: astuple(Moments(*left).merge(Moments(*right))),
        summary_bytes=MAX_GROUPS * 8 * len(features) ** 2,
        tasks_per_key=vectors.rdd.getNumPartitions(),
    )
    return {key: Moments(*totals[key]) for key in check_group_limit(sorted(totals))}


def feature_moments(df: DataFrame, features: Sequence[str]) -> Moments | None:
    """Return the moments of all rows, or None if ``df`` is empty."""
    return grouped_moments(df, features, "0").get(0)
