"""k-nearest-neighbours classification with uniform weights in principal component space."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiltwise.models.base import Detector, Fit, Fitted, TrainingSet
from tiltwise.operators.batches import to_matrix, to_vectors, repartition_if_small
from tiltwise.operators.neighbours import REGION_ROWS, NeighbourIndex
from tiltwise.session import checkpoint, checkpoint_and_release, union_all

# Feature spaces are evaluated in batches of up to this many training and query points in total.
WAVE_POINTS = 4_000_000


@dataclass(frozen=True)
class NearestNeighbours(Detector):
    """k-NN detector. ``p`` is 1 for Manhattan and 2 for Euclidean distance. Ties predict no fall.

    ``region_rows`` is the number of training rows searched per task; it does not affect results.
    """

    k: int
    p: int = 2
    n_components: int = 15
    region_rows: int = REGION_ROWS

    @staticmethod
    def fit_many(training: TrainingSet, fits: Sequence[Fit]) -> "FittedNeighbours":
        return FittedNeighbours(training, fits)


class _FeatureSpace(NamedTuple):
    """Identifies a PCA projection, shared by fits that differ only in k and distance metric."""

    held_out: frozenset[int]
    n_components: int


def vote_share_sql(k: int | str) -> str:
    """Return SQL for the fraction of falls among a row's first ``k`` ``neighbours``."""
    return f"size(array_remove(slice(neighbours.label, 1, {k}), 0)) / least({k}, size(neighbours))"


class FittedNeighbours(Fitted):
    """Trained k-NN models whose predictions include ``probability`` and ``kth_distance``.

    ``components`` maps each fit's ``held_out`` folds to the principal components of the remaining
    rows. A training row counts as one of its own neighbours.
    """

    def __init__(self, training: TrainingSet, fits: Sequence[Fit]):
        super().__init__(training, fits)
        spaces = [
            _FeatureSpace(fit.held_out, fit.detector.n_components) for fit in fits
        ]
        self._spaces = list(dict.fromkeys(spaces))
        self._votes = [
            (self._spaces.index(space), fit.detector.p, fit.detector.k)
            for space, fit in zip(spaces, fits)
        ]
        self.components = {
            held_out: training.moments(held_out).principal_components()
            for held_out in {fit.held_out for fit in fits}
        }

    def examples(self) -> DataFrame:
        """Return the projected training rows for each feature ``space``."""
        return self._points(
            repartition_if_small(self.training.vectors()), held_out=False
        )

    @cached_property
    def _index(self) -> NeighbourIndex:
        return self._new_index(checkpoint)

    def _new_index(self, keep: Callable) -> NeighbourIndex:
        region_rows = min(fit.detector.region_rows for fit in self.fits)
        max_k = max(k for *_, k in self._votes)
        n_spaces = len(self._spaces)
        return NeighbourIndex(self.examples(), max_k, n_spaces, region_rows, keep=keep)

    def _tally(self, rows: DataFrame, held_out_only: bool) -> DataFrame:
        """Count predictions in batches of spaces, keeping one batch's neighbour lists at a time."""
        n_queries = rows.count() // (len(self.training.folds()) if held_out_only else 1)
        n_points = self.training.count() + n_queries * len(
            {p for _, p, _ in self._votes}
        )
        space_batches = list(
            batched(range(len(self._spaces)), max(WAVE_POINTS // n_points, 1))
        )
        if len(space_batches) == 1:
            return super()._tally(rows, held_out_only)
        count_dfs = []
        for space_ids in space_batches:
            fits = [
                fit
                for fit, (space_id, *_) in zip(self.fits, self._votes)
                if space_id in space_ids
            ]
            count_batch = partial(
                FittedNeighbours(self.training, fits)._count, rows, held_out_only
            )
            count_dfs.append(checkpoint_and_release(count_batch))
        return union_all(count_dfs)

    def _count(self, rows: DataFrame, held_out_only: bool, keep: Callable) -> DataFrame:
        predictions = self._vote(self._new_index(keep), rows, held_out_only)
        grouped = predictions.groupBy(
            "candidate", "fold", "row_fold", "held_out", "label", "prediction"
        )
        return grouped.count().withColumnRenamed("count", "n")

    def _predict(self, rows: DataFrame, held_out_only: bool) -> DataFrame:
        return self._vote(self._index, rows, held_out_only)

    def _vote(
        self, index: NeighbourIndex, rows: DataFrame, held_out_only: bool
    ) -> DataFrame:
        query_df = self._points(rows, held_out=True if held_out_only else None)
        powers_sql = ", ".join(sorted({str(p) for _, p, _ in self._votes}))
        neighbours_df = index.search(
            query_df.selectExpr("*", f"explode(array({powers_sql})) AS p")
        )
        return (
            self._tagged(
                neighbours_df, ["space", "p"], "space int, p int, k int", self._votes
            )
            .selectExpr(
                "*",
                f"{vote_share_sql('k')} AS probability",
                "element_at(neighbours, least(k, size(neighbours))).distance AS kth_distance",
            )
            .selectExpr(
                "*", "probability AS score", "int(probability > 0.5) AS prediction"
            )
            .drop("neighbours", "k")
        )

    def _points(self, rows: DataFrame, held_out: bool | None) -> DataFrame:
        """Project rows into each feature space.

        ``held_out`` selects the space's held-out rows (True), training rows (False) or all (None).
        """
        return rows.mapInArrow(
            partial(
                _project_batches,
                spaces=self._spaces,
                components=self.components,
                held_out=held_out,
            ),
            "recording_id bigint, label int, row_fold int, space int, point array<double>",
        )


def _project_batches(
    batches: Iterator[pa.RecordBatch],
    *,
    spaces: list[_FeatureSpace],
    components: dict,
    held_out: bool | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = batch["row_fold"].to_numpy()
        for space_id, space in enumerate(spaces):
            rows = batch
            if held_out is not None:
                rows = batch.filter(np.isin(folds, [*space.held_out]) == held_out)
            if len(rows):
                points = components[space.held_out].project(
                    to_matrix(rows["x"]), space.n_components
                )
                space_ids = pa.array(np.full(len(rows), space_id, np.int32))
                output_batch = rows.drop_columns("x").append_column("space", space_ids)
                yield output_batch.append_column("point", to_vectors(points))
