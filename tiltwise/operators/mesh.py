"""Uniform 2D mesh grids for plotting decision regions."""

from pyspark.sql import DataFrame

from tiltwise.functions.scalars import double

# Tolerance that keeps the upper bound exclusive despite floating-point error.
_EPSILON = 1e-9


def mesh_points(planes: DataFrame, step: float, padding: float = 1.0) -> DataFrame:
    """Explode each row into the points of a mesh grid over ``low1..high1`` by ``low2..high2``.

    Each axis runs from ``low - padding`` (inclusive) to ``high + padding`` (exclusive). Points
    have grid indices ``i1`` and ``i2`` and coordinates ``x1`` and ``x2``.
    """

    def explode_axis(df: DataFrame, axis: int) -> DataFrame:
        width = f"high{axis} - low{axis} + {double(2 * padding)}"
        n_steps = f"int(ceil(({width}) / {double(step)} - {double(_EPSILON)}))"
        ticks = df.selectExpr("*", f"explode(sequence(0, {n_steps} - 1)) AS i{axis}")
        start = f"low{axis} - {double(padding)}"
        return ticks.selectExpr("*", f"{start} + i{axis} * {double(step)} AS x{axis}")

    # Repartition while the row count is still small, before the second explode multiplies it.
    parallelism = planes.sparkSession.sparkContext.defaultParallelism
    return explode_axis(explode_axis(planes, 1).repartition(parallelism, "i1"), 2)
