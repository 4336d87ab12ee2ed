"""Skew-resistant ranks and running sums that never send a whole group to one task.

A plain window function puts each group on a single task, which fails for skewed keys such as a
class label, a popular candidate or a logger that ran for weeks. Here rows are range-partitioned
into slices, each slice is scanned independently, and one summary row per slice propagates the
totals across slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tiltwise.session import broadcast_if_small, checkpoint

SLICE_COLUMN = "_slice"

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_global_index(
    df: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a global 0-based row number ordered by ``order_by``, which must have no ties."""
    ordered = checkpoint(
        df.orderBy(*map(F.expr, order_by)).selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE_COLUMN}",
            "monotonically_increasing_id() AS _serial",
        )
    )
    slice_stats = (
        ordered.groupBy(SLICE_COLUMN).agg(F.min("_serial"), count("*")).collect()
    )
    offsets, n_preceding = {}, 0
    for slice_id, first_serial, n_rows in sorted(slice_stats):
        offsets[slice_id] = n_preceding - first_serial
        n_preceding += n_rows
    lookup = ", ".join(
        f"{offsets.get(slice_id, 0)}L"
        for slice_id in range(max(offsets, default=0) + 1)
    )
    return ordered.selectExpr(
        *df.columns, f"_serial + array({lookup})[{SLICE_COLUMN}] AS {name}"
    )


@dataclass(frozen=True)
class SlicedGroups:
    """Groups of ``rows`` range-partitioned by ``keys`` and ``order`` into slices, one per task."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    n_slices: int
    is_partitioned: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: str) -> "SlicedGroups":
        """Range-partition ``df``. Keys must be non-null and ``order_by`` unique within a group.

        Spark picks the range boundaries by sampling, so the rows are checkpointed to pin them.
        """
        partitioned = df.repartitionByRange(*keys, F.expr(order_by))
        sliced = checkpoint(
            partitioned.selectExpr("*", f"spark_partition_id() AS {SLICE_COLUMN}")
        )
        return cls(sliced, tuple(keys), order_by, max(sliced.rdd.getNumPartitions(), 1))

    def where(self, condition: str) -> "SlicedGroups":
        return replace(self, rows=self.rows.where(condition))

    def scan(
        self,
        sums: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> "SlicedGroups":
        """Add window columns computed over whole groups from non-null SQL expressions.

        Each entry of ``sums`` adds ``<name>``, the inclusive running sum, and ``<name>_total``.
        Each entry of ``following`` adds the next row's value (``lead``), null for the last row.
        """
        sums, following = sums or {}, following or {}
        slice_window = (
            f"PARTITION BY {', '.join(self.keys)}, {SLICE_COLUMN} ORDER BY {self.order}"
        )
        # Hash partitioning could send several slices of one large group to the same task.
        df = (
            self.rows
            if self.is_partitioned
            else self.rows.repartitionById(self.n_slices, SLICE_COLUMN)
        )
        df = df.selectExpr(
            "*",
            *(
                f"sum({expr}) OVER ({slice_window} {_RUNNING_FRAME}) AS {name}"
                for name, expr in sums.items()
            ),
            *(
                f"sum({expr}) OVER ({slice_window} {_UNBOUNDED_FRAME}) AS {name}_total"
                for name, expr in sums.items()
            ),
            *(
                f"lead({expr}) OVER ({slice_window}) AS {name}"
                for name, expr in following.items()
            ),
        )
        if self.n_slices == 1:
            return replace(self, rows=df, is_partitioned=True)
        output_exprs = {name: f"coalesce({name}, _{name}_after)" for name in following}
        for name in sums:
            output_exprs[name] = f"{name} + coalesce(_{name}_before, 0)"
            output_exprs[f"{name}_total"] = f"coalesce(_{name}_overall, {name}_total)"
        joined = df.join(
            self._other_slices(sums, following), [*self.keys, SLICE_COLUMN], "left"
        )
        columns = (f"{output_exprs.get(name, name)} AS {name}" for name in df.columns)
        return replace(self, rows=joined.selectExpr(*columns), is_partitioned=True)

    def _other_slices(
        self, sums: Mapping[str, str], following: Mapping[str, str]
    ) -> DataFrame:
        """Compute the offsets, totals and lead values for groups that span multiple slices.

        Each slice contains at most two such groups.
        """
        group_window = f"PARTITION BY {', '.join(self.keys)} ORDER BY {SLICE_COLUMN}"
        agg_exprs = []
        window_exprs = [
            f"count(*) OVER ({group_window} {_UNBOUNDED_FRAME}) AS _n_parts"
        ]
        for name, expr in sums.items():
            agg_exprs.append(f"sum({expr}) AS _{name}")
            window_exprs.append(
                f"sum(_{name}) OVER ({group_window} {_RUNNING_FRAME}) - _{name} AS _{name}_before"
            )
            window_exprs.append(
                f"sum(_{name}) OVER ({group_window} {_UNBOUNDED_FRAME}) AS _{name}_overall"
            )
        for name, expr in following.items():
            agg_exprs.append(f"min_by({expr}, {self.order}) AS _{name}")
            window_exprs.append(f"lead(_{name}) OVER ({group_window}) AS _{name}_after")
        slice_summaries = self.rows.groupBy(*self.keys, SLICE_COLUMN).agg(
            *map(F.expr, agg_exprs)
        )
        split_groups = slice_summaries.selectExpr(
            *self.keys, SLICE_COLUMN, *window_exprs
        ).where("_n_parts > 1")
        return broadcast_if_small(split_groups, 2 * self.n_slices)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, name: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {name}"
    return df.selectExpr("*", rank_expr).where(f"{name} <= {n}")


def first_row_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
