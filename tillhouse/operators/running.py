"""Running totals and row numbers over groups of any size.

A window function sends an entire group to one task, which fails when the group covers much or all
of the table. Instead, rows are range-partitioned into slices of roughly equal size, regardless of
group boundaries. Each slice is aggregated independently, and a group that spans several slices
carries its subtotal over from one to the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

_SLICE = "_slice"
_WHOLE_TABLE = "_whole_table"
_FIRST_ROW = Window.unboundedPreceding


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` and a function to merge consecutive subtotals. Ignores nulls."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum that excludes the current row."""
    return replace(running_max(value), last_row=-1)


def row_number() -> RunningAggregate:
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class SortedRows:
    """Rows ordered within their groups and materialized in slices. ``order`` must have no ties."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
    ) -> Self:
        """Range-partition ``df`` and materialize it, so the sampled boundaries stay fixed."""
        sliced = df.repartitionByRange(*group, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        if not group:
            sliced = sliced.withColumn(_WHOLE_TABLE, F.lit(True))
            group = [_WHOLE_TABLE]
        return cls(materialize(sliced, "slices"), group, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _WHOLE_TABLE)

    def with_running(self, **aggs: RunningAggregate) -> Self:
        """Add a column per aggregate, computed over the current and preceding rows of the group."""
        window = Window.partitionBy(*self.group, _SLICE).orderBy(*self.order)
        slice_exprs = {
            name: agg.aggregate(agg.value).over(
                window.rowsBetween(_FIRST_ROW, agg.last_row)
            )
            for name, agg in aggs.items()
        }
        group_exprs = {
            n: agg.combine(F.col("_before")[n], F.col(n)) for n, agg in aggs.items()
        }
        # At most one row per slice, since only a slice's first group can start in an earlier one.
        carryover = F.broadcast(self._subtotals_before(aggs))
        aggregated = (
            self.sliced.withColumns(slice_exprs)
            .withColumn("_piece", F.struct(*self.group, _SLICE))
            .join(carryover, "_piece", "left")
            .withColumns(group_exprs)
            .drop("_piece", "_before")
        )
        return replace(self, sliced=aggregated)

    def _subtotals_before(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Return, for each slice of a group after its first, the subtotals of preceding slices."""
        window = Window.partitionBy(*self.group).orderBy(_SLICE)
        preceding = window.rowsBetween(_FIRST_ROW, -1)
        subtotals = (
            agg.aggregate(F.col(name)).over(preceding).alias(name)
            for name, agg in aggs.items()
        )
        return (
            self.sliced.groupBy(*self.group, _SLICE)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .withColumns(
                {
                    "_before": F.struct(*subtotals),
                    "_number": F.row_number().over(window),
                }
            )
            .where(F.col("_number") > 1)
            .select(F.struct(*self.group, _SLICE).alias("_piece"), "_before")
        )


def add_row_numbers(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return (
        SortedRows.of(df, group, order).with_running(**{output_col: row_number()}).rows
    )


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a task emits at most that many per group.
    """
    row_num = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(output_col, row_num).where(F.col(output_col) <= limit)
