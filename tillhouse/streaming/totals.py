"""Running totals that are updated incrementally with each batch."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.store import TableStore, collect_partitions
from tillhouse.tables import Table


@dataclass(frozen=True)
class RunningTotals:
    """A table of sums per ``key``. Its ``derived`` columns are computed from those sums."""

    table: Table
    key: Sequence[str]
    derived: Mapping[str, Column] = field(default_factory=dict)

    def add(self, store: TableStore, increments_df: DataFrame) -> None:
        """Add the increments to the stored sums, overwriting only the affected partitions."""
        partitions = (
            collect_partitions(self.table, increments_df)
            if self.table.partition_by
            else None
        )
        existing_df = store.read(self.table, partitions).drop(*self.derived)
        sums = (
            F.sum(name).alias(name)
            for name in existing_df.columns
            if name not in self.key
        )
        totals_df = existing_df.unionByName(increments_df).groupBy(*self.key).agg(*sums)
        derived = (expr.alias(name) for name, expr in self.derived.items())
        store.overwrite(self.table, totals_df.select("*", *derived), partitions)
