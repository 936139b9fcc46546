"""Read exports and a stored warehouse from a directory of ``NAME.parquet`` tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import exports
from tillhouse.sources.exports import DAILY_LAYOUT, HISTORY_LAYOUT, Export
from tillhouse.sources.store import TableStore
from tillhouse.tables import CUSTOMERS, FACTS, PRODUCTS, WAREHOUSE_TABLES, Table


@dataclass(frozen=True)
class DataFolder:
    """Read-only input directory for the predefined queries.

    The location may also be a warehouse root, in which case its published tables are used.
    """

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    @cached_property
    def _published(self) -> TableStore:
        return TableStore(self.spark, self.location)

    def read(self, table: Table) -> DataFrame:
        if table in self._published:
            return self._published.read(self._published.declared(table))
        return self.spark.read.schema(table.schema).parquet(self.path(table.name))

    @property
    def facts(self) -> DataFrame:
        return self.read(FACTS)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def daily_export(self) -> Export:
        return Export(DAILY_LAYOUT, (self.path("raw_diario"),), "parquet")

    @property
    def history_export(self) -> Export:
        paths = self.path("raw_historico_a"), self.path("raw_historico_b")
        return Export(HISTORY_LAYOUT, paths, "parquet")

    @property
    def exports(self) -> tuple[Export, Export]:
        return self.daily_export, self.history_export

    @property
    def raw_rows(self) -> DataFrame:
        """All exports as raw strings."""
        return exports.read_exports(self.spark, self.exports)

    @property
    def typed_rows(self) -> DataFrame:
        """All exports in the common schema."""
        return exports.typed(self.raw_rows)

    @property
    def deliveries(self) -> DataFrame:
        """The daily export in the common schema, with each row's ``fecha_archivo``."""
        df = self.spark.read.schema(exports.DELIVERY_SCHEMA).parquet(
            *self.daily_export.paths
        )
        return exports.typed(exports.standardize_columns(df, DAILY_LAYOUT))

    def warehouse_copy(self, filed: bool = False) -> TableStore:
        """Create a temporary shallow clone of the stored warehouse that references its data files.

        With ``filed``, facts stored as plain Parquet are first rewritten, partitioned by month.
        """
        warehouse = TableStore.temporary(self.spark, "warehouse")
        for table in WAREHOUSE_TABLES:
            if table in self._published:
                warehouse.borrow(table, self._published)
            elif filed and table == FACTS:
                warehouse.append(table, self.facts)
            else:
                warehouse.adopt(table, self.path(table.name))
        warehouse.publish()
        return warehouse
