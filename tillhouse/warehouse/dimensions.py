"""Dimension upserts and surrogate key lookups."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.upsert import OnConflict, apply_updates, with_new_ids
from tillhouse.sources.store import TableStore
from tillhouse.tables import CUSTOMERS, MAX_LENGTHS, PRODUCTS, Table


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table, its business key and its attributes.

    A merge overwrites an existing row's attributes, except the ``curated`` ones, which are
    maintained externally.
    """

    table: Table
    key: str
    attributes: tuple[str, ...]
    curated: tuple[str, ...] = ()

    @property
    def overwritten(self) -> tuple[str, ...]:
        """The columns that a merge updates on a matched row."""
        updatable_columns = (
            name for name in self.attributes if name not in self.curated
        )
        return (*updatable_columns, "fecha_actualizacion")

    def stamped(self, source_df: DataFrame, now: datetime) -> DataFrame:
        """Select the key and attributes, and add creation and update timestamps but no id."""
        audit_columns = dict.fromkeys(
            ("fecha_creacion", "fecha_actualizacion"), timestamp_literal(now)
        )
        return source_df.select(self.key, *self.attributes).withColumns(audit_columns)

    def merge(
        self,
        warehouse: TableStore,
        source_df: DataFrame,
        now: datetime,
        on_conflict: OnConflict,
    ) -> None:
        """Insert new rows and apply ``on_conflict`` to matches, keeping ids and creation times."""
        existing_df = warehouse.read(self.table)
        incoming_df = self.stamped(source_df, now)
        unmatched_df = incoming_df.join(existing_df, self.key, "left_anti")
        inserts_df = with_new_ids(
            unmatched_df, self.table.id_column, warehouse.last_id(self.table)
        )
        if on_conflict == OnConflict.IGNORE:
            warehouse.append(self.table, inserts_df)
        else:
            updated_df = apply_updates(
                existing_df, incoming_df, self.key, self.overwritten
            )
            warehouse.overwrite(self.table, updated_df.unionByName(inserts_df))


CUSTOMER_DIMENSION = Dimension(CUSTOMERS, "customer_id", ("pais", "es_invitado"))


def build_product_dimension(keep_categories: bool) -> Dimension:
    """Build the product dimension definition.

    Exports have no category or active flag, so a merge resets both unless ``keep_categories``
    is set.
    """
    curated = ("categoria", "activo") if keep_categories else ()
    return Dimension(PRODUCTS, "stock_code", ("nombre", "categoria", "activo"), curated)


def prepare_products(products: DataFrame) -> DataFrame:
    """Drop staged products with empty or overlong codes and apply the dimension's column names."""
    has_valid_length = F.length("stock_code").between(1, MAX_LENGTHS["stock_code"])
    return products.where(has_valid_length).withColumnRenamed(
        "nombre_canonico", "nombre"
    )


def merge_products(
    warehouse: TableStore,
    products: DataFrame,
    now: datetime,
    on_conflict: OnConflict = OnConflict.UPDATE,
    keep_categories: bool = False,
) -> None:
    """Merge valid staged products into the dimension on ``stock_code``."""
    build_product_dimension(keep_categories).merge(
        warehouse, prepare_products(products), now, on_conflict
    )


def merge_customers(
    warehouse: TableStore,
    customers: DataFrame,
    now: datetime,
    on_conflict: OnConflict = OnConflict.UPDATE,
) -> None:
    """Merge staged customers on ``customer_id``. The guest row is updated like any other."""
    CUSTOMER_DIMENSION.merge(warehouse, customers, now, on_conflict)


def resolve_ids(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Look up ``producto_id`` and ``cliente_id``, and set ``resuelta`` if both were found.

    Dimensions grow with the data, so there is no broadcast hint. Spark broadcasts a dimension if
    its runtime size allows, and otherwise uses a shuffle join with skew handling.
    """
    is_resolved = F.col("producto_id").isNotNull() & F.col("cliente_id").isNotNull()
    return (
        lines.join(products.select("stock_code", "producto_id"), "stock_code", "left")
        .join(customers.select("customer_id", "cliente_id"), "customer_id", "left")
        .withColumn("resuelta", is_resolved)
    )
