"""The sales detail and monthly revenue views, and fact filters shared across reports."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, timestamp_literal
from tillhouse.functions.numbers import revenue_totals
from tillhouse.sources.store import TableStore
from tillhouse.tables import CUSTOMERS, FACTS, IN_KEY_MONTH, LONG, PRODUCTS, REVENUES
from tillhouse.vocabulary import GUEST, RETURN, SALE

SALES_VIEW = "vw_ventas_detalle"
MONTHLY_VIEW = "vw_revenue_mensual"

DETAIL_COLUMNS = (
    "transaccion_id",
    "invoice_no",
    "customer_id",
    "es_invitado",
    "fecha_utc",
    "fecha_dia",
    "pais",
    "stock_code",
    "nombre",
    "categoria",
    "cantidad",
    "precio_unitario",
    *REVENUES,
    "tipo_linea",
    "fuente",
)

# The guest customer has about a quarter of all facts, so joins salt its key to avoid skew.
GUEST_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class Period:
    """A half-open range ``[start, end)`` of ``fecha_dia`` dates or ``fecha_utc`` timestamps."""

    start: date
    end: date

    def __post_init__(self) -> None:
        has_timezone = any(
            getattr(bound, "tzinfo", None) for bound in (self.start, self.end)
        )
        if has_timezone or type(self.start) is not type(self.end):
            raise ValueError("Give two days, or two UTC times without a zone.")

    @classmethod
    def month(cls, day: date, later: int = 0) -> Self:
        """Return the timestamp range of the month containing ``day``, offset by ``later`` months."""
        start_index = day.year * 12 + day.month - 1 + later
        return cls(
            *(
                datetime(index // 12, index % 12 + 1, 1)
                for index in (start_index, start_index + 1)
            )
        )

    def holds(self) -> Column:
        if isinstance(self.start, datetime):
            event_time = F.col("fecha_utc")
            return (event_time >= timestamp_literal(self.start)) & (
                event_time < timestamp_literal(self.end)
            )
        return (F.col("fecha_dia") >= self.start) & (F.col("fecha_dia") < self.end)

    def touches(self, month: str) -> bool:
        inclusive_end = self.end - (
            timedelta.resolution if isinstance(self.end, datetime) else timedelta(1)
        )
        return self.start.isoformat()[:7] <= month <= inclusive_end.isoformat()[:7]


def read_star_schema(warehouse: TableStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read facts, products and customers from the same warehouse snapshot."""
    return warehouse.read(FACTS), warehouse.read(PRODUCTS), warehouse.read(CUSTOMERS)


def read_star_schema_for_periods(
    warehouse: TableStore, periods: Iterable[Period]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like ``read_star_schema``, but filter facts to ``periods`` and prune other month partitions."""
    periods = list(periods)

    def should_read_partition(partition: dict[str, str]) -> bool:
        overlaps_period = any(
            period.touches(partition["periodo"]) for period in periods
        )
        return overlaps_period or partition.get("fechas") != IN_KEY_MONTH

    in_any_period = reduce(or_, (period.holds() for period in periods), F.lit(False))
    facts = warehouse.read_folders(FACTS, should_read_partition).where(in_any_period)
    return facts, warehouse.read(PRODUCTS), warehouse.read(CUSTOMERS)


def sales(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("tipo_linea") == SALE)


def filter_priced_sales(facts: DataFrame) -> DataFrame:
    return sales(facts).where(F.col("precio_unitario") > 0)


def filter_returns(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("tipo_linea") == RETURN)


def unit_totals() -> list[Column]:
    """Return aggregates for units sold and units returned, both positive, excluding adjustments."""
    line_type = F.col("tipo_linea")
    units = F.col("cantidad").cast(LONG)
    return [
        F.sum(F.when(line_type == SALE, units).otherwise(0)).alias("unidades_vendidas"),
        F.sum(F.when(line_type == RETURN, F.abs(units)).otherwise(0)).alias(
            "unidades_devueltas"
        ),
    ]


def of_identified(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep rows whose ``cliente_id`` matches a non-guest customer, and add ``customer_id``."""
    identified_customers = customers.where(~F.col("es_invitado")).select(
        "cliente_id", "customer_id"
    )
    return rows.join(identified_customers, "cliente_id")


def join_dimensions(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Inner join facts to their product and customer attributes, salting the guest key."""
    is_guest = F.col("customer_id") == GUEST
    guest_id = customers.where(is_guest).agg(F.min("cliente_id")).scalar()
    fact_salt = F.when(
        F.col("cliente_id") == guest_id,
        F.pmod(F.hash("transaccion_id"), GUEST_SALT_BUCKETS),
    )
    customer_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_guest, GUEST_SALT_BUCKETS - 1).otherwise(0))
    )
    salted_customers = customers.select(
        "cliente_id", "customer_id", "es_invitado", customer_salts.alias("_share")
    )
    product_attributes = products.select(
        "producto_id", "stock_code", "nombre", "categoria"
    )
    return (
        facts.join(product_attributes, "producto_id")
        .withColumn("_share", fact_salt.otherwise(0))
        .join(salted_customers, ["cliente_id", "_share"])
        .drop("_share")
    )


def build_sales_detail(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join facts to products and customers. ``pais`` comes from the fact, not the customer."""
    return join_dimensions(facts, products, customers).select(*DETAIL_COLUMNS)


def compute_monthly_revenue(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate the sales detail into revenue, document and line counts per calendar month."""
    return (
        build_sales_detail(facts, products, customers)
        .groupBy(month_start("fecha_utc").alias("mes"))
        .agg(
            *revenue_totals(),
            F.count_distinct("invoice_no").alias("cantidad_documentos"),
            F.count("*").alias("cantidad_lineas"),
        )
    )


def create_views(
    warehouse: TableStore, prefix: str = "", temporary: bool = False
) -> None:
    """Create both views in Spark's catalog, or as session-scoped views if ``temporary``.

    Once the warehouse is published, every later publish, from any job, points the views at its
    new snapshot. Use a ``prefix``, such as ``"shop."``, to namespace multiple warehouses.
    """
    create_clause = f"CREATE OR REPLACE {'TEMPORARY ' * temporary}VIEW {prefix}"
    facts, products, customers = (
        f"{{{table.name}}}" for table in (FACTS, PRODUCTS, CUSTOMERS)
    )
    columns = ", ".join(
        f"fact.{name}" if name in FACTS.columns else name for name in DETAIL_COLUMNS
    )
    guest_id = (
        f"(SELECT min(cliente_id) FROM {customers} WHERE customer_id = '{GUEST}')"
    )
    fact_salt = f"if(cliente_id = {guest_id}, pmod(hash(transaccion_id), {GUEST_SALT_BUCKETS}), 0)"
    customer_salts = f"explode(sequence(0, if(customer_id = '{GUEST}', {GUEST_SALT_BUCKETS - 1}, 0)))"
    warehouse.notes["view"] = f"""
        {create_clause}{SALES_VIEW} AS SELECT {columns}
        FROM (SELECT *, {fact_salt} AS share FROM {facts}) AS fact
        JOIN {products} USING (producto_id)
        JOIN (SELECT *, {customer_salts} AS share FROM {customers}) USING (cliente_id, share)
    """
    drop_temp_views(warehouse.spark, prefix)
    warehouse.point_view()
    revenue_sums = ", ".join(
        f"sum({name})::DECIMAL(28, 2) AS {name}" for name in REVENUES
    )
    warehouse.spark.sql(f"""
        {create_clause}{MONTHLY_VIEW} AS SELECT trunc(date(fecha_utc), 'month') AS mes, {revenue_sums},
            count(DISTINCT invoice_no) AS cantidad_documentos, count(*) AS cantidad_lineas
        FROM {prefix}{SALES_VIEW} GROUP BY mes
    """)


def drop_temp_views(spark: SparkSession, prefix: str = "") -> None:
    """Drop the session's temp views that would shadow the two catalog views."""
    for name in (MONTHLY_VIEW, SALES_VIEW):
        spark.catalog.dropTempView(prefix + name)


def register_temp_views(store: TableStore) -> None:
    """Register this snapshot's tables as temp views, plus both warehouse views if it has facts."""
    relations = {table.name: store.read(table) for table in store.tables}
    if FACTS in store:
        star_schema = read_star_schema(store)
        relations |= {
            SALES_VIEW: build_sales_detail(*star_schema),
            MONTHLY_VIEW: compute_monthly_revenue(*star_schema),
        }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
