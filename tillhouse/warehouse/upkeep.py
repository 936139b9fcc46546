"""Warehouse maintenance: deduplicate facts and refresh derived tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import total
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore, collect_partitions
from tillhouse.tables import DAY, FACTS, LONG, REVENUES, TOTAL, Table, extended, schema
from tillhouse.vocabulary import DAILY, HISTORY
from tillhouse.warehouse import views

FACTS_BY_MONTH = Table(
    "fact_por_mes",
    extended(FACTS.schema, mes=DAY),
    partition_by={"fuente": "fuente", "mes": "mes"},
)
MONTHLY_REVENUE = Table(
    "revenue_mensual",
    schema(
        mes=DAY,
        **dict.fromkeys(REVENUES, TOTAL),
        cantidad_documentos=LONG,
        cantidad_lineas=LONG,
    ),
    partition_by={"mes": "mes"},
)

_DUPLICATE_LINE_KEY = ["invoice_no", "producto_id", "cantidad", "precio_unitario"]


def find_superseded_facts(facts: DataFrame) -> DataFrame:
    """Return daily facts that are duplicated in the historical source.

    Both copies get loaded because the source is part of the natural key.
    """
    historical_df = (
        facts.where(F.col("fuente") == HISTORY)
        .groupBy(_DUPLICATE_LINE_KEY)
        .agg(F.min("transaccion_id").alias("reemplazada_por"))
    )
    return (
        facts.where(F.col("fuente") == DAILY)
        .transform(skew_join, historical_df, _DUPLICATE_LINE_KEY)
        .select(
            "transaccion_id",
            "natural_key",
            "fecha_dia",
            "revenue_neto",
            "reemplazada_por",
        )
    )


def retire_superseded(warehouse: TableStore) -> DataFrame:
    """Delete and return superseded facts, rewriting only the affected month partitions."""
    superseded_df = materialize(find_superseded_facts(warehouse.read(FACTS)), "retired")
    if months := collect_partitions(FACTS, superseded_df):
        remaining_df = warehouse.read(FACTS, months).join(
            superseded_df, "transaccion_id", "left_anti"
        )
        warehouse.overwrite(FACTS, remaining_df, months)
    return superseded_df


def write_facts_by_month(store: TableStore, facts: DataFrame) -> None:
    """Write a copy of the facts partitioned by source and month to enable partition pruning."""
    store.overwrite(FACTS_BY_MONTH, facts.withColumn("mes", month_start("fecha_utc")))


def describe_partitions(facts_by_month: DataFrame) -> DataFrame:
    """Return the line count, timestamp range, id range and net revenue of each partition."""
    return facts_by_month.groupBy("fuente", "mes").agg(
        F.count("*").alias("lineas"),
        F.min("fecha_utc").alias("primera"),
        F.max("fecha_utc").alias("ultima"),
        F.min("transaccion_id").alias("id_min"),
        F.max("transaccion_id").alias("id_max"),
        total("revenue_neto").alias("revenue_neto"),
    )


def find_affected_months(warehouse: TableStore, lines: DataFrame) -> list[date]:
    """Return the calendar months of the stored facts that match ``lines`` on natural key."""
    facts = warehouse.read(FACTS, collect_partitions(FACTS, lines))
    months_df = (
        facts.join(lines, "natural_key", "left_semi")
        .select(month_start("fecha_utc"))
        .distinct()
    )
    return sorted(month for (month,) in months_df.collect())


def store_monthly_revenue(warehouse: TableStore) -> None:
    """Materialize the monthly revenue view as a table."""
    warehouse.overwrite(
        MONTHLY_REVENUE,
        views.compute_monthly_revenue(*views.read_star_schema(warehouse)),
    )


def recompute_months(warehouse: TableStore, months: Collection[date]) -> None:
    """Fully recompute the stored revenue for ``months``, since distinct counts aren't additive."""
    recomputed_df = views.compute_monthly_revenue(
        *views.read_star_schema_for_periods(warehouse, map(views.Period.month, months))
    )
    warehouse.overwrite(
        MONTHLY_REVENUE, recomputed_df, [month.isoformat() for month in months]
    )
