"""Reconciliation of source deliveries against each other and against the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import LINE_KEY
from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import total
from tillhouse.tables import TOTAL
from tillhouse.vocabulary import DAILY, HISTORY
from tillhouse.warehouse.facts import UPDATABLE_COLUMNS

# The comparison key excludes the price so that price mismatches between sources are detected.
_ITEM_KEY = ("invoice_no", "stock_code", "quantity")
_COMPARED_COLUMNS = {
    "precio_distinto": "unit_price",
    "cliente_distinto": "customer_id",
    "fecha_distinta": "fecha_utc",
}


def compare_sources(lines: DataFrame) -> DataFrame:
    """Count, by month, the items missing from either source and those with mismatched values.

    Two sets of values differ if and only if some value appears in just one of them. Checking each
    value with grouping sets avoids collecting an item's values into an array.
    """
    in_history = F.col("in_history")
    in_daily = F.col("in_daily")
    grouping_sets = [[*_ITEM_KEY, column] for column in _COMPARED_COLUMNS.values()]
    value_presence = (
        lines.withColumn("mes", month_start("fecha_utc"))
        .groupingSets(grouping_sets, *_ITEM_KEY, *_COMPARED_COLUMNS.values())
        .agg(
            F.min("mes").alias("mes"),
            F.bool_or(F.col("fuente") == HISTORY).alias("in_history"),
            F.bool_or(F.col("fuente") == DAILY).alias("in_daily"),
            *(
                (F.grouping(column) == 0).alias(name)
                for name, column in _COMPARED_COLUMNS.items()
            ),
        )
    )
    items = value_presence.groupBy(*_ITEM_KEY).agg(
        F.min("mes").alias("mes"),
        F.bool_or(in_history).alias("in_history"),
        F.bool_or(in_daily).alias("in_daily"),
        *(
            F.bool_or(F.col(name) & (in_history != in_daily)).alias(name)
            for name in _COMPARED_COLUMNS
        ),
    )
    return items.groupBy("mes").agg(
        F.count_if(in_history & ~in_daily).alias("solo_historico"),
        F.count_if(in_daily & ~in_history).alias("solo_diario"),
        F.count_if(in_history & in_daily).alias("en_ambas"),
        *(
            F.count_if(in_history & in_daily & F.col(name)).alias(name)
            for name in _COMPARED_COLUMNS
        ),
    )


def arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Summarize arrival delays in days and count redelivered lines for each sale date."""
    delay_days = F.datediff("first_file", "fecha_dia")
    return (
        deliveries.groupBy(*LINE_KEY, "customer_id", "fecha_utc")
        .agg(
            F.min("fecha_dia").alias("fecha_dia"),
            F.min("fecha_archivo").alias("first_file"),
            F.max("fecha_archivo").alias("last_file"),
        )
        .where(F.col("fecha_dia").isNotNull())
        .groupBy("fecha_dia")
        .agg(
            F.count("*").alias("lineas"),
            F.count_if(delay_days <= 1).alias("a_tiempo"),
            F.count_if(delay_days.between(2, 7)).alias("hasta_7_dias"),
            F.count_if(delay_days > 7).alias("mas_de_7_dias"),
            F.max(delay_days).alias("retraso_max"),
            F.count_if(F.col("first_file") != F.col("last_file")).alias("reenviadas"),
        )
    )


def preview_load(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Dry-run the fact upsert, counting new, unchanged and updated rows by day without writing."""
    line, fact = F.col("line"), F.col("fact")
    values = F.struct(*UPDATABLE_COLUMNS)
    incoming = lines.select("natural_key", "fecha_dia", values).toDF(
        "key", "line_day", "line"
    )
    existing = facts.select("natural_key", "fecha_dia", values).toDF(
        "key", "fact_day", "fact"
    )
    day = F.when(line.isNotNull(), F.col("line_day")).otherwise(F.col("fact_day"))
    old_revenue = F.when(line.isNotNull(), fact["revenue_neto"])
    return (
        incoming.join(existing, "key", "full")
        .groupBy(day.alias("fecha_dia"))
        .agg(
            F.count_if(fact.isNull()).alias("solo_export"),
            F.count_if(line.isNull()).alias("solo_almacen"),
            F.count_if(line == fact).alias("iguales"),
            F.count_if(line != fact).alias("distintas"),
            (total(line["revenue_neto"]) - total(old_revenue))
            .cast(TOTAL)
            .alias("cambio_neto"),
        )
    )
