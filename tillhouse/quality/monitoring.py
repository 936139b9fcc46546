"""Monitoring reports on past runs, built from the audit table and the reject log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.dates import parse_utc_timestamp
from tillhouse.functions.json_text import extract_json_fields, json_string
from tillhouse.functions.numbers import amount, exact_ratio, parse_quantity
from tillhouse.functions.ordering import max_struct
from tillhouse.operators.asof import asof_join
from tillhouse.operators.calendar import day_span, explode_days
from tillhouse.tables import DAY, LONG, TOTAL
from tillhouse.vocabulary import ERROR, GUEST, OK, UNPRICED_SALE
from tillhouse.warehouse.views import filter_priced_sales

NO_RUN = "SIN_CORRIDA"


def summarize_run_health(runs: DataFrame) -> DataFrame:
    """Summarize each job by day from its first to its last attempt, including days with no runs."""
    last_attempt = max_struct(
        "fecha_inicio",
        "auditoria_id",
        "estado",
        "filas_insertadas",
        "filas_validas",
        "filas_rechazadas",
    )
    daily_runs = runs.groupBy(
        "proceso", F.col("fecha_inicio").cast(DAY).alias("dia")
    ).agg(
        F.count("*").alias("intentos"),
        F.count_if(F.col("estado") == ERROR).alias("errores"),
        F.bool_or(F.col("estado") == OK).alias("succeeded"),
        last_attempt.alias("last"),
    )
    date_ranges = daily_runs.groupBy("proceso").agg(day_span("dia").alias("span"))
    calendar = date_ranges.select("proceso", explode_days(F.col("span")).alias("dia"))

    rate_type = DecimalType(18, 4)
    rejected = F.col("last.filas_rechazadas").cast(LONG)
    processed = rejected + F.col("last.filas_validas")
    reject_rate = F.when(processed == 0, 0).otherwise(
        exact_ratio(rejected, processed, rate_type)
    )
    last_success = F.max(F.when(F.col("succeeded"), F.col("dia"))).over(
        Window.partitionBy("proceso").orderBy("dia")
    )
    return calendar.join(daily_runs, ["proceso", "dia"], "left").select(
        "proceso",
        "dia",
        F.coalesce("intentos", F.lit(0)).alias("intentos"),
        F.coalesce("errores", F.lit(0)).alias("errores"),
        F.coalesce("last.estado", F.lit(NO_RUN)).alias("estado_final"),
        F.col("last.filas_insertadas").cast(LONG).alias("filas_insertadas"),
        reject_rate.cast(rate_type).alias("tasa_rechazo"),
        F.datediff("dia", last_success).alias("dias_sin_ok"),
    )


def summarize_rejects(reject_log: DataFrame) -> DataFrame:
    """Aggregate rejected rows by source, reason and the country in their payload."""
    units = F.col("units")
    return (
        _with_payload(reject_log, "country", "quantity", "customer_id")
        .withColumn("units", parse_quantity("quantity"))
        .groupBy("fuente", "motivo", F.col("country").alias("pais"))
        .agg(
            F.count("*").alias("rechazos"),
            F.coalesce(F.sum(units), F.lit(0)).alias("unidades"),
            F.count_if(units.isNull()).alias("sin_cantidad"),
            F.count_if(F.col("customer_id") == GUEST).alias("invitados"),
            F.max("fecha_carga").alias("ultima_carga"),
        )
    )


def value_unpriced_sales(
    reject_log: DataFrame, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Value each sale rejected as unpriced at the product's latest price as of the sale time."""
    unpriced_sales = (
        _with_payload(
            reject_log.where(F.col("motivo") == UNPRICED_SALE), "fecha_utc", "quantity"
        )
        .select(
            "rechazo_id",
            "stock_code",
            parse_utc_timestamp(F.col("fecha_utc")).alias("fecha_utc"),
            parse_quantity("quantity").alias("cantidad"),
        )
        .join(products.select("stock_code", "producto_id"), "stock_code", "left")
    )
    matched = asof_join(
        unpriced_sales,
        filter_priced_sales(facts).select(
            "producto_id", "fecha_utc", "transaccion_id", "precio_unitario"
        ),
        on=["producto_id"],
        time="fecha_utc",
        probe_id="rechazo_id",
        event_id="transaccion_id",
        name="sale",
    )
    reference_price = F.col("sale.precio_unitario")
    return matched.select(
        "rechazo_id",
        "stock_code",
        "fecha_utc",
        "cantidad",
        reference_price.alias("precio_referencia"),
        amount(F.col("cantidad"), reference_price, TOTAL).alias("valor_estimado"),
    )


def _with_payload(reject_log: DataFrame, *keys: str) -> DataFrame:
    parsed = reject_log.withColumn(
        "payload", extract_json_fields("payload_original", *keys)
    )
    return parsed.withColumns({key: json_string(F.col("payload")[key]) for key in keys})
