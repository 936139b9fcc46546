"""Approximate non-additive metrics (distinct counts, quantiles) using fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import INVOICE_KEY
from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import total
from tillhouse.operators.calendar import day_span, explode_days
from tillhouse.tables import BYTES, DAY, LONG, TEXT, Table, schema
from tillhouse.warehouse.views import of_identified, sales

# HyperLogLog with 2**14 registers: at most 16 kB per sketch, with a standard error below 1%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ACTIVE_WINDOW_DAYS = 30

_SKETCH_COLUMNS = ("facturas", "clientes", "productos")
MONTHLY_SKETCHES = Table(
    "resumen_mensual",
    schema(mes=DAY, lineas=LONG, **dict.fromkeys(_SKETCH_COLUMNS, BYTES)),
)


def _hll_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def build_monthly_sketches(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of invoices, non-guest buyers and products per sales month."""
    return (
        sales(facts)
        .join(customers.select("cliente_id", "es_invitado"), "cliente_id")
        .groupBy(month_start("fecha_utc").alias("mes"))
        .agg(
            F.count("*").alias("lineas"),
            _hll_sketch("invoice_no").alias("facturas"),
            _hll_sketch(F.when(~F.col("es_invitado"), F.col("cliente_id"))).alias(
                "clientes"
            ),
            _hll_sketch("producto_id").alias("productos"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month and across all the given months."""
    month = F.substring(F.col("mes").cast(TEXT), 1, len("yyyy-MM"))
    aggregations = [
        F.coalesce(F.sum("lineas"), F.lit(0)).alias("lineas"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ),
    ]
    monthly_counts = sketches.groupBy(month.alias("periodo")).agg(*aggregations)
    return monthly_counts.union(sketches.agg(F.lit("total"), *aggregations))


def estimate_active_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Count sale lines and estimate distinct buyers over each day's trailing 30-day window.

    Guests are excluded. Facts are pre-aggregated into one sketch per day, so only the sketches
    are exploded into 30 windows each.
    """
    day = F.col("fecha_dia")
    daily_customer_sales = (
        sales(facts).groupBy("cliente_id", day).agg(F.count("*").alias("lines"))
    )
    rolling_counts = (
        of_identified(daily_customer_sales, customers)
        .groupBy(day)
        .agg(F.sum("lines").alias("lines"), _hll_sketch("cliente_id").alias("buyers"))
        .withColumn(
            "fecha_dia",
            F.explode(F.sequence(day, F.date_add(day, ACTIVE_WINDOW_DAYS - 1))),
        )
        .groupBy(day)
        .agg(
            F.sum("lines").alias("lineas_30_dias"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("clientes_30_dias"),
        )
    )
    date_range = facts.agg(day_span("fecha_dia").alias("span"))
    calendar = date_range.select(explode_days(F.col("span")).alias("fecha_dia"))
    return calendar.join(rolling_counts, "fecha_dia", "left").fillna(0)


def estimate_ticket_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of invoice value per country."""
    quantiles = F.percentile_approx(
        "ticket", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales(facts)
        .groupBy("pais", *INVOICE_KEY)
        .agg(total("revenue_bruto").alias("ticket"))
        .groupBy("pais")
        .agg(
            F.count("*").alias("facturas"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
