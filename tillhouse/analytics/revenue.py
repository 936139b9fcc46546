"""Revenue analytics: invoice headers, revenue cube, daily trend and monthly bridge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import INVOICE_KEY
from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import exact_ratio, revenue_totals, total
from tillhouse.functions.ordering import min_struct
from tillhouse.operators.calendar import day_span, explode_days
from tillhouse.tables import REVENUES, TOTAL
from tillhouse.warehouse.views import unit_totals


def build_invoice_headers(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per invoice, taking timestamp, customer and country from its first line."""
    first_line = min_struct("fecha_utc", "transaccion_id", "cliente_id", "pais")
    return (
        facts.groupBy(*INVOICE_KEY)
        .agg(
            first_line.alias("first"),
            F.count("*").alias("lineas"),
            F.count_distinct("producto_id").alias("productos"),
            F.sum("cantidad").alias("unidades"),
            *revenue_totals(),
        )
        .select(
            *INVOICE_KEY,
            "first.fecha_utc",
            "first.cliente_id",
            "first.pais",
            "lineas",
            "productos",
            "unidades",
            *REVENUES,
        )
    )


def cube(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute all subtotals by month, country and category; ``nivel`` is the grouping id bitmask.

    Lines are pre-aggregated by invoice, so far fewer rows are expanded into the eight grouping sets.
    """
    dimensions = ("mes", "pais", "categoria")
    return (
        facts.join(products.select("producto_id", "categoria"), "producto_id")
        .withColumn("mes", month_start("fecha_utc"))
        .groupBy(*dimensions, "invoice_no")
        .agg(*revenue_totals(), F.count("*").alias("lineas"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("nivel"),
            *revenue_totals(),
            F.count_distinct("invoice_no").alias("facturas"),
            F.sum("lineas").alias("lineas"),
        )
        .select("nivel", *dimensions, *REVENUES, "facturas", "lineas")
    )


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute daily net revenue per country with rolling 7-day, year-to-date and prior-year values.

    Each window partition has one row per calendar day, regardless of the country's fact count.
    """
    daily_revenue = facts.groupBy("pais", "fecha_dia").agg(
        total("revenue_neto").alias("revenue_neto")
    )
    date_spine = (
        facts.select("pais")
        .distinct()
        .withColumn("span", facts.agg(day_span("fecha_dia")).scalar())
        .select("pais", explode_days(F.col("span")).alias("fecha_dia"))
    )
    net = F.col("revenue_neto")
    country_window = Window.partitionBy("pais").orderBy("fecha_dia")
    ytd_window = Window.partitionBy("pais", F.year("fecha_dia")).orderBy("fecha_dia")
    return (
        date_spine.join(daily_revenue, ["pais", "fecha_dia"], "left")
        .withColumn("revenue_neto", F.coalesce(net, F.lit(0).cast(TOTAL)))
        .withColumns(
            {
                "neto_7_dias": F.sum(net)
                .over(country_window.rowsBetween(-6, 0))
                .cast(TOTAL),
                "neto_acumulado": F.sum(net).over(ytd_window).cast(TOTAL),
                "neto_hace_364_dias": F.lag(net, 52 * 7).over(country_window),
            }
        )
    )


def compute_monthly_bridge(facts: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in net revenue into additive components.

    For a product sold in both months, the volume effect is the change in units at the previous
    month's average price, and the price effect is the remaining change in gross revenue.
    """
    measures = dict(
        units="unidades_vendidas", gross="revenue_bruto", back="revenue_devolucion"
    )
    monthly_totals = facts.groupBy(
        "producto_id", month_start("fecha_utc").alias("own_month")
    ).agg(*unit_totals(), *revenue_totals())
    month_pairs = (
        monthly_totals.withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy("producto_id", F.add_months("own_month", "lag").alias("mes"))
        .agg(
            *(
                total(F.when(F.col("lag") == lag, F.col(column))).alias(
                    f"{name}_{suffix}"
                )
                for name, column in measures.items()
                for lag, suffix in enumerate(("now", "before"))
            )
        )
    )

    units = F.col("units_now")
    previous_units = F.col("units_before")
    gross_change = F.col("gross_now") - F.col("gross_before")
    returns_effect = F.col("back_before") - F.col("back_now")
    volume_effect = exact_ratio(
        (units - previous_units) * F.col("gross_before"), previous_units
    )
    is_new = previous_units == 0
    is_lost = (units == 0) & (previous_units != 0)
    components = {
        "cambio_neto": gross_change + returns_effect,
        "por_volumen": F.when(~is_new & ~is_lost, volume_effect),
        "por_precio": F.when(~is_new & ~is_lost, gross_change - volume_effect),
        "por_productos_nuevos": F.when(is_new, gross_change),
        "por_productos_perdidos": F.when(is_lost, gross_change),
        "por_devoluciones": returns_effect,
    }
    span = (
        facts.select(month_start("fecha_utc").alias("month"))
        .agg(day_span("month"))
        .scalar()
    )
    return (
        month_pairs.where(
            (F.col("mes") > span["first"]) & (F.col("mes") <= span["last"])
        )
        .groupBy("mes")
        .agg(*(total(component).alias(name) for name, component in components.items()))
    )
