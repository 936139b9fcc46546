"""Product rankings and price outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import total
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import (
    SortedRows,
    row_number,
    running_sum,
    top_per_group,
)
from tillhouse.sources.scratch import materialize
from tillhouse.tables import TOTAL
from tillhouse.warehouse.views import filter_priced_sales

# Upper bounds for classes A and B, as cumulative percentages of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def rank_products_by_market(
    facts: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by net revenue per month and country, with their previous month's rank.

    To avoid fully sorting each market, the previous rank is computed by counting the products ranked
    at or above a top product in that month. Each product is compared with at most ``top_n`` others.
    """
    market_key = ["mes", "pais"]
    sort_key = F.struct((-F.col("revenue_neto")).alias("shortfall"), "stock_code")
    product_revenue = materialize(
        facts.groupBy(month_start("fecha_utc").alias("mes"), "pais", "producto_id")
        .agg(total("revenue_neto").alias("revenue_neto"))
        .join(products.select("producto_id", "stock_code"), "producto_id"),
        "standings",
    )
    top_products = top_per_group(
        product_revenue,
        market_key,
        [F.desc("revenue_neto"), "stock_code"],
        top_n,
        "posicion",
    )
    previous_month = product_revenue.select(
        F.add_months("mes", 1).alias("mes"),
        "pais",
        "producto_id",
        sort_key.alias("standing"),
    )
    peer_sort_keys = previous_month.select(
        *market_key, F.col("standing").alias("rival")
    )
    previous_ranks = (
        previous_month.join(top_products, [*market_key, "producto_id"], "left_semi")
        .transform(skew_join, peer_sort_keys, market_key)
        .where(F.col("rival") <= F.col("standing"))
        .groupBy(*market_key, "producto_id")
        .agg(F.count("*").cast("int").alias("posicion_anterior"))
    )
    return top_products.join(
        previous_ranks, [*market_key, "producto_id"], "left"
    ).select(*market_key, "posicion", "stock_code", "revenue_neto", "posicion_anterior")


def assign_abc_classes(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by gross revenue and assign ABC classes by the cumulative share of those ranked above."""
    gross = F.col("revenue_bruto")
    product_revenue = (
        facts.groupBy("producto_id")
        .agg(total(gross).alias("revenue_bruto"))
        .where(gross > 0)
        .join(products, "producto_id")
        .select("stock_code", gross)
    )
    ranking = SortedRows.of(product_revenue, [], [gross.desc(), "stock_code"])
    total_revenue = ranking.rows.agg(total(gross)).scalar()
    scaled_preceding_revenue = (F.col("acumulado") - gross) * 100
    product_class = (
        F.when(scaled_preceding_revenue < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return (
        ranking.with_running(posicion=row_number(), acumulado=running_sum(gross))
        .rows.select("stock_code", "posicion", gross, F.col("acumulado").cast(TOTAL))
        .withColumn("clase", product_class)
    )


def compute_median_prices(sales: DataFrame, min_sales: int) -> DataFrame:
    """Compute the exact lower median price of each product with at least ``min_sales`` sales.

    The median is derived from cumulative counts over a product's distinct prices. Spark's
    ``percentile`` would collect them all in one buffer and use floating-point arithmetic.
    """
    counts = sales.groupBy("producto_id", "precio_unitario").agg(
        F.count("*").alias("at_price")
    )
    prices = SortedRows.of(counts, ["producto_id"], ["precio_unitario"])
    sale_counts = prices.rows.groupBy("producto_id").agg(
        F.sum("at_price").alias("sales")
    )
    cumulative_count = F.col("up_to")
    count_below = F.col("up_to") - F.col("at_price")
    return (
        prices.with_running(up_to=running_sum(F.col("at_price")))
        .rows.transform(
            skew_join, sale_counts.where(F.col("sales") >= min_sales), ["producto_id"]
        )
        .where(
            (count_below * 2 < F.col("sales"))
            & (cumulative_count * 2 >= F.col("sales"))
        )
        .select("producto_id", F.col("precio_unitario").alias("precio_mediano"))
    )


def find_price_outliers(
    facts: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Return sales priced at least ``factor`` times above or below the product's median price."""
    sales = filter_priced_sales(facts).select(
        "transaccion_id", "producto_id", "precio_unitario"
    )
    price = F.col("precio_unitario")
    median = F.col("precio_mediano")
    is_high = price >= median * factor
    is_low = price * factor <= median
    return (
        skew_join(sales, compute_median_prices(sales, min_sales), ["producto_id"])
        .where(is_high | is_low)
        .select(
            *sales.columns,
            median,
            F.when(is_high, "alto").otherwise("bajo").alias("sentido")
        )
    )
