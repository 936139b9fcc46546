"""Analysis of returns against customer purchase history and expected return rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.asof import asof_join
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import SortedRows, running_min, running_sum
from tillhouse.tables import LONG, PRICE
from tillhouse.vocabulary import RETURN, SALE
from tillhouse.warehouse.views import of_identified, filter_returns, sales

CUSTOMER_PRODUCT_KEY = ["cliente_id", "producto_id"]


def match_to_sales(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Match each return to the latest preceding sale for the same customer and product."""
    common_cols = [
        *CUSTOMER_PRODUCT_KEY,
        "fecha_utc",
        "fecha_dia",
        "transaccion_id",
        "precio_unitario",
    ]
    matched = asof_join(
        of_identified(filter_returns(facts), customers).select(common_cols),
        sales(facts).select(*common_cols, "invoice_no"),
        on=CUSTOMER_PRODUCT_KEY,
        time="fecha_utc",
        probe_id="transaccion_id",
        event_id="transaccion_id",
        name="sale",
    )
    price_change = F.col("precio_unitario") - F.col("sale.precio_unitario")
    return matched.select(
        F.col("transaccion_id").alias("devolucion_id"),
        F.col("sale.transaccion_id").alias("venta_id"),
        F.col("sale.invoice_no").alias("factura_venta"),
        F.datediff("fecha_dia", "sale.fecha_dia").alias("dias"),
        price_change.cast(PRICE).alias("diferencia_precio"),
    )


def find_excess_returns(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Find returns that exceed the customer's balance of purchased units, floored at zero.

    The floored balance equals the unclamped running sum minus its lowest negative value so far.
    Both are running aggregates, so there is no need to iterate over each customer's lines.
    """
    is_return = F.col("tipo_linea") == RETURN
    units = F.abs(F.col("cantidad").cast(LONG))
    return_keys = of_identified(
        filter_returns(facts).select(CUSTOMER_PRODUCT_KEY).distinct(), customers
    )
    movements = (
        facts.where(F.col("tipo_linea").isin(SALE, RETURN))
        .transform(skew_join, return_keys, CUSTOMER_PRODUCT_KEY, "left_semi")
        .select(
            *CUSTOMER_PRODUCT_KEY,
            "fecha_utc",
            is_return.alias("is_return"),
            "transaccion_id",
            F.when(is_return, -units).otherwise(units).alias("change"),
        )
    )
    previous_sum = F.col("plain_sum") - F.col("change")
    balance = previous_sum - F.col("lowest_before")
    returned_units = -F.col("change")
    return (
        SortedRows.of(
            movements,
            CUSTOMER_PRODUCT_KEY,
            ["fecha_utc", "is_return", "transaccion_id"],
        )
        .with_running(plain_sum=running_sum(F.col("change")))
        .with_running(lowest_before=running_min(previous_sum))
        .rows.where(returned_units > balance)
        .select(
            "transaccion_id",
            *CUSTOMER_PRODUCT_KEY,
            balance.alias("unidades_en_poder"),
            returned_units.alias("unidades_devueltas"),
            (returned_units - balance).alias("exceso"),
        )
    )


def find_return_rate_outliers(
    facts: DataFrame, products: DataFrame, min_score: float = 3
) -> DataFrame:
    """Find products whose return rate is significantly higher than their category's.

    A raw return rate would rank products with one sale and one return first. Instead, returns are
    modeled as a Poisson count, and ``puntaje`` is an approximate z-score against the expected
    count. ``revenue_en_exceso`` values the excess returns at the product's average refund.
    """
    line_type = F.col("tipo_linea")
    observed = F.col("devoluciones")
    expected = F.col("esperadas")
    counts = (
        facts.groupBy("producto_id")
        .agg(
            F.count_if(line_type == SALE).alias("ventas"),
            F.count_if(line_type == RETURN).alias("devoluciones"),
            total("revenue_devolucion").alias("refunded"),
        )
        .where(F.col("ventas") > 0)
        .join(products, "producto_id")
    )
    category_rates = counts.groupBy("categoria").agg(
        (F.sum(observed) / F.sum("ventas")).alias("rate")
    )
    excess_refunds = F.try_divide(F.col("refunded") * (observed - expected), observed)
    return (
        skew_join(counts, category_rates, ["categoria"])
        .withColumn("esperadas", F.col("ventas") * F.col("rate"))
        .select(
            "stock_code",
            "nombre",
            "categoria",
            "ventas",
            observed,
            expected,
            (2 * (F.sqrt(observed) - F.sqrt(expected))).alias("puntaje"),
            excess_refunds.alias("revenue_en_exceso"),
        )
        .where(F.col("puntaje") >= min_score)
    )
