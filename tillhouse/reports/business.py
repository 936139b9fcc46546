"""Business reports.

Facts are aggregated by product or invoice before joining to a dimension, which keeps the shuffle
small and avoids skew from best sellers. Rankings use the product code as the final sort key, so
ties are broken deterministically.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import exact_ratio, percentage, revenue_totals, total
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.tables import REVENUES, Table
from tillhouse.vocabulary import NO_DESCRIPTION
from tillhouse.warehouse import views


def compute_monthly_net_sales(facts: DataFrame) -> DataFrame:
    """Aggregate revenue by month. Returns count in the month of the return, not of the sale."""
    return (
        facts.groupBy(month_start("fecha_utc").alias("mes"))
        .agg(*revenue_totals())
        .orderBy("mes")
    )


def compute_product_totals(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue and units for each product with facts. Feeds the four product reports."""
    attributes = products.select("producto_id", "stock_code", "nombre", "categoria")
    totals = facts.groupBy("producto_id").agg(*revenue_totals(), *views.unit_totals())
    return attributes.join(totals, "producto_id")


def compute_category_returns(totals: DataFrame) -> DataFrame:
    """Compute gross revenue and the percentage returned for each category."""
    gross = F.col("revenue_bruto_total")
    returned = F.col("revenue_devolucion_total")
    return (
        totals.groupBy("categoria")
        .agg(
            total("revenue_bruto").alias("revenue_bruto_total"),
            total("revenue_devolucion").alias("revenue_devolucion_total"),
        )
        .withColumn("proporcion_devolucion_pct", percentage(returned, gross))
        .orderBy(gross.desc(), "categoria")
    )


def get_top_products_by_net_revenue(totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the products with the highest net revenue."""
    return (
        totals.select(
            "stock_code", "nombre", F.col("revenue_neto").alias("revenue_neto_total")
        )
        .orderBy(F.desc("revenue_neto_total"), "stock_code")
        .limit(limit)
    )


def get_top_products_by_return_rate(totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the products with the highest ratio of units returned to units sold."""
    sold = F.col("unidades_vendidas")
    returned = F.col("unidades_devueltas")
    return (
        totals.where(sold > 0)
        .select("stock_code", "nombre", sold, returned)
        .withColumn("tasa_devolucion_pct", percentage(returned, sold))
        .orderBy(F.desc("tasa_devolucion_pct"), "stock_code")
        .limit(limit)
    )


def compute_sales_by_country(facts: DataFrame) -> DataFrame:
    """Compute sales volume and average line and invoice value for each country."""
    gross = F.col("gross")
    invoice_count = F.col("cantidad_facturas")
    line_count = F.col("cantidad_lineas")
    return (
        _compute_sales_volume(_aggregate_invoices(facts, "pais"), "pais")
        .select(
            "pais",
            invoice_count,
            line_count,
            exact_ratio(gross, line_count).alias("ticket_promedio_por_linea"),
            exact_ratio(gross, invoice_count).alias("ticket_promedio_por_factura"),
        )
        .orderBy(invoice_count.desc(), "pais")
    )


def compare_guest_and_identified_sales(
    facts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare sales metrics for guests and identified customers."""
    guest_flags = customers.select("cliente_id", "es_invitado")
    invoices = _aggregate_invoices(facts, "cliente_id").join(guest_flags, "cliente_id")
    return _compute_sales_volume(invoices, "es_invitado").select(
        "es_invitado",
        "cantidad_facturas",
        "cantidad_lineas",
        exact_ratio(F.col("gross"), F.col("cantidad_lineas")).alias(
            "ticket_promedio_por_linea"
        ),
        F.col("net").alias("revenue_neto_total"),
    )


def find_products_without_name(products: DataFrame) -> DataFrame:
    """Return the products that have no description in any source."""
    unnamed_products = products.where(F.col("nombre") == NO_DESCRIPTION)
    return unnamed_products.select("stock_code", "nombre", "categoria").orderBy(
        "stock_code"
    )


def count_products(products: DataFrame) -> DataFrame:
    """Count all products, including those with no sales."""
    return products.agg(F.count("*").alias("total_codigos_unicos"))


def get_top_products_by_returned_revenue_share(
    totals: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top products by share of revenue returned, breaking ties by gross revenue."""
    gross = F.col("revenue_bruto")
    returned = F.col("revenue_devolucion")
    return (
        totals.where(gross > 0)
        .select("stock_code", "nombre", "categoria", *REVENUES)
        .withColumn("tasa_devolucion_revenue_pct", percentage(returned, gross))
        .orderBy(F.desc("tasa_devolucion_revenue_pct"), gross.desc(), "stock_code")
        .limit(limit)
    )


def publish_all(warehouse: TableStore, target: TableStore) -> list[Table]:
    """Compute all reports from a single warehouse snapshot and publish them together."""
    facts, products, customers = views.read_star_schema(warehouse)
    totals = materialize(compute_product_totals(facts, products), "totals")
    reports = {
        "report_monthly_net_sales": compute_monthly_net_sales(facts),
        "report_category_returns": compute_category_returns(totals),
        "report_top_net_products": get_top_products_by_net_revenue(totals),
        "report_top_return_rate": get_top_products_by_return_rate(totals),
        "report_country_tickets": compute_sales_by_country(facts),
        "report_guests_vs_identified": compare_guest_and_identified_sales(
            facts, customers
        ),
        "report_products_without_name": find_products_without_name(products),
        "report_product_count": count_products(products),
        "report_return_review": get_top_products_by_returned_revenue_share(totals),
    }
    tables = [Table(name, df.schema) for name, df in reports.items()]
    run_concurrently(
        target.spark, *(partial(target.overwrite, t, reports[t.name]) for t in tables)
    )
    target.notes["warehouse_version"] = warehouse.version
    target.publish()
    return tables


def _aggregate_invoices(facts: DataFrame, group_col: str) -> DataFrame:
    line_count = F.count("*").alias("lineas")
    return (
        views.sales(facts)
        .groupBy(group_col, "invoice_no")
        .agg(line_count, *revenue_totals())
    )


def _compute_sales_volume(invoices: DataFrame, group_col: str) -> DataFrame:
    """Aggregate sales by group. An invoice number that appears in two sources is counted once."""
    return invoices.groupBy(group_col).agg(
        F.count_distinct("invoice_no").alias("cantidad_facturas"),
        F.sum("lineas").alias("cantidad_lineas"),
        total("revenue_bruto").alias("gross"),
        total("revenue_neto").alias("net"),
    )
