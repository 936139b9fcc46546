"""Queries that run the business reports against a stored warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.reports import business
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.store import TableStore

# Column summed for each report's control total, which consumers use to verify completeness.
CONTROL_COLUMNS = {
    "report_monthly_net_sales": "revenue_neto",
    "report_category_returns": "revenue_bruto_total",
    "report_top_net_products": "revenue_neto_total",
    "report_top_return_rate": "unidades_devueltas",
    "report_country_tickets": "cantidad_lineas",
    "report_guests_vs_identified": "cantidad_lineas",
    "report_product_count": "total_codigos_unicos",
    "report_return_review": "revenue_devolucion",
}


def report_monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales, net of returns."""
    return business.compute_monthly_net_sales(DataFolder(spark, data_dir).facts)


def report_category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories ranked by gross revenue, with the percentage returned."""
    return business.compute_category_returns(_load_product_totals(spark, data_dir))


def report_top_net_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 10 products by net revenue."""
    return business.get_top_products_by_net_revenue(
        _load_product_totals(spark, data_dir)
    )


def report_top_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 10 products by unit return rate."""
    return business.get_top_products_by_return_rate(
        _load_product_totals(spark, data_dir)
    )


def report_country_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report countries ranked by invoice count, with average line and invoice value."""
    return business.compute_sales_by_country(DataFolder(spark, data_dir).facts)


def report_guests_vs_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales metrics for guests versus identified customers."""
    data = DataFolder(spark, data_dir)
    return business.compare_guest_and_identified_sales(data.facts, data.customers)


def report_products_without_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products that have no description."""
    return business.find_products_without_name(DataFolder(spark, data_dir).products)


def report_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of product codes."""
    return business.count_products(DataFolder(spark, data_dir).products)


def report_return_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 15 products by share of revenue returned, for the product team to review."""
    return business.get_top_products_by_returned_revenue_share(
        _load_product_totals(spark, data_dir)
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all nine reports as tables and return the row count and control total of each."""
    target = TableStore.temporary(spark, "reports")
    tables = business.publish_all(DataFolder(spark, data_dir).warehouse_copy(), target)
    control_totals = (
        target.read(table).agg(
            F.lit(table.name).alias("informe"),
            F.count("*").alias("filas"),
            total(CONTROL_COLUMNS.get(table.name, F.lit(0))).alias("total"),
        )
        for table in tables
    )
    return reduce(DataFrame.union, control_totals)


def _load_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return business.compute_product_totals(data.facts, data.products)
