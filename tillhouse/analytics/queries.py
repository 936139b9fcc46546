"""Entry points for running analytics queries against a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, products, returns, revenue, sketches
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.store import TableStore


def invoice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line-level facts into invoice headers."""
    return revenue.build_invoice_headers(DataFolder(spark, data_dir).facts)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, invoice counts and line counts by month, country and category, with all subtotals."""
    data = DataFolder(spark, data_dir)
    return revenue.cube(data.facts, data.products)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net revenue per country with rolling 7-day, year-to-date and prior-year values."""
    return revenue.compute_daily_trend(DataFolder(spark, data_dir).facts)


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly net revenue changes into volume, price, assortment and return effects."""
    return revenue.compute_monthly_bridge(DataFolder(spark, data_dir).facts)


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per month and country, with their previous month's rank."""
    data = DataFolder(spark, data_dir)
    return products.rank_products_by_market(data.facts, data.products)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by gross revenue and assign ABC classes."""
    data = DataFolder(spark, data_dir)
    return products.assign_abc_classes(data.facts, data.products)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose price is positive but likely a data entry error."""
    return products.find_price_outliers(DataFolder(spark, data_dir).facts)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score identified customers by recency, frequency and monetary value (RFM)."""
    data = DataFolder(spark, data_dir)
    return customers.compute_rfm_scores(data.facts, data.customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first purchase month."""
    data = DataFolder(spark, data_dir)
    return customers.compute_cohort_retention(data.facts, data.customers)


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an SCD Type 2 history of the countries each customer has purchased from."""
    data = DataFolder(spark, data_dir)
    return customers.build_country_history(data.facts, data.customers)


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return by an identified customer to its most likely original sale."""
    data = DataFolder(spark, data_dir)
    return returns.match_to_sales(data.facts, data.customers)


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that exceed the customer's remaining balance of purchased units."""
    data = DataFolder(spark, data_dir)
    return returns.find_excess_returns(data.facts, data.customers)


def return_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with significantly elevated return rates, with the cost of the excess returns."""
    data = DataFolder(spark, data_dir)
    return returns.find_return_rate_outliers(data.facts, data.products)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five baskets, with their lift."""
    data = DataFolder(spark, data_dir)
    return baskets.find_frequent_pairs(data.facts, data.products)


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of three or four products."""
    data = DataFolder(spark, data_dir)
    return baskets.find_frequent_itemsets(data.facts, data.products)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices, buyers and products per month and overall from stored sketches."""
    data = DataFolder(spark, data_dir)
    store = TableStore.temporary(spark, "sketches")
    monthly_sketches = sketches.build_monthly_sketches(data.facts, data.customers)
    store.overwrite(sketches.MONTHLY_SKETCHES, monthly_sketches)
    store.publish()
    return sketches.estimate_distinct_counts(store.read(sketches.MONTHLY_SKETCHES))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily count of identified customers with a purchase in the trailing 30 days."""
    data = DataFolder(spark, data_dir)
    return sketches.estimate_active_customers(data.facts, data.customers)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-country invoice value quantiles, which are robust to very large orders."""
    return sketches.estimate_ticket_quantiles(DataFolder(spark, data_dir).facts)
