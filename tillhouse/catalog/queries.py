"""Query entry points for the product catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog import categories, families
from tillhouse.cleaning.queries import normalize_lines
from tillhouse.functions.dates import utc_now
from tillhouse.sources.folder import DataFolder
from tillhouse.tables import CATALOG_FEED, KEYWORDS, PRODUCTS


def categorize_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each product from the keywords in its name."""
    data = DataFolder(spark, data_dir)
    return categories.categorize(data.products, data.read(KEYWORDS))


def apply_catalog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catalog feed and return all products, flagging those that changed."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    categories.apply_feed(warehouse, data.read(CATALOG_FEED), utc_now())
    warehouse.publish()
    state = F.struct("categoria", "activo")
    return (
        warehouse.read(PRODUCTS)
        .join(data.products.select("producto_id", state.alias("before")), "producto_id")
        .withColumn("cambiado", state != F.col("before"))
        .select("producto_id", "stock_code", "categoria", "activo", "cambiado")
    )


def build_dim_categoria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension and return the product and revenue distribution by category."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    warehouse.overwrite(
        categories.CATEGORY_DIMENSION, categories.build_category_dimension(spark)
    )
    warehouse.publish()
    dimension = warehouse.read(categories.CATEGORY_DIMENSION)
    return categories.compute_category_distribution(
        dimension, data.products, data.facts
    )


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sold stock code to its family of codes linked by shared descriptions."""
    return families.find_code_families(normalize_lines(spark, data_dir))
