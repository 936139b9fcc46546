"""Assign business categories to products from keywords or the catalog change feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.numbers import total
from tillhouse.functions.ordering import min_struct, max_struct, nulls_last
from tillhouse.functions.text import product_code, trimmed, words
from tillhouse.operators.rules import first_violated_rule
from tillhouse.session import run_concurrently
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.store import TableStore
from tillhouse.tables import CATALOG_FEED, LONG, PRODUCTS, TEXT, Table, extended, schema
from tillhouse.vocabulary import CATEGORIES, NO_CATEGORY, NO_DESCRIPTION

CATEGORY_DIMENSION = Table("dim_categoria", schema(categoria_id=LONG, categoria=TEXT))
QUARANTINED_ENTRIES = Table(
    "cuarentena_catalogo", extended(CATALOG_FEED.schema, motivo=TEXT)
)


def categorize(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """Categorize each product by the top-priority keyword in its name and count matched categories.

    A keyword is a phrase of whole words. Names are equi-joined to keywords on the phrase's first
    word, and only those candidate pairs are checked for the full phrase.
    """
    phrases = (
        keywords.dropna(subset="categoria")
        .select(words("palabra").alias("words"), "categoria", "prioridad")
        .withColumns({"word": F.get("words", 0), "palabra": F.array_join("words", " ")})
        .drop("words")
        .distinct()
    )
    name_tokens = (
        products.where(F.col("nombre") != NO_DESCRIPTION)
        .select("producto_id", words("nombre").alias("words"))
        .withColumn("name", F.array_join("words", " "))
        .select(
            "producto_id", "name", F.explode(F.array_distinct("words")).alias("word")
        )
    )
    matches = (
        name_tokens.join(phrases, "word")
        .where(_pad_with_spaces("name").contains(_pad_with_spaces("palabra")))
        .groupBy("producto_id")
        .agg(
            min_struct(*nulls_last("prioridad"), "categoria", "palabra").alias(
                "winner"
            ),
            F.count_distinct("categoria").cast("int").alias("candidatas"),
        )
    )
    return products.join(matches, "producto_id", "left").select(
        "stock_code",
        F.coalesce("winner.categoria", F.lit(NO_CATEGORY)).alias("categoria"),
        "winner.palabra",
        F.coalesce("candidatas", F.lit(0)).alias("candidatas"),
    )


def _pad_with_spaces(column_name: str) -> Column:
    return F.concat(F.lit(" "), column_name, F.lit(" "))


def apply_feed(warehouse: TableStore, feed: DataFrame, now: datetime) -> None:
    """Update each product's category and active flag from its latest valid feed entry.

    Invalid entries are quarantined. The feed never inserts products: a product is only created
    once it has been sold.
    """
    entries = _validate_entries(feed)
    is_valid = F.col("motivo").isNull()
    latest_entries = (
        entries.where(is_valid)
        .groupBy(F.col("code").alias("stock_code"))
        .agg(
            max_struct("fecha_cambio", "precedence", "activo", "spelling").alias(
                "entry"
            )
        )
    )
    category = F.coalesce("entry.spelling", "categoria")
    is_active = F.coalesce("entry.activo", "activo")
    has_changed = (category != F.col("categoria")) | (is_active != F.col("activo"))
    updated_at = F.when(has_changed, timestamp_literal(now)).otherwise(
        F.col("fecha_actualizacion")
    )
    updated_products = (
        warehouse.read(PRODUCTS)
        .join(latest_entries, "stock_code", "left")
        .withColumns(
            {
                "categoria": category,
                "activo": is_active,
                "fecha_actualizacion": updated_at,
            }
        )
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(PRODUCTS, updated_products),
        lambda: warehouse.overwrite(QUARANTINED_ENTRIES, entries.where(~is_valid)),
    )


def _validate_entries(feed: DataFrame) -> DataFrame:
    """Add the normalized code, canonical category (``spelling``) and reject reason to each entry.

    ``precedence`` breaks timestamp ties in favor of the alphabetically first category.
    """
    categories_desc = sorted(CATEGORIES, reverse=True)
    position = F.array_position(
        F.lit([category.lower() for category in categories_desc]),
        F.lower(trimmed("categoria")),
    )
    reason = first_violated_rule(
        {
            "stock_code_vacio": F.coalesce("code", F.lit("")) == "",
            "fecha_nula": F.col("fecha_cambio").isNull(),
            "categoria_desconocida": F.col("spelling").isNull(),
        }
    )
    return (
        feed.withColumns(
            {"code": product_code("stock_code"), "precedence": position.cast("int")}
        )
        .withColumn("spelling", F.get(F.lit(categories_desc), F.col("precedence") - 1))
        .withColumn("motivo", reason)
    )


def build_category_dimension(spark: SparkSession) -> DataFrame:
    """Build the category dimension, listing the default first so appends keep IDs stable."""
    rows = [
        {"categoria_id": category_id, "categoria": category}
        for category_id, category in enumerate((NO_CATEGORY, *CATEGORIES), start=1)
    ]
    return create_literal_df(spark, rows, CATEGORY_DIMENSION.schema)


def compute_category_distribution(
    categories: DataFrame, products: DataFrame, facts: DataFrame
) -> DataFrame:
    """Aggregate product counts, line counts and net revenue per category.

    Products with an unknown category count as uncategorized.
    """
    product_totals = facts.groupBy("producto_id").agg(
        F.count("*").alias("lineas"), total("revenue_neto").alias("revenue_neto")
    )
    category = F.col("categoria")
    category_totals = (
        products.join(product_totals, "producto_id", "left")
        .groupBy(
            F.when(category.isin(*CATEGORIES), category)
            .otherwise(NO_CATEGORY)
            .alias("categoria")
        )
        .agg(
            F.count("*").alias("productos"),
            F.count_if("activo").alias("activos"),
            F.sum("lineas").alias("lineas"),
            total("revenue_neto").alias("revenue_neto"),
        )
    )
    distribution = categories.join(category_totals, "categoria", "left").fillna(0)
    return distribution.select("categoria_id", *category_totals.columns)
