"""Market basket analysis. A basket is the set of products sold on one invoice."""

from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import ceil
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import INVOICE_KEY
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.warehouse.views import sales

MIN_PAIR_SUPPORT = 5

# Minimum bundle support is the basket count divided by this divisor, capped at the ceiling.
BUNDLE_SUPPORT_DIVISOR = 2000
BUNDLE_SUPPORT_CEILING = 50


@dataclass(frozen=True)
class Baskets:
    """The basket ``count`` and the basket ``contents`` as (basket, size, item) rows."""

    count: int
    contents: DataFrame

    @classmethod
    def of(cls, facts: DataFrame) -> Self:
        """Build baskets with surrogate ids, so later joins shuffle an integer instead of two strings."""
        items = (
            sales(facts)
            .select(*INVOICE_KEY, F.col("producto_id").alias("item"))
            .distinct()
        )
        sizes = items.groupBy(*INVOICE_KEY).agg(F.count("*").alias("size"))
        with_ids = sizes.withColumn("basket", F.monotonically_increasing_id())
        baskets, metrics = materialize_with_metrics(
            with_ids, "baskets", count=F.count("*")
        )
        contents = items.join(baskets, list(INVOICE_KEY)).drop(*INVOICE_KEY)
        return cls(metrics["count"], materialize(contents, "contents"))


def find_frequent_pairs(
    facts: DataFrame, products: DataFrame, min_support: int = MIN_PAIR_SUPPORT
) -> DataFrame:
    """Return frequent product pairs with their lift, the ratio of observed to expected co-occurrence."""
    baskets = Baskets.of(facts)
    item_support = (
        baskets.contents.groupBy(F.col("item").alias("producto_id"))
        .agg(F.count("*").alias("cestas"))
        .join(products, "producto_id")
        .select("producto_id", F.struct("stock_code", "cestas"))
    )
    pairs = _with_sorted_labels(
        next(frequent_itemsets(baskets.contents, min_support)), item_support
    )
    first = F.col("members")[0]
    second = F.col("members")[1]
    support_product = first["cestas"].cast("double") * second["cestas"]
    return pairs.select(
        first["stock_code"].alias("codigo_a"),
        second["stock_code"].alias("codigo_b"),
        "cestas",
        first["cestas"].alias("cestas_a"),
        second["cestas"].alias("cestas_b"),
        (F.col("cestas") * float(baskets.count) / support_product).alias("lift"),
    )


def find_frequent_itemsets(
    facts: DataFrame, products: DataFrame, min_size: int = 3, max_size: int = 4
) -> DataFrame:
    """Return frequent itemsets of ``min_size`` to ``max_size`` products with their support counts."""
    baskets = Baskets.of(facts)
    scaled_support = ceil(baskets.count / BUNDLE_SUPPORT_DIVISOR)
    min_support = min(max(scaled_support, MIN_PAIR_SUPPORT), BUNDLE_SUPPORT_CEILING)
    by_size = islice(
        frequent_itemsets(baskets.contents, min_support), min_size - 2, max_size - 1
    )
    codes = products.select("producto_id", "stock_code")
    return reduce(
        DataFrame.union, (_with_sorted_labels(itemsets, codes) for itemsets in by_size)
    ).select(
        F.col("members").alias("codigos"), F.size("members").alias("tamano"), "cestas"
    )


def _with_sorted_labels(itemsets: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace item ids with a sorted ``members`` array of labels from an (id, label) lookup table."""
    item_cols = itemsets.drop("baskets").columns
    for item_col in item_cols:
        itemsets = itemsets.join(labels.toDF(item_col, f"label_{item_col}"), item_col)
    members = F.sort_array(F.array(*(f"label_{item_col}" for item_col in item_cols)))
    return itemsets.select(members.alias("members"), F.col("baskets").alias("cestas"))
