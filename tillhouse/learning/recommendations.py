"""Product recommendations based on the product ranges a customer buys from repeatedly.

Products in a range share a word in their names. That word is learned from the data: each product
is assigned the word with the highest customer loyalty. A product's score for a customer is

    product buyer count * (customer purchases in the range / total purchases in the range
                           + PRIOR_PURCHASES / total purchases)

so customers with little history get best sellers, and regulars get their preferred ranges.

Within a range, the score is proportional to popularity. A customer's top *k* new products are
therefore among the top *k* unpurchased products of each of their ranges and of the global ranking.
Scoring only those candidates gives the exact ranking at a cost proportional to the number of
purchases, avoiding a cross join of customers and products.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.ordering import max_struct
from tillhouse.functions.text import words
from tillhouse.operators.calendar import max_day
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import add_row_numbers, top_per_group
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.views import of_identified, sales

HOLDOUT_DAYS = 90
# Weight of the global popularity prior, as a pseudo-count of customer purchases.
PRIOR_PURCHASES = 5.0

_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]
# Sentinel range covering all products. It can't collide with a real range, as no word is empty.
_GLOBAL_RANGE = ""
# Rankings are joined in pages of this size, so a customer only needs a page or two per range.
_PAGE_SIZE = 32


@dataclass(frozen=True)
class Purchases:
    """Customer-product pairs, split by date into training and holdout sets."""

    training: DataFrame
    held_out: DataFrame

    @classmethod
    def split(
        cls,
        facts: DataFrame,
        products: DataFrame,
        customers: DataFrame,
        days: int = HOLDOUT_DAYS,
    ) -> Self:
        """Split identified customers' purchases, holding out the last ``days`` days."""
        last_training_day = F.date_sub(max_day(facts, "fecha_dia"), days)
        pairs = (
            sales(facts)
            .groupBy("cliente_id", "producto_id")
            .agg(F.min("fecha_dia").alias("first"), F.max("fecha_dia").alias("last"))
            .transform(of_identified, customers)
            .join(products.select("producto_id", "stock_code"), "producto_id")
            .select(
                *_CUSTOMER_PRODUCT_KEY,
                (F.col("first") <= last_training_day).alias("early"),
                (F.col("last") > last_training_day).alias("late"),
            )
        )
        pairs = materialize(pairs, "purchases")
        return cls(
            pairs.where("early").select(_CUSTOMER_PRODUCT_KEY),
            pairs.where("late").select(_CUSTOMER_PRODUCT_KEY),
        )

    def mark_hits(self, recommendations: DataFrame) -> DataFrame:
        """Add ``acierto``: whether the customer bought the product in the holdout period."""
        flagged = recommendations.join(
            self.held_out.withColumn("acierto", F.lit(True)),
            _CUSTOMER_PRODUCT_KEY,
            "left",
        )
        return flagged.fillna({"acierto": False}).select(
            *recommendations.columns, "acierto"
        )


@dataclass(frozen=True)
class Recommender:
    """A model of purchase history (``owned``) and per-range product rankings (``shelves``)."""

    owned: DataFrame
    shelves: DataFrame

    @classmethod
    def fit(cls, purchases: DataFrame, products: DataFrame) -> Self:
        """Assign products to ranges and rank them by buyer count, per range and globally."""
        buyer_counts = purchases.groupBy("stock_code").agg(F.count("*").alias("buyers"))
        with_ranges = buyer_counts.join(
            _assign_product_ranges(purchases, products), "stock_code"
        )
        with_global_range = with_ranges.unionByName(
            buyer_counts.withColumn("range", F.lit(_GLOBAL_RANGE))
        )
        rankings = add_row_numbers(
            with_global_range, ["range"], [F.desc("buyers"), "stock_code"], "place"
        )
        return cls(purchases, materialize(rankings, "shelves"))

    def best_sellers_only(self) -> Self:
        """Return a baseline recommender that uses global popularity only."""
        return type(self)(
            self.owned, self.shelves.where(F.col("range") == _GLOBAL_RANGE)
        )

    def recommend(self, count: int = 10) -> DataFrame:
        """Return each customer's top ``count`` unpurchased products, ranked by ``posicion``."""
        range_stats = self.shelves.groupBy("range").agg(
            F.sum("buyers").alias("volume"), F.count("*").alias("length")
        )
        affinity = F.when(F.col("range") == _GLOBAL_RANGE, PRIOR_PURCHASES).otherwise(
            F.col("owned")
        )
        max_rank = F.least(F.col("owned") + count, F.col("length"))
        candidate_pages = (
            self.owned.join(self.shelves, "stock_code")
            .groupBy("customer_id", "range")
            .agg(F.count("*").alias("owned"))
            .transform(skew_join, range_stats, ["range"])
            .select(
                "customer_id",
                "range",
                (affinity / F.col("volume")).alias("weight"),
                max_rank.alias("depth"),
                F.explode(F.sequence(F.lit(0), F.floor(max_rank / _PAGE_SIZE))).alias(
                    "page"
                ),
            )
        )
        prior_weight = PRIOR_PURCHASES / self.owned.agg(F.count("*")).scalar()
        weight = F.col("weight") + F.when(F.col("range") == _GLOBAL_RANGE, 0).otherwise(
            prior_weight
        )
        paged_rankings = self.shelves.withColumn(
            "page", F.floor(F.col("place") / _PAGE_SIZE)
        )
        scores = (
            candidate_pages.join(paged_rankings, ["range", "page"])
            .where(F.col("place") <= F.col("depth"))
            .withColumn("score", F.col("buyers") * weight)
            .groupBy(_CUSTOMER_PRODUCT_KEY)
            .agg(F.max("score").alias("score"))
            .join(self.owned, _CUSTOMER_PRODUCT_KEY, "left_anti")
        )
        order_by = [F.desc("score"), "stock_code"]
        top_products = top_per_group(
            scores, ["customer_id"], order_by, count, "posicion"
        )
        return top_products.select("customer_id", "posicion", "stock_code")


def _assign_product_ranges(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Use the highest-loyalty word in each product's name as its range.

    A word's loyalty is the probability that another purchase by the same customer also contains
    it, minus the probability that a random purchase contains it.
    """
    product_words = products.select(
        "stock_code", F.explode(F.array_distinct(words("nombre"))).alias("word")
    )
    purchase_counts = purchases.groupBy("customer_id").agg(F.count("*").alias("size"))
    uses = F.col("uses")
    repeats = F.sum(uses * (uses - 1) / F.greatest(F.col("size") - 1, F.lit(1)))
    loyalty = F.col("repeats") / uses - uses / purchases.agg(F.count("*")).scalar()
    loyalty_scores = (
        purchases.join(product_words, "stock_code")
        .groupBy("customer_id", "word")
        .agg(F.count("*").alias("uses"))
        .transform(skew_join, purchase_counts, ["customer_id"])
        .groupBy("word")
        .agg(repeats.alias("repeats"), F.sum(uses).alias("uses"))
        # Round so that floating-point summation order can't affect tie-breaking.
        .select("word", loyalty.cast("decimal(10,8)").alias("loyalty"))
    )
    return (
        skew_join(product_words, loyalty_scores, ["word"])
        .groupBy("stock_code")
        .agg(max_struct("loyalty", "word")["word"].alias("range"))
    )


def count_hits(*flagged_dfs: DataFrame) -> list[int]:
    """Count the hits in each DataFrame returned by ``Purchases.mark_hits``."""
    return run_concurrently(
        flagged_dfs[0].sparkSession, *(df.where("acierto").count for df in flagged_dfs)
    )
