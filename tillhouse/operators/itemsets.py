"""Exact level-wise frequent itemset mining, without collecting a basket into a single array.

Candidates are generated Apriori-style, by joining two frequent itemsets that differ only in their
last item and occur in the same basket (Agrawal and Srikant, 1994). Items are ordered by ascending
support, so a very frequent item comes last in an itemset and causes no fan-out.

Pairs need special handling, since their number is quadratic in basket size. A pair that occurs in
*m* baskets occurs in at least one that is outside the *m* - 1 largest baskets of both items (the
prefix filter of Chaudhuri et al., 2006). Each item's largest baskets are therefore deferred during
candidate generation, and only probed for pairs that could still reach a support of *m*.
"""

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import top_per_group
from tillhouse.sources.scratch import materialize

# Baskets with more items than this count as large: they can be deferred, and are joined in tiles
# of this size. This only affects how the work is partitioned, never the result.
TILE_SIZE = 64


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> Iterator[DataFrame]:
    """Yield frequent itemsets of size 2, 3, 4... as ``item_1``, ``item_2``... and ``baskets``.

    ``basket_items`` has one row per ``basket`` and ``item``, along with the basket's ``size``.
    Each itemset size is computed lazily.
    """
    supports = basket_items.groupBy("item").agg(F.count("*").alias("support"))
    singletons = skew_join(
        basket_items, supports.where(F.col("support") >= min_support), ["item"]
    )
    singletons = singletons.withColumnRenamed("item", "item_1")
    frequent, candidates = _frequent_pairs(
        materialize(singletons, "items"), min_support, tile_size
    )
    for k in count(2):
        frequent = materialize(frequent, "itemsets")
        yield frequent
        extensible = materialize(
            _filter_extensible(candidates, frequent, k), "occurrences"
        )
        candidates = _extend_itemsets(extensible, k, tile_size)
        frequent = _count_baskets(candidates, _items(k + 1)).where(
            F.col("baskets") >= min_support
        )


def _items(k: int) -> list[str]:
    return [f"item_{position}" for position in range(1, k + 1)]


def _count_baskets(occurrences: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    return occurrences.groupBy(*item_cols).agg(F.count("*").alias("baskets"))


def _filter_extensible(
    occurrences: DataFrame, frequent: DataFrame, k: int
) -> DataFrame:
    """Keep occurrences of frequent itemsets that share their prefix with another frequent itemset.

    Only these siblings are ever joined, so a basket's effective size is capped at their count.
    """
    prefix = _items(k - 1)
    prefix_counts = frequent.groupBy(*prefix).agg(F.count("*").alias("siblings"))
    itemsets = skew_join(
        frequent.drop("baskets"), prefix_counts.where(F.col("siblings") > 1), prefix
    )
    return occurrences.join(itemsets, _items(k)).withColumn(
        "size", F.least("size", "siblings")
    )


def _extend_itemsets(occurrences: DataFrame, k: int, tile_size: int) -> DataFrame:
    """Self-join k-itemset occurrences within each basket to generate (k+1)-itemset candidates.

    ``support`` always refers to the last item. Salting by tile spreads large baskets across tasks.
    """
    *prefix, last_item, new_item = _items(k + 1)
    num_tiles = F.ceil(F.col("size") / tile_size)
    left = occurrences.withColumn("tile", F.pmod(F.xxhash64(last_item), num_tiles))
    right = occurrences.select(
        "basket",
        *prefix,
        F.col(last_item).alias(new_item),
        F.col("support").alias("added_support"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
    )
    return (
        left.join(right, ["basket", *prefix, "tile"])
        .where(
            _support_sort_key("support", last_item)
            < _support_sort_key("added_support", new_item)
        )
        .select(
            "basket",
            "size",
            *prefix,
            last_item,
            new_item,
            F.col("added_support").alias("support"),
        )
    )


def _support_sort_key(support_col: str, item_col: str) -> Column:
    return F.struct(F.col(support_col).alias("support"), F.col(item_col).alias("item"))


def _frequent_pairs(
    singletons: DataFrame, min_support: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs and a superset of their occurrences."""
    pair_cols = _items(2)
    large_baskets = singletons.where(F.col("size") > tile_size)
    deferred = top_per_group(
        large_baskets, ["item_1"], [F.desc("size"), "basket"], min_support - 1, "rank"
    )
    generated = _extend_itemsets(
        singletons.join(deferred, ["basket", "item_1"], "left_anti"), 1, tile_size
    )

    # Each collected list is bounded: it has fewer than ``min_support`` elements.
    deferred_by_item = deferred.groupBy("item_1").agg(F.collect_list("basket"))
    deferred_counts = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in ("held_1", "held_2")
    )
    candidates = materialize(
        _count_baskets(generated, pair_cols)
        .transform(
            skew_join, deferred_by_item.toDF("item_1", "held_1"), ["item_1"], "left"
        )
        .transform(
            skew_join, deferred_by_item.toDF("item_2", "held_2"), ["item_2"], "left"
        )
        .where(F.col("baskets") + F.least(*deferred_counts) >= min_support),
        "pairs",
    )
    second_items = large_baskets.select(
        "basket", F.col("item_1").alias("item_2"), "size", "support"
    )
    verified = (
        candidates.select(
            *pair_cols, F.explode(F.array_union("held_1", "held_2")).alias("basket")
        )
        .join(large_baskets, ["basket", "item_1"], "left_semi")
        .join(second_items, ["basket", "item_2"])
    )
    frequent = (
        candidates.select(*pair_cols, "baskets")
        .union(verified.select(*pair_cols, F.lit(1)))
        .groupBy(*pair_cols)
        .agg(F.sum("baskets").alias("baskets"))
        .where(F.col("baskets") >= min_support)
    )
    return frequent, generated.unionByName(verified)
