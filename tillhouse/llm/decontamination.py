"""Benchmark contamination detection using size-partitioned MinHash containment search.

Jaccard similarity is tiny for a short item in a long document, so the metric is containment: the
fraction of the item's word shingles found in the document. No single sketch length suits all sizes:

* Items are partitioned by size, in powers of two. A partition's bottom-k MinHash sketches are a few
  hashes longer than the number of shingles its largest item may miss. A document that contains an
  item is therefore guaranteed to match the rest of its sketch, so there are no false negatives.
* A document's size determines which partitions it can match. Its sketch is all of its hashes up to
  the maximum in those partitions' sketches, so it grows with the document.
* Shingles shared by many items, such as those from a question template, are added to a sketch only
  when required. Otherwise every document with that phrase would join with all of those items.

A document that matches enough of an item's sketch is then verified against the item's exact
shingles. Everything uses the DataFrame API. As long as the benchmark and the candidate pairs are
small enough to broadcast, only the text of candidate documents is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let
from tillhouse.llm.runtime import (
    row_key,
    row_key_of,
    stored,
    materialize_lookup,
    select_texts,
)
from tillhouse.operators.joins import skew_join

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and the containment threshold at which a document matches an item.

    Words are lowercased runs of letters and digits. An item shorter than a shingle must appear as
    a whole phrase, and an item with no words, such as a null, matches nothing. Duplicate items
    count once.

    Two settings affect only performance. ``spare_hashes`` trades index size against false positive
    candidates, and a shingle is treated as template text once ``template_items`` items share it.
    """

    items: DataFrame
    threshold: float = 0.8
    shingle_words: int = 5
    spare_hashes: int = 4
    template_items: int = 8
    id_col: str = "item_id"
    text_col: str = "text"


def detect_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id and the ``items`` it contains, as ``(item_id, containment)``.

    The list is sorted by item id and is empty for clean, null or empty documents. Rows with a null
    or duplicate id are each evaluated on their own text.
    """
    texts = select_texts(docs, id_col, text_col)
    return (
        texts.select(row_key())
        .join(_find_contained_items(texts, benchmark), "row_key", "left")
        .select(
            F.col("row_key.id").alias(id_col),
            F.coalesce("items", F.array()).alias("items"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving all columns."""
    matches = _find_contained_items(select_texts(docs, id_col, text_col), benchmark)
    return docs.join(
        matches, row_key_of(docs, id_col, text_col) == matches["row_key"], "left_anti"
    )


def _find_contained_items(texts: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return the ``row_key`` and matched ``items`` of each contaminated text."""
    items = stored(_build_item_sketches(benchmark), "items")
    # Safe to collect: one row per power of two, plus one per item length shorter than a shingle.
    partitions = (
        items.groupBy("width", "size_bound")
        .agg(
            F.min("needed").alias("fits_from"),
            F.max(F.array_max("sketch")).alias("cut_off"),
        )
        .collect()
    )
    candidates = materialize_lookup(
        _find_candidate_pairs(texts, items, partitions, benchmark), "suspects"
    )
    candidate_texts = (
        texts.select(row_key(), "text")
        .join(candidates, "row_key", "left_semi")
        .distinct()
    )

    def distinct_shingles(words: Column, width: int) -> Column:
        return F.array_distinct(
            _build_shingles(words, F.lit(width), benchmark, _join_words)
        )

    doc_shingle = F.explode(
        _map_shingle_widths(partitions, distinct_shingles, "string")
    ).alias("shingle")
    item_shingle = F.explode("shingles").alias("shingle")
    benchmark_shingles = materialize_lookup(
        items.select(item_shingle).distinct(), "item-shingles"
    )
    candidate_shingles = candidates.join(items, "item").select(
        "row_key", "item", "size", "needed", item_shingle
    )
    item_match = F.struct(
        F.col("item.id").alias("item_id"),
        (F.col("count") / F.col("size")).alias("containment"),
    )
    matches = (
        candidate_texts.select("row_key", doc_shingle)
        .join(benchmark_shingles, "shingle", "left_semi")
        .join(candidate_shingles, ["row_key", "shingle"])
        .groupBy("row_key", "item", "size", "needed")
        .count()
        .where(F.col("count") >= F.col("needed"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(item_match)).alias("items"))
    )
    return materialize_lookup(matches, "held")


def _build_item_sketches(benchmark: Benchmark) -> DataFrame:
    """Compute each item's shingles, ``needed`` match count, size partition and ``sketch``."""
    words = F.col("words")
    width = F.col("width")
    size = F.col("size")

    def min_matches(shingle_count: Column) -> Column:
        return F.ceil(shingle_count * F.lit(benchmark.threshold).cast("decimal(10,9)"))

    size_bound = F.pow(2, F.ceil(F.log2(size))).cast("long")
    sketch_length = (
        size_bound - min_matches(size_bound) + max(benchmark.spare_hashes, 1)
    )
    items = (
        select_texts(benchmark.items, benchmark.id_col, benchmark.text_col)
        .distinct()
        .select(row_key().alias("item"), _words().alias("words"))
        .withColumn("width", F.least(F.size(words), F.lit(benchmark.shingle_words)))
        .where(width > 0)
    )
    length = F.greatest(
        F.least(sketch_length, "own_hashes"), size - min_matches(size) + 1
    )
    return (
        items.join(_rank_hashes(items, benchmark), "item")
        .withColumn(
            "shingles",
            F.array_distinct(_build_shingles(words, width, benchmark, _join_words)),
        )
        .withColumn("size", F.size("shingles"))
        .withColumns(
            {
                "needed": min_matches(size).cast("int"),
                "size_bound": size_bound,
                "sketch": F.slice("ranked.hash", 1, length.cast("int")),
            }
        )
        .drop("words", "ranked", "own_hashes")
    )


def _rank_hashes(items: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Rank each item's hashes: non-template ones by value, then template ones rarest first."""
    hashes = F.array_distinct(
        _build_shingles(F.col("words"), F.col("width"), benchmark, F.xxhash64)
    )
    item_hashes = items.select("item", F.explode(hashes).alias("hash"))
    template_hashes = (
        item_hashes.groupBy("hash")
        .count()
        .where(F.col("count") >= benchmark.template_items)
    )
    return (
        skew_join(item_hashes, template_hashes, ["hash"], "left")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "hash"))).alias("ranked"),
            F.count_if(F.col("count").isNull()).alias("own_hashes"),
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, partitions: list[Row], benchmark: Benchmark
) -> DataFrame:
    """Return ``(row_key, item)`` pairs with no more sketch misses than the item allows."""

    def build_doc_sketch(words: Column, width: int) -> Column:
        size = F.size(words) - width + 1
        cut_offs = (
            F.when(size >= partition.fits_from, F.lit(partition.cut_off))
            for partition in partitions
            if partition.width == width
        )
        hashes = _build_shingles(words, F.lit(width), benchmark, F.xxhash64)
        max_cut_off = F.array_max(F.array(*cut_offs))
        return let(
            max_cut_off,
            lambda cut_off: F.filter(hashes, lambda value: value <= cut_off),
        )

    min_hits = F.size("sketch") - (F.col("size") - F.col("needed"))
    index = items.select(
        "item", min_hits.alias("least_hits"), F.explode("sketch").alias("hash")
    )
    return (
        texts.select(row_key(), "text")
        .select(
            "row_key",
            F.explode(_map_shingle_widths(partitions, build_doc_sketch, "long")).alias(
                "hash"
            ),
        )
        .join(materialize_lookup(index, "sketches"), "hash")
        .groupBy("row_key", "item", "least_hits")
        .count()
        .where(F.col("count") >= F.col("least_hits"))
        .select("row_key", "item")
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _map_shingle_widths(
    partitions: list[Row],
    build_array: Callable[[Column, int], Column],
    element_type: str,
) -> Column:
    """Apply ``build_array`` to a text's words for each item shingle width and concatenate."""
    widths = sorted({partition.width for partition in partitions})
    if not widths:
        return F.array().cast(f"array<{element_type}>")
    return let(
        _words(),
        lambda words: F.concat(*(build_array(words, width) for width in widths)),
    )


def _build_shingles(
    words: Column, width: Column, benchmark: Benchmark, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` words. It must skip null padding."""

    def shingle(_: Column, start: Column) -> Column:
        return combine(
            *(
                F.when(width > i, words[start + i])
                for i in range(benchmark.shingle_words)
            )
        )

    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0))), shingle
    )


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)
