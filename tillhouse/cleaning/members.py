"""Derive product and customer dimension members from valid lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.ordering import min_struct, nulls_last
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize
from tillhouse.vocabulary import GUEST, HISTORY, NO_CATEGORY, NO_DESCRIPTION

# Descriptions within this edit distance of the canonical name are classified as typos.
MAX_TYPO_DISTANCE = 3


def products(lines: DataFrame) -> DataFrame:
    """Return one product per stock code, named by its most frequent description.

    The exports have no category, so every product gets the default.
    """
    canonical_names = _select_canonical_names(_count_descriptions(lines))
    return canonical_names.withColumns(
        {"categoria": F.lit(NO_CATEGORY), "activo": F.lit(True)}
    )


def customers(lines: DataFrame) -> DataFrame:
    """Return one row per customer, with the first non-null country from their lines."""
    first_line = min_struct(
        F.col("country").isNull().alias("no_country"),
        (F.col("fuente") != HISTORY).alias("less_trusted"),
        *nulls_last("fecha_utc"),
        *nulls_last("invoice_no"),
        *nulls_last("stock_code"),
        *nulls_last("quantity"),
        "country",
    )
    return (
        lines.groupBy("customer_id")
        .agg(first_line["country"].alias("pais"))
        .withColumn("es_invitado", F.col("customer_id") == GUEST)
    )


def find_inconsistent_descriptions(lines: DataFrame) -> DataFrame:
    """Return descriptions that differ from the canonical product name, with their edit distance."""
    counts = materialize(_count_descriptions(lines), "descriptions")
    description = F.col("description")
    distance = F.col("distancia")
    mismatch_type = (
        F.when(distance == 0, "mayusculas")
        .when(distance <= MAX_TYPO_DISTANCE, "errata")
        .otherwise("distinta")
    )
    return (
        skew_join(counts, _select_canonical_names(counts), ["stock_code"])
        .where((description != "") & (description != F.col("nombre_canonico")))
        .select("stock_code", "description", "nombre_canonico", "lineas")
        .withColumn(
            "distancia", F.levenshtein(F.upper(description), F.upper("nombre_canonico"))
        )
        .withColumn("clase", mismatch_type)
    )


def _count_descriptions(lines: DataFrame) -> DataFrame:
    lines_with_code = lines.where(F.col("stock_code").isNotNull())
    return lines_with_code.groupBy("stock_code", "description").agg(
        F.count("*").alias("lineas")
    )


def _select_canonical_names(counts: DataFrame) -> DataFrame:
    """Select the most frequent non-empty description for each stock code.

    Pre-aggregated counts avoid holding a hot key's descriptions in one in-memory ``mode`` buffer.
    """
    is_empty = F.col("description") == ""
    negated_count = -F.col("lineas")
    top_ranked = min_struct(
        is_empty.alias("empty"), negated_count.alias("rarity"), "description"
    )
    name = F.when(top_ranked["empty"], NO_DESCRIPTION).otherwise(
        top_ranked["description"]
    )
    return counts.groupBy("stock_code").agg(name.alias("nombre_canonico"))
