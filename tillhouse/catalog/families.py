"""Identify products that were assigned a new stock code or entered twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize
from tillhouse.vocabulary import SALE


def find_code_families(lines: DataFrame) -> DataFrame:
    """Group stock codes into connected components linked by shared descriptions.

    Only priced sales are used, because returns and stock adjustments hold remarks instead of a
    product name. Each code is linked to the minimum code for its description, which yields the
    same components as linking all pairs.
    """
    priced_sales = lines.where(
        (F.col("tipo_linea") == SALE) & (F.col("unit_price") > 0)
    )
    code_names = priced_sales.select(
        "stock_code", F.upper("description").alias("name")
    ).distinct()
    code_names = materialize(code_names, "names").where(F.col("stock_code") != "")
    named_codes = code_names.where(F.col("name") != "")
    min_codes = named_codes.groupBy("name").agg(F.min("stock_code").alias("hub"))
    components = connected_components(
        skew_join(named_codes, min_codes, ["name"]).select("stock_code", "hub")
    )
    families = (
        code_names.select("stock_code")
        .distinct()
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .select("stock_code", F.coalesce("lowest", "stock_code").alias("familia"))
    )
    non_root_counts = components.groupBy(F.col("lowest").alias("familia")).agg(
        F.count("*").alias("others")
    )
    return skew_join(families, non_root_counts, ["familia"], "left").select(
        "stock_code", "familia", (F.coalesce("others", F.lit(0)) + 1).alias("tamano")
    )
