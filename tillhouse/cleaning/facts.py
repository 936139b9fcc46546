"""Build fact lines with revenue measures and the natural key that makes loads idempotent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_utc_timestamp
from tillhouse.functions.numbers import amount
from tillhouse.functions.ordering import min_struct
from tillhouse.tables import MONEY, STAGED_LINES, TEXT
from tillhouse.vocabulary import RETURN, SALE

NULL_KEY_PLACEHOLDER = "<NULL>"


def to_fact_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Project normalized lines onto the staged fact schema, followed by ``extra_columns``.

    Returned revenue is stored as a positive amount and subtracted from gross to get net revenue.
    """
    quantity = F.col("quantity")
    price = F.col("unit_price")
    zero = F.lit(0).cast(MONEY)
    line_type = F.col("tipo_linea")
    net_revenue = (F.col("revenue_bruto") - F.col("revenue_devolucion")).cast(MONEY)
    fact_columns = {
        "natural_key": natural_key(),
        "pais": F.col("country"),
        "cantidad": quantity,
        "precio_unitario": price,
        "revenue_bruto": F.when(line_type == SALE, amount(quantity, price)).otherwise(
            zero
        ),
        "revenue_devolucion": F.when(
            line_type == RETURN, -amount(quantity, price)
        ).otherwise(zero),
    }
    fact_lines = lines.withColumns(fact_columns).withColumn("revenue_neto", net_revenue)
    return fact_lines.select(*STAGED_LINES.columns, *extra_columns)


def deduplicate_by_natural_key(lines: DataFrame) -> DataFrame:
    """Keep one fact line per natural key, chosen deterministically regardless of input order."""
    non_key_columns = (name for name in lines.columns if name != "natural_key")
    deduplicated = lines.groupBy("natural_key").agg(
        min_struct(*non_key_columns).alias("line")
    )
    return deduplicated.select("natural_key", "line.*")


def natural_key(
    quantity_column: str = "quantity", price_column: str = "unit_price"
) -> Column:
    """Build ``source|invoice|code|customer|time|quantity|price``, with a placeholder for nulls."""
    key_parts = (
        F.col("fuente"),
        F.col("invoice_no"),
        F.col("stock_code"),
        F.col("customer_id"),
        format_utc_timestamp(F.col("fecha_utc")),
        F.col(quantity_column).cast(TEXT),
        F.col(price_column).cast(TEXT),
    )
    return F.concat_ws(
        "|", *(F.coalesce(part, F.lit(NULL_KEY_PLACEHOLDER)) for part in key_parts)
    )
