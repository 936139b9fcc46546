"""Normalize export rows and deduplicate invoice lines."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_export_time
from tillhouse.functions.numbers import parse_customer_number
from tillhouse.functions.ordering import blanks_last, min_struct, nulls_last
from tillhouse.functions.text import product_code, trimmed
from tillhouse.sources.exports import COMMON_COLUMNS
from tillhouse.tables import DAY, INT
from tillhouse.vocabulary import ADJUSTMENT, GUEST, RETURN, SALE, SOURCES

LINE_COLUMNS = (*COMMON_COLUMNS, "fecha_utc", "fecha_dia", "es_invitado", "tipo_linea")

# An invoice number is only unique within its source.
INVOICE_KEY = ("fuente", "invoice_no")

# Deduplication key. Timestamp and customer are excluded because they differ between exports.
LINE_KEY = ("invoice_no", "stock_code", "quantity", "unit_price")


def line_type(quantity: Column) -> Column:
    """Classify a line as a sale or return by quantity sign; zero and null are adjustments."""
    return F.when(quantity > 0, SALE).when(quantity < 0, RETURN).otherwise(ADJUSTMENT)


def normalize(rows: DataFrame) -> DataFrame:
    """Clean the stock code, description and customer ID, parse the timestamp and add the line type.

    Export timestamps have no time zone. They are treated as UTC and never converted.
    """
    cleaned = rows.withColumns(
        {
            "stock_code": product_code("stock_code"),
            "description": F.coalesce(trimmed("description"), F.lit("")),
            "customer_id": F.coalesce(
                parse_customer_number("customer_id"), F.lit(GUEST)
            ),
            "fecha_utc": parse_export_time("invoice_date"),
        }
    )
    return _with_derived_columns(cleaned)


def deduplicate(
    lines: DataFrame, within: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per invoice line, with its occurrence count in ``copias``.

    Rows are ranked by source priority, then earliest timestamp and completeness, so the result
    doesn't depend on input order. ``within`` adds columns to the deduplication key.
    ``carry`` lists extra columns to keep from the selected row.

    ``description`` and then ``invoice_date`` are only the final tie-breakers. Dropping
    ``invoice_date``, or both, beforehand reduces shuffle size without affecting other columns.
    """
    sources = F.lit(list(SOURCES))
    columns = [name for name in LINE_COLUMNS if name in lines.columns]
    text_columns = [
        name for name in ("country", "description", "invoice_date") if name in columns
    ]
    preferred_row = min_struct(
        F.array_position(sources, F.col("fuente")).cast(INT).alias("priority"),
        *nulls_last("fecha_utc"),
        "customer_id",
        *chain.from_iterable(map(blanks_last, text_columns)),
        *carry,
    )
    return (
        lines.groupBy(*LINE_KEY, *within)
        .agg(preferred_row.alias("winner"), F.count("*").alias("copias"))
        .select(
            "*",
            "winner.*",
            F.element_at(sources, F.col("winner.priority")).alias("fuente"),
        )
        .transform(_with_derived_columns)
        .select(*columns, "copias", *within, *carry)
    )


def _with_derived_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "fecha_dia": F.col("fecha_utc").cast(DAY),
            "es_invitado": F.col("customer_id") == GUEST,
            "tipo_linea": line_type(F.col("quantity")),
        }
    )
