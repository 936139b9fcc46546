"""Repair rejected lines using values from valid lines. Quantities and prices are never imputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.facts import to_fact_lines
from tillhouse.cleaning.lines import INVOICE_KEY, LINE_KEY, deduplicate
from tillhouse.cleaning.rejects import (
    extended_reject_reason,
    rejected,
    filter_valid_lines,
)
from tillhouse.functions.text import null_if_empty
from tillhouse.operators.joins import skew_join
from tillhouse.operators.upsert import unseen


def repair_lines(validated: DataFrame) -> DataFrame:
    """Return repaired rejects as fact lines, with their original reject reason in ``motivo``.

    A missing timestamp or country is imputed from the invoice's valid lines, and a missing code
    from valid lines with the same description, but only if those lines all have the same value.
    Repaired lines that duplicate a valid line are dropped.
    """
    valid_lines = filter_valid_lines(validated)
    invoice_headers = valid_lines.groupBy(*INVOICE_KEY).agg(
        _unique_value_or_null("fecha_utc"), _unique_value_or_null("country")
    )
    code_lookup = (
        valid_lines.where(F.col("description") != "")
        .groupBy("description")
        .agg(_unique_value_or_null("stock_code"))
    )
    imputed_columns = {
        "fecha_utc": F.coalesce("fecha_utc", "agreed_fecha_utc"),
        "country": F.coalesce("country", "agreed_country"),
        "stock_code": F.coalesce(
            null_if_empty(F.col("stock_code")), "agreed_stock_code"
        ),
    }
    repaired_lines = (
        rejected(validated)
        .transform(skew_join, invoice_headers, INVOICE_KEY, "left")
        .transform(skew_join, code_lookup, ["description"], "left")
        .withColumns(imputed_columns)
        .where(extended_reject_reason().isNull())
        .transform(deduplicate, carry=["motivo"])
    )
    return to_fact_lines(unseen(repaired_lines, valid_lines, LINE_KEY), "motivo")


def _unique_value_or_null(name: str) -> Column:
    """Aggregate a column to its single distinct value, or null if the values differ."""
    return F.when(F.min(name) == F.max(name), F.min(name)).alias(f"agreed_{name}")
