"""Validate invoice lines and record the reason and original payload for each reject."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import LINE_COLUMNS, deduplicate, normalize
from tillhouse.functions.dates import format_utc_timestamp
from tillhouse.functions.json_text import to_json_object
from tillhouse.functions.numbers import amount
from tillhouse.operators.rules import first_violated_rule
from tillhouse.tables import INT, MAX_LENGTHS, PRICE, TEXT, Table, schema
from tillhouse.vocabulary import UNPRICED_SALE

QUARANTINED_LINES = Table(
    "cuarentena_lineas",
    schema(
        fuente=TEXT,
        invoice_no=TEXT,
        stock_code=TEXT,
        quantity=INT,
        unit_price=PRICE,
        motivo=TEXT,
        payload_original=TEXT,
    ),
)


class RejectRules(StrEnum):
    """Rule set that determines which lines are rejected.

    ``PRICE`` rejects only sales priced at zero or less; any other invalid line fails the load.
    ``EXTENDED`` rejects every line that would violate a warehouse constraint, so loading continues.
    """

    PRICE = "price"
    EXTENDED = "extended"


def is_unpriced_sale() -> Column:
    """Check whether a line is a sale priced at zero or less.

    Returns and adjustments are exempt because they only record the original sale's price.
    """
    return (F.col("quantity") > 0) & (F.col("unit_price") <= 0)


def is_missing_stock_code() -> Column:
    return F.coalesce("stock_code", F.lit("")) == ""


def extended_reject_reason() -> Column:
    """Return the first extended rule that a normalized row violates, or null."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    violates_table_constraint = (
        (price < 0)
        | _is_null_or_too_long("invoice_no", MAX_LENGTHS["invoice_no"])
        | _is_null_or_too_long("country", MAX_LENGTHS["pais"])
        | amount(quantity, price).isNull()
    )
    return first_violated_rule(
        {
            "stock_code_vacio": is_missing_stock_code(),
            "fecha_no_parseable": F.col("fecha_utc").isNull(),
            UNPRICED_SALE: is_unpriced_sale(),
            "cantidad_nula": quantity.isNull(),
            "precio_nulo": price.isNull(),
            "codigo_no_normalizable": F.length("stock_code")
            > MAX_LENGTHS["stock_code"],
            "restriccion_de_tabla": violates_table_constraint,
        }
    )


def _is_null_or_too_long(column_name: str, max_length: int) -> Column:
    return F.col(column_name).isNull() | (F.length(column_name) > max_length)


def apply_price_rule(lines: DataFrame) -> DataFrame:
    """Flag unpriced sales. The payload is the normalized line with every value cast to a string."""
    string_columns = {name: F.col(name).cast(TEXT) for name in LINE_COLUMNS}
    string_columns["fecha_utc"] = format_utc_timestamp(F.col("fecha_utc"))
    payload_struct = F.struct(
        *(value.alias(name) for name, value in string_columns.items())
    )
    return _with_reject_columns(
        lines, F.when(is_unpriced_sale(), UNPRICED_SALE), payload_struct
    )


def apply_extended_rules(lines: DataFrame) -> DataFrame:
    """Flag every row that can't be loaded. The payload is the raw export text."""
    return _with_reject_columns(lines, extended_reject_reason(), F.col("original"))


def _with_reject_columns(
    lines: DataFrame, reason: Column, payload_struct: Column
) -> DataFrame:
    payload = F.when(F.col("motivo").isNotNull(), to_json_object(payload_struct))
    return lines.withColumn("motivo", reason).withColumn("payload_original", payload)


def validate_lines(
    rows: DataFrame, rules: RejectRules = RejectRules.PRICE, within: Sequence[str] = ()
) -> DataFrame:
    """Normalize and deduplicate typed export rows, and flag the rejects.

    ``motivo`` and ``payload_original`` are null on valid lines. The rules run before the shuffle,
    so raw text is only shuffled for rejected rows.
    """
    apply_rules = (
        apply_price_rule if rules == RejectRules.PRICE else apply_extended_rules
    )
    raw_date = F.when(F.col("motivo").isNotNull(), F.col("invoice_date"))
    flagged = apply_rules(normalize(rows)).withColumn("invoice_date", raw_date)
    return deduplicate(flagged, within, carry=("motivo", "payload_original")).drop(
        "invoice_date"
    )


def deduplicate_and_filter_by_price(rows: DataFrame) -> DataFrame:
    """Deduplicate normalized lines and drop those that fail the price rule. Null prices pass.

    The rule's result is carried through the aggregation as a flag. A filter on quantity and price
    would be pushed down below their parsing, causing them to be parsed twice.
    """
    flagged = rows.withColumn("unpriced", is_unpriced_sale().eqNullSafe(True))
    return (
        deduplicate(flagged, carry=["unpriced"])
        .where(~F.col("unpriced"))
        .drop("unpriced")
    )


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("motivo").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("motivo").isNotNull())
