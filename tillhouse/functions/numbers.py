"""Numeric parsing and exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.text import extract_full_match
from tillhouse.tables import INT, LONG, MONEY, PRICE, REVENUES, TEXT, TOTAL


def parse_quantity(text: Column | str) -> Column:
    """Parse a signed integer, returning null on invalid input or overflow."""
    return extract_full_match(text, r"([+-]?[0-9]++)").try_cast(INT)


def parse_price(text: Column | str) -> Column:
    """Parse a signed decimal to scale 4, returning null on invalid input or overflow."""
    return extract_full_match(text, r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))").try_cast(
        PRICE
    )


def parse_customer_number(text: Column | str) -> Column:
    """Extract the integer part of a customer ID, which spreadsheets often write as ``300052.0``."""
    return (
        extract_full_match(text, r"([0-9]{1,18}+)(?:\.[0-9]*+)?").cast(LONG).cast(TEXT)
    )


def amount(quantity: Column, price: Column, dtype: DecimalType = MONEY) -> Column:
    """Multiply quantity by price and round to cents, half away from zero; null on overflow."""
    return (quantity.cast(DecimalType(10, 0)) * price).try_cast(dtype)


def exact_ratio(
    dividend: Column, divisor: Column, dtype: DecimalType = TOTAL
) -> Column:
    """Divide and round half away from zero to the scale of ``dtype`` (at most 5).

    Returns null when the divisor is 0. Spark's decimal division already rounds to six places,
    which can turn 0.0049999 into 0.005. Truncating the quotient one digit past the target scale
    avoids this double rounding.
    """
    scale_factor = 10 ** (dtype.scale + 1)
    scaled = dividend.cast(DecimalType(31, 2)) * scale_factor
    safe_divisor = F.when(divisor != 0, divisor.cast(TOTAL))
    return ((scaled - scaled % safe_divisor) / safe_divisor / scale_factor).cast(dtype)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` to two decimals, or null if the denominator is 0."""
    return exact_ratio(numerator.cast(TOTAL) * 100, denominator)


def total(column: Column | str) -> Column:
    """Sum amounts exactly, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)


def revenue_totals() -> list[Column]:
    """Return the sums of gross, returned and net revenue, each aliased to its source column."""
    return [total(name).alias(name) for name in REVENUES]
