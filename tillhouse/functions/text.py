"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces.

    Trimming a character set is slow, so it is skipped for strings with visible ASCII at both ends.
    """
    text = F.col(text) if isinstance(text, str) else text
    last_byte = F.substring(text.cast("binary"), -1, 1)
    has_visible_ends = (text >= "!") & (text < "\x7f") & last_byte.between(b"!", b"~")
    return F.when(has_visible_ends, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def padded_pattern(pattern: str) -> str:
    """Anchor a regex to the whole string, allowing leading and trailing whitespace."""
    return rf"^\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group if the whole trimmed string matches, otherwise null.

    A single regex match handles both validation and trimming.
    """
    return F.nullif(F.regexp_extract(text, padded_pattern(pattern), 1), F.lit(""))


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def product_code(text: Column | str) -> Column:
    """Normalize a product code to the warehouse format: trimmed and uppercase."""
    return F.upper(trimmed(text))


def words(text: Column | str) -> Column:
    """Split text into uppercase alphanumeric tokens, preserving accents."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(tokens, lambda token: F.upper(token))
