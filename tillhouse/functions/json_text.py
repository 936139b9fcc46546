"""Serialize and parse the flat JSON payloads of rejected lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tillhouse.tables import TEXT, schema


def to_json_object(struct_col: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def extract_json_fields(text: Column | str, *keys: str) -> Column:
    """Extract the given top-level keys into a struct of variants, parsing the JSON only once."""
    return F.from_json(text, schema(**dict.fromkeys(keys, VariantType())))


def json_string(variant_col: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(variant_col) == "STRING", variant_col.cast(TEXT))
