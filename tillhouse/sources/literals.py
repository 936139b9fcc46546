"""Build small DataFrames, such as audit rows, from literals to avoid starting a Python worker."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.dates import timestamp_literal


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from one or more row mappings. Missing columns are set to null."""
    structs = [
        F.struct(*(_literal(row.get(f.name), f) for f in schema)) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_literal_df(spark, [{}], schema).limit(0)


def _literal(value: Any, field: StructField) -> Column:
    literal = timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)
    return literal.cast(field.dataType).alias(field.name)
