"""Joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``rows.join(other, on, how)`` in a way that lets Spark split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. Aggregating by the join
    key, on either side or after the join, silently disables this. Adding the key's hash to the
    join keys forces a dedicated shuffle. A side that is small at runtime is still broadcast.
    """
    if any(
        rows.schema[key].simpleString() != other.schema[key].simpleString()
        for key in on
    ):
        raise TypeError(
            f"The join keys {on} differ in type, so their hashes would never match"
        )
    left, right = (df.withColumn("_key_hash", F.xxhash64(*on)) for df in (rows, other))
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")
