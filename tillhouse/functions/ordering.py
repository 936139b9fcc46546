"""Aggregate expressions that select one row per group by sort order.

Unlike a ranking window, ``min`` over a struct is partially aggregated before the shuffle, so even
a heavily skewed group shuffles only one row per task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(name: str) -> tuple[Column, Column]:
    """Return struct fields that sort a column ascending, with nulls last."""
    return F.col(name).isNull().alias(f"no_{name}"), F.col(name)


def blanks_last(name: str) -> tuple[Column, Column]:
    """Return struct fields that sort a column ascending, with nulls and empty strings last."""
    return (F.coalesce(name, F.lit("")) == "").alias(f"no_{name}"), F.col(name)


def min_struct(*fields: Column | str) -> Column:
    """Return the group's minimum row as a struct, comparing fields from left to right."""
    return F.min(F.struct(*fields))


def max_struct(*fields: Column | str) -> Column:
    """Return the group's maximum row as a struct, comparing fields from left to right."""
    return F.max(F.struct(*fields))
