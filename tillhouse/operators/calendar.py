"""Date range helpers for filling in days with no activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_span(day_col: str) -> Column:
    """Aggregate a group's ``first`` and ``last`` day into a struct."""
    return F.struct(F.min(day_col).alias("first"), F.max(day_col).alias("last"))


def explode_days(span: Column) -> Column:
    """Explode a ``day_span`` into one row per day. An empty span produces no rows."""
    return F.explode(F.sequence(span["first"], span["last"]))


def max_day(df: DataFrame, day_col: str) -> Column:
    """Return the latest day in ``df`` as a scalar subquery."""
    return df.agg(F.max(day_col)).scalar()
