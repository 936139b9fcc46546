"""Forecast daily gross revenue per category.

The forecast is the category's level times a day-of-week seasonal index (the ratio of that weekday
to its weekly mean). Both use all training days, with older days weighted less in the level. The
index is a median, so a single outlier order does not cause a spike in every later week. Facts are
first aggregated by category and day, so each window partition holds one row per day.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.calendar import max_day
from tillhouse.sources.scratch import materialize
from tillhouse.tables import TOTAL

HOLDOUT_DAYS = 28
# Half-life of the exponential decay that weights each week in the level.
HALF_LIFE_WEEKS = 2


def backtest(facts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return actual revenue, the forecast (``pronostico``) and a baseline for each holdout day.

    The seasonal naive baseline (``ultima_semana``) is the same weekday of the last training week.
    """
    is_training = F.col("age") >= HOLDOUT_DAYS
    train_revenue = F.when(is_training, F.col("revenue_bruto").cast("double"))
    category_window = Window.partitionBy("categoria")
    weekday_window = Window.partitionBy("categoria", F.dayofweek("fecha_dia"))
    week_offset = F.floor((F.col("age") - HOLDOUT_DAYS) / 7)
    week_window = Window.partitionBy("categoria", week_offset)
    weight = F.when(is_training, F.pow(0.5, week_offset / HALF_LIFE_WEEKS))

    full_week_mean = F.when(
        F.count(train_revenue).over(week_window) == 7,
        F.avg(train_revenue).over(week_window),
    )
    level = F.try_divide(
        F.sum(train_revenue * weight).over(category_window),
        F.sum(weight).over(category_window),
    )
    forecast = level * F.coalesce(F.median("ratio").over(weekday_window), F.lit(1.0))
    return (
        _build_daily_series(facts_df, products_df)
        .repartition("categoria")
        .withColumn("ratio", F.try_divide(train_revenue, full_week_mean))
        .withColumns(
            {
                "pronostico": F.greatest(forecast, F.lit(0.0)),
                "ultima_semana": F.sum(
                    F.when(week_offset == 0, train_revenue).otherwise(0.0)
                ).over(weekday_window),
            }
        )
        .where(~is_training)
        .select(
            "categoria", "fecha_dia", "revenue_bruto", "pronostico", "ultima_semana"
        )
    )


def sum_absolute_errors(backtest_df: DataFrame) -> Row:
    """Return the total absolute errors of the ``model`` and the ``baseline``."""
    actual = F.col("revenue_bruto")
    return backtest_df.agg(
        F.sum(F.abs(F.col("pronostico") - actual)).alias("model"),
        F.sum(F.abs(F.col("ultima_semana") - actual)).alias("baseline"),
    ).first()


def _build_daily_series(facts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Build a zero-filled daily gross revenue series for each category.

    The series covers every day since the category's first fact and the whole holdout period.
    ``age`` is the number of days before the latest date across all facts.
    """
    daily_revenue_df = (
        facts_df.groupBy("producto_id", "fecha_dia")
        .agg(total("revenue_bruto").alias("revenue_bruto"))
        .join(products_df.select("producto_id", "categoria"), "producto_id", "left")
        .groupBy("categoria", "fecha_dia")
        .agg(total("revenue_bruto").alias("revenue_bruto"))
    )
    daily_revenue_df = materialize(daily_revenue_df, "days")
    latest_date = F.col("newest")
    max_age = F.greatest(F.datediff(latest_date, "first"), F.lit(HOLDOUT_DAYS - 1))
    date_spine_df = (
        daily_revenue_df.dropna(subset="categoria")
        .groupBy("categoria")
        .agg(F.min("fecha_dia").alias("first"))
        .withColumn("newest", max_day(daily_revenue_df, "fecha_dia"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), max_age)))
        .select("categoria", "age", F.date_sub(latest_date, "age").alias("fecha_dia"))
    )
    return date_spine_df.join(
        daily_revenue_df, ["categoria", "fecha_dia"], "left"
    ).withColumn("revenue_bruto", F.coalesce("revenue_bruto", F.lit(0).cast(TOTAL)))
