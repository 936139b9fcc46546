"""Predefined queries that train models on a stored warehouse and log their holdout metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import categories, forecast, return_risk, segments
from tillhouse.learning.recommendations import Purchases, Recommender, count_hits
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


def learn_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every named product, training on manually labelled products."""
    products_df = DataFolder(spark, data_dir).products
    predictions_df = materialize(
        categories.predict_categories(products_df), "categories"
    )
    log.info(
        "Category accuracy on held-out products: %s",
        categories.compute_accuracy(predictions_df),
    )
    return predictions_df


def learn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster identified customers into five segments by purchasing behaviour."""
    data = DataFolder(spark, data_dir)
    return segments.segment_customers(data.facts, data.customers)


def learn_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer and flag those purchased in the last 90 days."""
    data = DataFolder(spark, data_dir)
    purchases = Purchases.split(data.facts, data.products, data.customers)
    model = Recommender.fit(purchases.training, data.products)
    recommendations_df = materialize(purchases.mark_hits(model.recommend()), "offers")
    baseline_df = purchases.mark_hits(model.best_sellers_only().recommend())
    log.info(
        "Hits: %d by the model, %d by best sellers",
        *count_hits(recommendations_df, baseline_df)
    )
    return recommendations_df


def learn_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 30-day return probability of recent sales, alongside the actual outcome."""
    data = DataFolder(spark, data_dir)
    predictions_df = return_risk.predict_returns(
        data.facts, data.products, data.customers
    )
    predictions_df = materialize(predictions_df, "risks")
    log.info(
        "Return risk, area under the ROC curve: %s",
        return_risk.area_under_roc(predictions_df),
    )
    return predictions_df


def forecast_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily gross revenue per category for the last four weeks."""
    data = DataFolder(spark, data_dir)
    backtest_df = materialize(forecast.backtest(data.facts, data.products), "forecast")
    errors = forecast.sum_absolute_errors(backtest_df)
    log.info(
        "Forecast error: %s, against %s for repeating a week",
        errors.model,
        errors.baseline,
    )
    return backtest_df.drop("ultima_semana")
