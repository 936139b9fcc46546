"""Predict, at the time of sale, whether a line item will be returned."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.returns import CUSTOMER_PRODUCT_KEY
from tillhouse.operators.calendar import max_day
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize
from tillhouse.tables import DAY
from tillhouse.vocabulary import NO_CATEGORY
from tillhouse.warehouse.views import of_identified, filter_returns, sales

RETURN_WINDOW_DAYS = 30
# Sales still inside the return window are excluded, as they may yet be returned. Training data ends
# one return window before the oldest test sale, so all training labels were known by then.
MAX_TEST_SALE_AGE_DAYS = 150
# Smoothing: a product's or customer's own rate weighs as much as the prior after this many sales.
PRIOR_SALES = 30


def label_sales(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return sales to identified customers with their ``age``, category and ``devuelta`` label.

    Returns are bucketed into 30-day periods. A sale counts as returned if it precedes the last
    return in its own period, or if the first return in the next period is within the return window.
    Each sale therefore joins at most two aggregate rows, however many returns a customer made.
    """
    event_time = F.col("fecha_utc")
    period = F.floor(F.unix_date(event_time.cast(DAY)) / RETURN_WINDOW_DAYS).alias(
        "period"
    )
    period_returns = (
        filter_returns(facts)
        .groupBy(*CUSTOMER_PRODUCT_KEY, period)
        .agg(F.min(event_time).alias("first"), F.max(event_time).alias("last"))
    )
    next_period_returns = period_returns.withColumn("period", F.col("period") - 1)
    deadline = event_time + F.make_dt_interval(F.lit(RETURN_WINDOW_DAYS))
    is_returned = (F.col("last") > event_time) | (F.col("first") <= deadline)
    return (
        of_identified(sales(facts), customers)
        .select("*", period)
        .transform(
            skew_join,
            period_returns.drop("first"),
            [*CUSTOMER_PRODUCT_KEY, "period"],
            "left",
        )
        .transform(
            skew_join,
            next_period_returns.drop("last"),
            [*CUSTOMER_PRODUCT_KEY, "period"],
            "left",
        )
        .join(products.select("producto_id", "categoria"), "producto_id", "left")
        .select(
            "transaccion_id",
            *CUSTOMER_PRODUCT_KEY,
            F.coalesce("categoria", F.lit(NO_CATEGORY)).alias("categoria"),
            "precio_unitario",
            F.datediff(max_day(facts, "fecha_dia"), "fecha_dia").alias("age"),
            F.coalesce(is_returned, F.lit(False)).alias("devuelta"),
        )
    )


def predict_returns(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Predict ``riesgo`` for the test sales using a logistic regression trained on older sales."""
    labelled = materialize(label_sales(facts, products, customers), "sales")
    training = labelled.where(
        F.col("age") > MAX_TEST_SALE_AGE_DAYS + RETURN_WINDOW_DAYS
    )
    test = labelled.where(
        F.col("age").between(RETURN_WINDOW_DAYS + 1, MAX_TEST_SALE_AGE_DAYS)
    )
    base_rate = training.agg(F.avg(_label_column())).first()[0] or 0.0
    risk = F.lit(base_rate)
    if 0 < base_rate < 1:
        examples = _with_features(training, training, base_rate, own_outcome_known=True)
        test = _with_features(test, training, base_rate, own_outcome_known=False)
        risk = _fit_risk_model(examples)
    return test.select("transaccion_id", "devuelta", risk.alias("riesgo"))


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the risk scores, or None unless both classes are present."""
    if predictions.select("devuelta").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="riesgo")
    return evaluator.evaluate(predictions.withColumn("label", _label_column()))


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return it as a native expression over ``features`` for Spark codegen."""
    vectors = examples.select(array_to_vector("features"), _label_column()).toDF(
        "features", "label"
    )
    model = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(vectors)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _label_column() -> Column:
    return F.col("devuelta").cast("double")


def _with_features(
    df: DataFrame, history: DataFrame, base_rate: float, own_outcome_known: bool
) -> DataFrame:
    """Add ``features`` from price and smoothed return rates by category, product and customer.

    Set ``own_outcome_known`` for rows that are part of ``history``. Their rates are then computed
    leave-one-out to prevent target leakage.
    """
    own_sales, own_returns = (1, _label_column()) if own_outcome_known else (0, 0)

    def smoothed_rate(key: str, prior: Column) -> Column:
        smoothed_returns = F.col(f"{key}_returns") - own_returns + prior * PRIOR_SALES
        return smoothed_returns / (F.col(f"{key}_sales") - own_sales + PRIOR_SALES)

    for key in ("categoria", *CUSTOMER_PRODUCT_KEY):
        counts = history.groupBy(key).agg(
            F.count("*").alias(f"{key}_sales"),
            F.count_if("devuelta").alias(f"{key}_returns"),
        )
        df = skew_join(df, counts, [key], "left").fillna(0, counts.drop(key).columns)

    category_rate = smoothed_rate("categoria", F.lit(base_rate))
    rates = (
        category_rate,
        smoothed_rate("producto_id", category_rate),
        smoothed_rate("cliente_id", F.lit(base_rate)),
    )
    features = F.array(
        *(F.log(rate / (1 - rate)) for rate in rates), F.log1p("precio_unitario")
    )
    return df.withColumn("features", features)
