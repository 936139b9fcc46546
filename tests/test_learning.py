"""Tests for model quality on holdout data and for data leakage."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward import line
from tests.support import assert_matches_sql, assert_same_rows, create_df, run_sql
from tillhouse.learning import categories, forecast, queries, return_risk, segments, sql
from tillhouse.learning.recommendations import PRIOR_PURCHASES, Purchases, Recommender
from tillhouse.sources.folder import DataFolder
from tillhouse.tables import CUSTOMERS, FACTS, PRODUCTS


@pytest.fixture(params=["sample", "large_sample"])
def data(spark, request) -> DataFolder:
    return DataFolder(spark, request.getfixturevalue(f"{request.param}_dir"))


@pytest.fixture
def sample(spark, sample_dir) -> DataFolder:
    return DataFolder(spark, sample_dir)


def in_last_days(data: DataFolder, days: int):
    max_date = data.facts.agg(F.max("fecha_dia")).first()[0]
    return F.col("fecha_dia") > max_date - timedelta(days)


def test_category_classifier_meets_holdout_accuracy_threshold(data):
    predictions = categories.predict_categories(data.products)
    test_rows = predictions.where(F.col("conjunto") == categories.TEST).collect()
    accuracy = np.mean([row.categoria == row.categoria_predicha for row in test_rows])
    assert accuracy >= 0.7
    assert categories.compute_accuracy(predictions) == pytest.approx(accuracy)


def test_category_predictions_ignore_holdout_labels_and_case(sample):
    is_holdout = F.col("producto_id") % categories.TEST_SPLIT_MODULUS == 0
    overrides = {
        "categoria": F.when(is_holdout, "Ropa").otherwise(F.col("categoria")),
        "nombre": F.replace(
            F.lower("nombre"), F.lit("sin_descripcion"), F.lit("SIN_DESCRIPCION")
        ),
    }
    assert_same_rows(
        *(
            categories.predict_categories(products).select(
                "producto_id", "categoria_predicha"
            )
            for products in (sample.products, sample.products.withColumns(overrides))
        )
    )


def test_segment_clusters_are_compact_and_converged(data):
    customers = queries.learn_customer_segments(data.spark, data.location).toPandas()
    features = np.log1p(
        customers[list(segments.FEATURE_COLUMNS)].to_numpy(float).clip(min=0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers["segmento"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("alike", [True, False])
@pytest.mark.parametrize("buyers", range(1, 7))
def test_assigns_segment_to_every_buyer_in_tiny_dataset(spark, buyers, alike):
    sales = [line(cliente_id=i, quantity=1 if alike else 3**i) for i in range(buyers)]
    customers = create_df(
        spark, [(i, str(i), None, False) for i in range(buyers)], CUSTOMERS.schema
    )
    rows = segments.segment_customers(
        create_df(spark, sales, FACTS.schema), customers
    ).collect()
    segment_ids = {row.segmento for row in rows}
    assert sorted(int(row.customer_id) for row in rows) == list(range(buyers))
    assert segment_ids <= set(range(5)) and (len(segment_ids) == 1) == (
        alike or buyers == 1
    )


def test_recommends_ten_unpurchased_products_with_correct_hit_flags(spark, data_dir):
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    for customer, stock_code, is_holdout in zip(
        *run_sql(sql.PURCHASES, data_dir).to_pydict().values()
    ):
        if is_holdout:
            holdout_purchases.add((customer, stock_code))
        else:
            train_purchases[customer].add(stock_code)
    train_products = set().union(*train_purchases.values())

    ranks_by_customer = defaultdict(dict)
    for row in queries.learn_recommendations(spark, data_dir).collect():
        assert row.acierto == ((row.customer_id, row.stock_code) in holdout_purchases)
        ranks_by_customer[row.customer_id][row.stock_code] = row.posicion
    assert ranks_by_customer.keys() <= train_purchases.keys()
    for customer, products in train_purchases.items():
        eligible = train_products - products
        assert ranks_by_customer[customer].keys() <= eligible
        assert sorted(ranks_by_customer[customer].values()) == list(
            range(1, min(len(eligible), 10) + 1)
        )


def test_recommendations_match_brute_force_top_ten(sample):
    purchases = Purchases.split(sample.facts, sample.products, sample.customers)
    model = Recommender.fit(purchases.training, sample.products)
    baseline = model.best_sellers_only().recommend()
    assert_matches_sql(baseline, sql.BEST_SELLER_RECOMMENDATIONS, sample.location)

    interactions = purchases.training.toPandas().value_counts().unstack(fill_value=0)
    product_ranges = (
        model.shelves.where("range != ''").toPandas().set_index("stock_code")["range"]
    )
    range_counts = (
        interactions.T.groupby(product_ranges.reindex(interactions.columns))
        .transform("sum")
        .T
    )
    affinity = (range_counts / range_counts.sum()).fillna(
        0
    ) + PRIOR_PURCHASES / interactions.to_numpy().sum()
    scores = (affinity * interactions.sum()).where(interactions == 0)
    for customer, recommendations in (
        model.recommend().toPandas().groupby("customer_id")
    ):
        recommended_scores = scores.loc[
            customer, recommendations.sort_values("posicion")["stock_code"]
        ]
        assert list(recommended_scores) == pytest.approx(
            list(scores.loc[customer].nlargest(10))
        )


def test_recommender_outperforms_best_seller_baseline(spark, large_sample_dir):
    data = DataFolder(spark, large_sample_dir)
    purchases = Purchases.split(data.facts, data.products, data.customers)
    model = Recommender.fit(purchases.training, data.products)
    model_hits, baseline_hits = (
        purchases.mark_hits(recommender.recommend()).where("acierto").count()
        for recommender in (model, model.best_sellers_only())
    )
    assert model_hits > baseline_hits


def test_return_risk_model_meets_auc_threshold(spark, large_sample_dir):
    predictions = queries.learn_return_risk(spark, large_sample_dir)
    lines = predictions.toPandas()
    num_positive = lines["devuelta"].sum()
    num_negative = (~lines["devuelta"]).sum()
    rank_sum = lines["riesgo"].rank()[lines["devuelta"]].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert lines["riesgo"].between(0, 1).all()
    assert auc >= 0.62
    assert return_risk.area_under_roc(predictions) == pytest.approx(auc, abs=0.001)


def test_risk_scores_do_not_depend_on_test_period_returns(sample):
    in_test_period = in_last_days(sample, return_risk.MAX_TEST_SALE_AGE_DAYS + 1)
    line_type = F.col("tipo_linea")
    masked_line_type = F.when(
        in_test_period & (line_type == "DEVOLUCION"), "AJUSTE"
    ).otherwise(line_type)

    def predict_risks(facts) -> dict[int, float]:
        predictions = return_risk.predict_returns(
            facts, sample.products, sample.customers
        )
        return dict(predictions.drop("devuelta").collect())

    original = predict_risks(sample.facts)
    masked = predict_risks(sample.facts.withColumn("tipo_linea", masked_line_type))
    assert original == pytest.approx(masked)


def test_forecast_outperforms_seasonal_naive_baseline(data):
    errors = forecast.sum_absolute_errors(forecast.backtest(data.facts, data.products))
    assert 0 < errors.model < errors.baseline


def test_forecast_does_not_depend_on_holdout_revenue(sample):
    factor = F.when(in_last_days(sample, forecast.HOLDOUT_DAYS), 100).otherwise(1)
    inflated_df = sample.facts.withColumn(
        "revenue_bruto", F.col("revenue_bruto") * factor
    )
    assert_same_rows(
        *(
            forecast.backtest(facts, sample.products).drop("revenue_bruto")
            for facts in (sample.facts, inflated_df)
        )
    )


def run_forecast(spark, daily_units: list[int]) -> list[float]:
    daily_sales = (
        (datetime(2023, 1, 2) + timedelta(i), units)
        for i, units in enumerate(daily_units)
    )
    facts = create_df(
        spark,
        [line(time=day, quantity=units, price="1") for day, units in daily_sales],
        FACTS.schema,
    )
    products = create_df(
        spark, [(line()["producto_id"], "P1", None, "Hogar")], PRODUCTS.schema
    )
    return [
        row.pronostico
        for row in forecast.backtest(facts, products).orderBy("fecha_dia").collect()
    ]


@pytest.mark.parametrize(
    ("days", "level"), [(1, 0), (28, 0), (31, 100), (42, 100), (56, 100)]
)
def test_short_constant_series_yields_constant_forecast(spark, days, level):
    assert run_forecast(spark, [100] * days) == pytest.approx([level] * 28)


def test_oldest_weeks_contribute_to_weekday_seasonality(spark):
    weekly_pattern = [40, 5, 5, 5, 5, 5, 5]
    assert run_forecast(spark, weekly_pattern * 60 + [10] * 7 * 44) == pytest.approx(
        weekly_pattern * 4
    )
