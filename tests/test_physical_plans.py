"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from tests.support import get_executed_plan
from tillhouse.queries import discover_queries

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def plan(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda query_name: get_executed_plan(
        discover_queries()[query_name](spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("normalize_lines", 0),
        ("profile_csv_headers", 0),
        ("dedup_cross_source", 1),
        ("build_fact_lines", 1),
        ("approx_heavy_keys", 1),
        ("build_dim_cliente", 2),
    ],
)
def test_cleaning_has_expected_shuffle_count_and_no_python_udfs(plan, name, shuffles):
    executed_plan = plan(name)
    assert executed_plan.count("Exchange ") == shuffles
    assert "Python" not in executed_plan


def test_deduplication_aggregates_before_shuffle_and_prunes_description(plan):
    pre_shuffle_plan = plan("build_fact_lines").split("Exchange ")[1]
    assert "partial_min" in pre_shuffle_plan
    assert "description" not in pre_shuffle_plan


def test_reject_log_shuffles_only_sales_with_non_positive_prices(plan):
    assert re.search(
        r"Filter .*<= 0\.0000", plan("build_reject_log").split("Exchange ")[1]
    )


def test_report_uses_column_pruning_and_predicate_pushdown(plan):
    executed_plan = plan("report_country_tickets")
    assert "EqualTo(tipo_linea,VENTA)" in executed_plan
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", executed_plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "invoice_no",
        "pais",
        "revenue_bruto",
        "tipo_linea",
    ]


def test_rankings_aggregate_before_join_and_avoid_global_sort(plan):
    executed_plan = plan("report_top_net_products")
    assert (
        executed_plan.index("TakeOrderedAndProject")
        < executed_plan.index("Join")
        < executed_plan.index("HashAggregate")
    )
