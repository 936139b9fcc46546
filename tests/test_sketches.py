"""Tests for sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import records, run_sql
from tillhouse.analytics import queries, sql
from tillhouse.analytics.sketches import QUANTILES
from tillhouse.profiling.exports import find_heavy_hitters


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Use the large sample instead of the default, since sketches are exact on small inputs."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (queries.approx_distinct_buyers, sql.EXACT_DISTINCT_BUYERS),
        (queries.approx_active_customers, sql.EXACT_ACTIVE_CUSTOMERS),
    ],
    ids=["buyers", "active"],
)
def test_line_counts_are_exact_and_distinct_counts_within_tolerance(
    spark, data_dir, query, exact
):
    def index_by_key(rows: list[dict]) -> dict:
        return {key: metrics for key, *metrics in (row.values() for row in rows)}

    estimated = index_by_key(records(query(spark, data_dir)))
    expected = index_by_key(run_sql(exact, data_dir).to_pylist())
    assert estimated.keys() == expected.keys()
    for key, (line_count, *distinct_counts) in expected.items():
        assert estimated[key][0] == line_count
        assert estimated[key][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_ticket_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    countries = run_sql(sql.SORTED_TICKETS, data_dir).to_pylist()
    result = queries.approx_ticket_quantiles(spark, data_dir)
    estimates = {row["pais"]: row for row in records(result)}
    assert len(estimates) == len(countries)
    for country in countries:
        invoice_totals = country["tickets"]
        estimate = estimates[country["pais"]]
        assert estimate["facturas"] == len(invoice_totals)
        tolerance = 0.005 * len(invoice_totals) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(invoice_totals, estimate[name]) + 1
            max_rank = bisect_right(invoice_totals, estimate[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(invoice_totals)
                <= max_rank + tolerance
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 300, None)
        .when(bucket < 310, "just")
        .when(bucket < 315, "light")
    )
    df = spark.range(400_000).select(
        value.otherwise(F.col("id").cast("string")).alias("code")
    )
    (heavy_hitter,) = find_heavy_hitters(df, ["code"]).collect()
    assert (heavy_hitter.valor, heavy_hitter.filas_total) == ("just", 400_000)
    assert 4000 <= heavy_hitter.filas <= 4000 * 1.03
