"""Tests for reports and analytics on small synthetic datasets with hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.awkward import line
from tests.support import create_df
from tillhouse.analytics import customers as buyers
from tillhouse.analytics import returns, revenue
from tillhouse.quality import completeness
from tillhouse.reports import business
from tillhouse.tables import CUSTOMERS, FACTS, PRODUCTS
from tillhouse.vocabulary import DAILY, HISTORY

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
CUP, LAMP, SOCK, PEN = 1, 2, 3, 4
GUEST, FIRST, SECOND, THIRD = range(4)

# Invoice, month, customer, country, product, units and price.
# Cups and lamps intentionally tie on revenue.
LINES = [
    ("1", 1, FIRST, "Norte", CUP, 4, "5"),
    ("1", 1, FIRST, "Norte", LAMP, 2, "10"),
    ("2", 1, SECOND, "Sur", LAMP, 2, "10"),
    ("3", 2, FIRST, "Norte", CUP, 2, "10"),
    ("4", 2, GUEST, "Sur", SOCK, 1, "0.01"),
    ("C5", 2, SECOND, "Sur", LAMP, -1, "10"),
    ("6", 3, THIRD, "Este", SOCK, 3, "2"),
    ("C7", 3, FIRST, "Norte", CUP, -2, "5"),
    ("C8", 3, GUEST, "Sur", SOCK, -1, "2"),
]


@pytest.fixture
def facts(spark):
    rows = [
        line(invoice, time=datetime(2024, month, 1), quantity=units, price=price)
        | {"cliente_id": customer, "pais": country, "producto_id": product}
        for invoice, month, customer, country, product, units, price in LINES
    ]
    return create_df(spark, rows, FACTS.schema)


@pytest.fixture
def products(spark):
    rows = [
        (CUP, "A", "Taza", "Hogar"),
        (LAMP, "B", "Luz", "Hogar"),
        (SOCK, "C", None, "Ropa"),
    ]
    return create_df(
        spark, [*rows, (PEN, "D", "SIN_DESCRIPCION", "Papeleria")], PRODUCTS.schema
    )


@pytest.fixture
def customers(spark):
    rows = [
        (GUEST, "UNKNOWN", None, True),
        *((i, str(i), None, False) for i in (1, 2, 3)),
    ]
    return create_df(spark, rows, CUSTOMERS.schema)


def plain(df) -> list[tuple]:
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in df.collect()
    ]


def test_monthly_net_sales_attributes_returns_to_return_month(facts):
    assert plain(business.compute_monthly_net_sales(facts)) == [
        (JANUARY, 60, 0, 60),
        (FEBRUARY, 20.01, 10, 10.01),
        (MARCH, 6, 12, -6),
    ]


def test_product_rankings_break_ties_by_stock_code(facts, products):
    totals = business.compute_product_totals(facts, products)
    assert plain(business.compute_category_returns(totals)) == [
        ("Hogar", 80, 20, 25),
        ("Ropa", 6.01, 2, 33.28),
    ]
    assert plain(business.get_top_products_by_net_revenue(totals, 2)) == [
        ("A", "Taza", 30),
        ("B", "Luz", 30),
    ]
    assert plain(business.get_top_products_by_return_rate(totals, 2)) == [
        ("A", "Taza", 6, 2, 33.33),
        ("B", "Luz", 4, 1, 25),
    ]
    assert plain(business.get_top_products_by_returned_revenue_share(totals, 2)) == [
        ("C", None, "Ropa", 6.01, 2, 4.01, 33.28),
        ("A", "Taza", "Hogar", 40, 10, 30, 25),
    ]


def test_average_ticket_excludes_returns_and_rounds_half_up(facts, customers):
    assert plain(business.compute_sales_by_country(facts)) == [
        ("Norte", 2, 3, 20, 30),
        ("Sur", 2, 2, 10.01, 10.01),
        ("Este", 1, 1, 6, 6),
    ]
    by_customer_type = sorted(
        plain(business.compare_guest_and_identified_sales(facts, customers))
    )
    assert by_customer_type == [(False, 4, 5, 17.2, 86), (True, 1, 1, 0.01, 0.01)]


def test_unsold_products_are_counted_and_null_name_is_not_placeholder(products):
    assert plain(business.find_products_without_name(products)) == [
        ("D", "SIN_DESCRIPCION", "Papeleria")
    ]
    assert plain(business.count_products(products)) == [(4,)]


def test_equal_frequencies_get_equal_rfm_scores(facts, customers):
    columns = (
        "customer_id",
        "recencia",
        "frecuencia",
        "valor",
        "puntaje_r",
        "puntaje_f",
        "puntaje_m",
    )
    assert sorted(
        plain(buyers.compute_rfm_scores(facts, customers).select(*columns))
    ) == [
        ("1", 29, 2, 50, 2, 4, 4),
        ("2", 60, 1, 10, 1, 1, 2),
        ("3", 0, 1, 6, 4, 1, 1),
    ]


def test_cohort_retention_ignores_returns(facts, customers):
    assert sorted(plain(buyers.compute_cohort_retention(facts, customers))) == [
        (JANUARY, 0, 2, 2, 100, 60),
        (JANUARY, 1, 1, 2, 50, 20),
        (MARCH, 0, 1, 1, 100, 6),
    ]


def test_cube_counts_distinct_invoices_at_every_level(facts, products):
    cells = {row[:4]: row[4:] for row in plain(revenue.cube(facts, products))}
    assert cells[0, JANUARY, "Norte", "Hogar"] == (40, 0, 40, 1, 2)
    assert cells[5, None, "Sur", None] == (20.01, 12, 8.01, 4, 4)
    assert cells[6, None, None, "Hogar"] == (80, 20, 60, 5, 6)
    assert cells[7, None, None, None] == (86.01, 22, 64.01, 8, 9)
    assert len(cells) == 8 + 7 + 5 + 3 + 4 + 3 + 2 + 1


def test_monthly_bridge_decomposes_revenue_change(facts):
    # February: cup volume falls by 2 at the old price of 5, and the cup price rises by 5.
    # Socks are a new product, lamps are a lost product, and one lamp is returned.
    assert sorted(plain(revenue.compute_monthly_bridge(facts))) == [
        (FEBRUARY, -49.99, -10, 10, 0.01, -40, -10),
        (MARCH, -16.01, 0.02, 5.97, 0, -20, -2),
    ]


def test_only_statistically_significant_return_rates_are_outliers(spark, products):
    counts = {
        (CUP, 1): 20,
        (CUP, -1): 16,
        (LAMP, 1): 80,
        (LAMP, -1): 4,
        (SOCK, 1): 1,
        (SOCK, -1): 1,
    }
    rows = [
        line(producto_id=p, quantity=units)
        for (p, units), n in counts.items()
        for _ in range(n)
    ]
    (outlier,) = plain(
        returns.find_return_rate_outliers(
            create_df(spark, rows, FACTS.schema), products
        )
    )
    # The category return rate is 20%, so 4 cup returns are expected. The score is
    # 2 * (sqrt(16) - sqrt(4)), and the 12 excess returns are worth 2.50 each.
    assert outlier == ("A", "Taza", "Hogar", 20, 16, 4, 4, 30)


def test_finds_gaps_in_invoice_numbers(spark):
    rows = [(HISTORY, number) for number in ("1", "C2", "2", "6", "7", "x", None)]
    rows += [(DAILY, number) for number in ("4", "A7", "100")]
    assert sorted(
        plain(
            completeness.find_invoice_gaps(
                create_df(spark, rows, "fuente string, invoice_no string")
            )
        )
    ) == [
        (HISTORY, 3, 5, 3, 1),
        (DAILY, 5, 6, 2, 1),
        (DAILY, 8, 99, 92, 0),
    ]


def test_file_volume_alert_requires_both_ratio_and_deviation_thresholds(spark):
    weekday_cases = [
        ([10, 10, 11, 11, 4], "bajo"),
        ([10, 10, 11, 11, 5], None),
        ([10, 10, 11, 90, 21], "alto"),
        ([1, 3, 9, 12, 7], None),
        ([1, 3, 9, 12, 0], "sin_archivo"),
        ([10, 10, 10, 10, 20], None),
    ]
    rows = [
        (JANUARY + timedelta(7 * week + weekday),)
        for weekday, (row_counts, _) in enumerate(weekday_cases)
        for week, row_count in enumerate(row_counts)
        for _ in range(row_count)
    ]
    days = sorted(
        completeness.check_file_volumes(
            create_df(spark, rows, "fecha_archivo date")
        ).collect()
    )
    assert [day.alerta for day in days] == [None] * 28 + [
        alert for _, alert in weekday_cases
    ]
