"""Tests for business rules on handwritten rows and for rejected-record payloads."""

import json
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_export_row, create_df, records, run_sql
from tillhouse.cleaning import members, queries, sql
from tillhouse.cleaning.facts import to_fact_lines
from tillhouse.cleaning.lines import LINE_COLUMNS, normalize
from tillhouse.cleaning.rejects import (
    RejectRules,
    rejected,
    validate_lines,
    filter_valid_lines,
)
from tillhouse.sources.exports import COMMON_COLUMNS, typed
from tillhouse.sources.sql import RAW_ROWS
from tillhouse.tables import TEXT, schema
from tillhouse.vocabulary import DAILY, HISTORY, UNPRICED_SALE

RAW_SCHEMA = schema(**dict.fromkeys(COMMON_COLUMNS, TEXT))


@pytest.fixture
def screened(spark):
    def validate_rows(*rows: dict, rules: RejectRules = RejectRules.PRICE):
        return validate_lines(
            typed(
                create_df(spark, [{"fuente": DAILY, **row} for row in rows], RAW_SCHEMA)
            ),
            rules,
        )

    return validate_rows


def test_deduplication_prefers_history_regardless_of_formatting(screened):
    (line,) = screened(
        make_export_row(
            stock_code=" p1", unit_price="2.50", invoice_date="1/1/2020 0:00"
        ),
        make_export_row(stock_code="P1\xa0", customer_id="8.0", fuente=HISTORY),
        make_export_row(invoice_date=None, fuente=HISTORY),
    ).collect()
    assert (line.fuente, line.customer_id, line.copias) == (HISTORY, "8", 3)


def test_revenue_and_natural_key_by_line_type(screened):
    rows = [
        make_export_row(quantity=quantity, unit_price="0.335")
        for quantity in ("3", "-3", "0", None)
    ]
    lines_by_quantity = {
        line.cantidad: line for line in to_fact_lines(screened(*rows)).collect()
    }
    amount = Decimal("1.01")
    assert {quantity: line[-5:-1] for quantity, line in lines_by_quantity.items()} == {
        3: (amount, 0, amount, "VENTA"),
        -3: (0, amount, -amount, "DEVOLUCION"),
        0: (0, 0, 0, "AJUSTE"),
        None: (0, 0, 0, "AJUSTE"),
    }
    assert (
        lines_by_quantity[None].natural_key
        == f"{DAILY}|1|P1|7|2024-03-10 02:30:00+00:00|<NULL>|0.3350"
    )


def test_only_extended_rules_reject_more_than_unpriced_sales(screened):
    rows_by_reason = {
        UNPRICED_SALE: make_export_row(unit_price="0"),
        "precio_nulo": make_export_row(unit_price="2,55"),
        "restriccion_de_tabla": make_export_row(quantity="-1", unit_price="-1"),
        "stock_code_vacio": make_export_row(stock_code=" "),
    }
    labeled_rows = [
        row | {"invoice_no": reason} for reason, row in rows_by_reason.items()
    ]
    assert [
        line.invoice_no for line in rejected(screened(*labeled_rows)).collect()
    ] == [UNPRICED_SALE]
    extended_result = screened(*labeled_rows, rules=RejectRules.EXTENDED).collect()
    assert {line.invoice_no: line.motivo for line in extended_result} == {
        reason: reason for reason in rows_by_reason
    }


def test_product_name_is_most_frequent_among_valid_deduplicated_lines(screened):
    lines_df = screened(
        *[make_export_row(invoice_no="1", description="COPIED")] * 5,
        *(
            make_export_row(invoice_no=invoice_no, description=" TAZA")
            for invoice_no in "23"
        ),
        *(
            make_export_row(invoice_no=invoice_no, description="FREE", unit_price="0")
            for invoice_no in "456"
        ),
        make_export_row(stock_code="P2", description=" "),
    )
    product_names = dict(
        row[:2] for row in members.products(filter_valid_lines(lines_df)).collect()
    )
    assert product_names == {"P1": "TAZA", "P2": "SIN_DESCRIPCION"}


def test_price_reject_payload_contains_all_line_columns(spark, data_dir):
    def serialize_value(name: str, value) -> str | None:
        if isinstance(value, bool):
            return str(value).lower()
        return (
            None
            if value is None
            else f"{value}+00:00" if name == "fecha_utc" else str(value)
        )

    unpriced_sql = (
        f"FROM ({sql.DEDUP_CROSS_SOURCE}) WHERE quantity > 0 AND unit_price <= 0"
    )
    lines = run_sql(unpriced_sql, data_dir).to_pylist()
    rejects = records(queries.build_reject_log(spark, data_dir))
    assert_same_rows(
        [json.loads(reject["payload_original"]) for reject in rejects],
        [
            {name: serialize_value(name, line[name]) for name in LINE_COLUMNS}
            for line in lines
        ],
    )


def test_extended_reject_payload_is_raw_row_that_reproduces_rejected_line(
    spark, data_dir
):
    payloads = [
        json.loads(reject["payload_original"]) | {"fuente": reject["fuente"]}
        for reject in records(queries.reject_rules_extended(spark, data_dir))
    ]
    raw_rows = run_sql(RAW_ROWS, data_dir).select(COMMON_COLUMNS).to_pylist()
    raw_tuples = {tuple(row.values()) for row in raw_rows}
    assert all(
        tuple(value or None for value in payload.values()) in raw_tuples
        for payload in payloads
    )

    rejected_sql = (
        f"FROM ({sql.DEDUP_CROSS_SOURCE}) WHERE {sql.EXTENDED_REASON} IS NOT NULL"
    )
    assert_same_rows(
        normalize(typed(create_df(spark, payloads, RAW_SCHEMA))).select(*LINE_COLUMNS),
        run_sql(rejected_sql, data_dir).select(LINE_COLUMNS).to_pylist(),
    )
