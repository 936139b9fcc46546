"""Tests for column expressions against hand-computed values. All inputs are synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, records
from tillhouse.functions import csv_text, dates, json_text, numbers, text
from tillhouse.tables import RATE


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to strings and maps inputs to outputs."""

    def evaluate(column_func, inputs) -> dict:
        df = create_df(spark, [(value,) for value in inputs], "text string")
        results = records(df.withColumn("out", column_func("text")))
        return {row["text"]: row["out"] for row in results}

    return evaluate


def test_trim_and_regex_match_use_same_whitespace_characters(apply):
    expected = {f"{space}7{space}": "7" for space in text.WHITE_SPACE}
    assert apply(text.trimmed, expected) == expected
    assert (
        apply(lambda column: text.extract_full_match(column, "(7)"), expected)
        == expected
    )


def test_trims_leading_and_trailing_whitespace_independently(apply):
    edge_chars = [
        *text.WHITE_SPACE,
        "",
        "\x00",
        "\x1f",
        "!",
        "~",
        "\x7f",
        "à",
        "Å",
        "€",
    ]
    inputs = {
        first + middle + last
        for first in edge_chars
        for middle in ("", "a b")
        for last in edge_chars
    }
    expected = {value: value.strip(text.WHITE_SPACE) for value in inputs} | {None: None}
    assert apply(text.trimmed, expected) == expected


def test_normalizes_product_codes(apply):
    expected = {
        "\xa0p1\t": "P1",
        "ñ 5": "Ñ 5",
        " ": "",
        "\u200bx": "\u200bX",
        None: None,
    }
    assert apply(text.product_code, expected) == expected


def test_tokenizes_into_uppercase_words(apply):
    expected = {
        "Mochila, añil (2)": ["MOCHILA", "AÑIL", "2"],
        "a_b": ["A", "B"],
        "--": [],
    }
    assert apply(text.words, expected) == expected


def test_parses_quantities(apply):
    expected = {"+3": 3, " -07\xa0": -7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "1.5", "1e3", "٣", "1 2", "-", "", None])
    assert apply(numbers.parse_quantity, expected) == expected


def test_parses_prices(apply):
    valid_prices = {
        "2.5": "2.5",
        ".5": "0.5",
        "7.": "7",
        "0.33505": "0.3351",
        "-0.00005": "-0.0001",
    }
    expected = {price: Decimal(value) for price, value in valid_prices.items()}
    expected |= dict.fromkeys(
        ["2,55", "1e2", "NaN", ".", "1.2.3", "9" * 15, "£4", "", None]
    )
    assert apply(numbers.parse_price, expected) == expected


def test_parses_customer_numbers(apply):
    expected = {
        "300052.0": "300052",
        " 007 ": "7",
        "8.9": "8",
        "0": "0",
        "1" * 18: "1" * 18,
    }
    expected |= dict.fromkeys(["1" * 19, "-7", "N/D", ".5", "", None])
    assert apply(numbers.parse_customer_number, expected) == expected


def test_parses_export_times_without_timezone_adjustment(apply):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    expected = dict.fromkeys(["3/10/2024 2:30", "\t2024-03-10 02:30:00 "], dst_gap_time)
    expected |= {" 02/29/2024 09:05\n": datetime(2024, 2, 29, 9, 5)}
    expected |= dict.fromkeys(
        ["2/30/2024 1:00", "7/4/2024 24:10", "13/1/2024 1:00", "3/1/24 1:00"]
    )
    expected |= dict.fromkeys(
        ["2024-03-10", "2024-03-10T02:30:00", "0000-01-01 00:00:00", None]
    )
    assert apply(dates.parse_export_time, expected) == expected


def test_utc_timestamp_round_trip(apply):
    expected = {"2024-03-10 02:30:00+00:00": "2024-03-10 02:30:00+00:00"}
    expected |= dict.fromkeys(
        ["2024-03-10 02:30:00+01:00", "2024-03-10 02:30:00", "NaT"]
    )
    assert (
        apply(
            lambda column: dates.format_utc_timestamp(
                dates.parse_utc_timestamp(F.col(column))
            ),
            expected,
        )
        == expected
    )


def test_amounts_round_half_away_from_zero_and_overflow_to_null(spark):
    lines = [
        (3, Decimal("0.335")),
        (-3, Decimal("0.335")),
        (2**31 - 1, Decimal(10**13)),
    ]
    df = create_df(spark, lines, "units int, price decimal(18,4)")
    amounts = df.select(numbers.amount(F.col("units"), F.col("price"))).collect()
    assert [value for (value,) in amounts] == [Decimal("1.01"), Decimal("-1.01"), None]


def test_exact_ratio_avoids_double_rounding(spark):
    rng = random.Random(1)
    pairs = [(49_999_999, 10**12), (1, 20_000), (-1, 20_000), (5, 0)]
    pairs += [(rng.randrange(-999, 999), rng.randrange(200, 4000)) for _ in range(2000)]
    ratio = numbers.exact_ratio(F.col("top"), F.col("bottom"), RATE)
    df = create_df(spark, pairs, "top long, bottom long")
    for numerator, denominator, actual in df.select("*", ratio).collect():
        if denominator == 0:
            assert actual is None
        else:
            basis_points = floor(
                abs(Fraction(numerator, denominator)) * 10_000 + Fraction(1, 2)
            )
            assert (
                actual
                == Decimal(basis_points if numerator > 0 else -basis_points) / 10_000
            )


def test_extracts_only_top_level_json_strings(apply):
    expected = {'{"a": "\\u00f1"}': "ñ", '{"b": 1, "a": ""}': ""}
    expected |= dict.fromkeys(
        ['{"a": 5}', '{"a": null}', '{"b": {"a": "x"}}', '["a"]', "null"]
    )
    actual = apply(
        lambda column: json_text.json_string(
            json_text.extract_json_fields(column, "a")["a"]
        ),
        expected,
    )
    assert actual == expected


def test_csv_text_round_trip(apply):
    rng, expected = random.Random(2), {}
    for ending in ["\n", "\r\n"] * 40:
        tokens = ["a", "ñ", ",", '"', "\n", "\r\n", " ", "\\"]
        rows = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(5)))
                for _ in range(num_fields)
            ]
            for num_fields in (2, 4, 3, 2)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=ending).writerows(rows)
        expected[buffer.getvalue()] = rows

    def parse_csv(column: str):
        return F.transform(
            csv_text.split_csv_records(F.col(column)),
            lambda record: F.transform(
                csv_text.split_csv_fields(record), csv_text.unquoted
            ),
        )

    assert apply(parse_csv, expected) == expected
