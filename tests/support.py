"""Shared test helpers for collecting results, running DuckDB queries and writing small tables."""

import csv
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

Record = Mapping[str, Any]


def create_arrow_table(rows: Iterable[Record | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Record | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[Record | tuple], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_csv(path: Path, header: str, rows: Iterable[Iterable], **dialect) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="latin-1", newline="") as file:
        csv.writer(file, **dialect).writerows([header.split(","), *rows])
    return str(path)


def make_export_row(**overrides: str | None) -> dict[str, str | None]:
    """Build an eight-field export row for a valid sale, with optional field overrides."""
    return {
        "invoice_no": "1",
        "stock_code": "P1",
        "description": "TAZA",
        "quantity": "1",
        "invoice_date": "3/10/2024 2:30",
        "unit_price": "2.5",
        "customer_id": "7",
        "country": "Valdurnia",
        **overrides,
    }


def to_staged_fields(record: Sequence[str]) -> list:
    """Convert a CSV record to staged values; empty fields and invalid numbers become null."""
    fields = [field or None for field in record]
    quantity = record[3].strip()
    price = record[5].strip()
    fields[3] = fields[5] = None
    if re.fullmatch("[+-]?[0-9]+", quantity) and -(2**31) <= int(quantity) < 2**31:
        fields[3] = int(quantity)
    if (
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", price)
        and abs(Decimal(price)) < 10**14
    ):
        fields[5] = Decimal(price).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return fields


def records(rows: DataFrame) -> list[dict[str, Any]]:
    return rows.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: Iterable[Record] | DataFrame) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(_normalize_value(value) for value in row.values()) for row in rows
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return f"{value:.12g}"
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(
    actual: Iterable[Record] | DataFrame, expected: Iterable[Record] | DataFrame
):
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, extra_columns: Iterable[str] = ()
):
    """Assert that rows and types match the SQL output, with exactly ``extra_columns`` added."""
    expected = run_sql(sql, data_dir)
    assert sorted(result_df.columns) == sorted([*expected.column_names, *extra_columns])
    actual_df = result_df.select(*expected.column_names)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(actual_df, expected.to_pylist())


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scanned_files(rows: DataFrame, table: str) -> list[str]:
    """Return the DataFrame's input files that belong to the given table."""
    return [path for path in rows.inputFiles() if f"/{table}/" in path]
