"""Tests for CSV ingestion against Python's csv module. Malformed files are synthetic."""

import csv
import io
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.awkward import DAILY_HEADER, LANDING_FILES, HISTORY_HEADER
from tests.support import (
    assert_same_rows,
    make_export_row,
    create_df,
    to_staged_fields,
    write_csv,
)
from tillhouse.profiling.files import ROLE_FRAGMENTS
from tillhouse.profiling.queries import profile_csv_headers, resent_files
from tillhouse.sources import drop
from tillhouse.sources.exports import (
    COMMON_COLUMNS,
    DAILY_LAYOUT,
    HISTORY_LAYOUT,
    LAYOUTS,
    Export,
)
from tillhouse.sources.queries import ingest_csv_drop


def read_landing_files(data_dir: str) -> dict[str, list[list[str]]]:
    """Return each landing file's CSV records, including the header, keyed by file name."""
    buffers = {
        file["archivo"]: io.StringIO(file["contenido"].decode("latin-1"), newline="")
        for file in pq.read_table(f"{data_dir}/raw_archivos.parquet").to_pylist()
    }
    return {
        name: [record for record in csv.reader(buffer) if record]
        for name, buffer in buffers.items()
    }


def test_ingestion_matches_python_csv_reader(spark, data_dir):
    source_by_header = {
        tuple(layout.header.split(",")): layout.source for layout in LAYOUTS
    }
    expected = []
    for name, records in read_landing_files(data_dir).items():
        source = source_by_header.get(tuple(records[0])) if records else None
        if source is None:
            expected.append((name, "cabecera_desconocida"))
            continue
        for record in records[1:]:
            if len(record) == 8:
                expected.append((name, "ok", *to_staged_fields(record), source))
            else:
                expected.append((name, "mal_formado", *[None] * 8, source))
    result = ingest_csv_drop(spark, data_dir)
    assert_same_rows(result, create_df(spark, expected, result.schema.toNullable()))


def test_header_profile_reports_counts_and_column_roles(spark, data_dir):
    expected = []
    for name, rows in read_landing_files(data_dir).items():
        header, *records = rows or [[]]
        role_columns = (
            next((column for column in header if fragment in column.lower()), None)
            for fragment in ROLE_FRAGMENTS.values()
        )
        expected.append((name, len(header), len(records), *role_columns))
    result = profile_csv_headers(spark, data_dir)
    assert_same_rows(result, create_df(spark, expected, result.schema))


def test_resent_files_reference_earliest_file_with_same_content(spark, data_dir):
    records_by_file = read_landing_files(data_dir)
    original_by_content = {}
    expected = []
    raw_files = pq.read_table(f"{data_dir}/raw_archivos.parquet").to_pylist()
    for file in sorted(
        raw_files, key=lambda file: (file["fecha_recepcion"], file["archivo"])
    ):
        name = file["archivo"]
        record_count = len(records_by_file[file["archivo"]]) - 1
        original = original_by_content.setdefault(file["contenido"], name)
        if record_count > 0 and original != name:
            expected.append((name, file["fecha_recepcion"], record_count, original))
    result = resent_files(spark, data_dir)
    assert_same_rows(result, create_df(spark, expected, result.schema))


def test_malformed_records_are_quarantined_with_raw_text_without_failing(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "good.csv").write_text(LANDING_FILES["plain.csv"], "latin-1")
    (landing_dir / "short.csv").write_text(f"{DAILY_HEADER}\n1,2,3\n")
    (landing_dir / "foreign.csv").write_text("a;b\n1;2\n")
    (landing_dir / "quotes.csv").write_text(f'{HISTORY_HEADER}\n1,"unclosed,2\n')
    (landing_dir / "empty.csv").touch()
    drop.ingest_files(store, drop.read_drop_folder(spark, str(landing_dir)))

    assert [row.country for row in store.read(drop.INGESTED_ROWS).collect()] == ["Côte"]
    quarantined = {
        row.archivo: row.registro
        for row in store.read(drop.QUARANTINED_RECORDS).collect()
    }
    assert quarantined.pop("empty.csv") is None
    assert quarantined == {
        "short.csv": "1,2,3",
        "foreign.csv": "a;b",
        "quotes.csv": '1,"unclosed,2',
    }


def test_reads_directory_with_blank_lines_and_mixed_line_endings(spark, tmp_path):
    prefix = "1,P1,TAZA,1,,1,7,"
    lines = [DAILY_HEADER, "", f"{prefix}A", "", f'{prefix}"B"', prefix, f"{prefix}D"]
    for name, ending in {"lf.csv": "\n", "crlf.csv": "\r\n"}.items():
        (tmp_path / name).write_bytes(ending.join(lines).encode())
    rows = Export(DAILY_LAYOUT, (str(tmp_path),)).read(spark).collect()
    assert [row.country for row in rows] == ["A", "B", None, "D"] * 2


def test_preserves_multiline_fields_with_mixed_line_endings(spark, tmp_path):
    descriptions = ["A\r\nB", "A\nB", "A\rB", 'Año "B"']
    endings = ["\n", "\r\n", "\r"]
    for i, (description, ending) in enumerate(product(descriptions, endings)):
        rows, path = [
            make_export_row(description=description).values()
        ] * 2, tmp_path / f"a [{i}]%.csv"
        write_csv(path, DAILY_HEADER, rows, lineterminator=ending)
    rows = Export(DAILY_LAYOUT, (str(tmp_path),)).read(spark).collect()
    assert sorted(row.description for row in rows) == sorted(descriptions * 6)
    assert {row.country for row in rows} == {"Valdurnia"}


def test_large_file_without_multiline_fields_is_split_into_partitions(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "20000"})
    rows = [
        make_export_row(invoice_no=str(i), description='a, "b"').values()
        for i in range(2000)
    ]
    df = Export(
        DAILY_LAYOUT, (write_csv(tmp_path / "daily.csv", DAILY_HEADER, rows),)
    ).read(spark)
    partition_ids, invoices = zip(
        *df.selectExpr("spark_partition_id()", "int(invoice_no)").collect()
    )
    assert len(set(partition_ids)) > 4 and sorted(invoices) == list(range(2000))
