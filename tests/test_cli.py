"""Tests for the CLI commands, in the order an operator would run them."""

import json
from pathlib import Path

import pytest

from tests.awkward import DAILY_HEADER, HISTORY_HEADER, line, write_tables
from tests.support import make_export_row, write_csv, write_table
from tillhouse.cli import EXIT_REJECTED, main
from tillhouse.queries import discover_queries
from tillhouse.sources.exports import DELIVERY_SCHEMA
from tillhouse.sources.store import TableStore


@pytest.fixture
def tillhouse(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns captured stdout."""

    def run_cli(command: str, *extra_args: str, status: int = 0) -> str:
        assert (
            main([*command.replace("~", str(tmp_path)).split(), *extra_args]) == status
        )
        return capsys.readouterr().out

    write_csv(tmp_path / "history.csv", HISTORY_HEADER, [make_export_row().values()])
    daily_rows = [
        make_export_row(),
        make_export_row(quantity="4"),
        make_export_row(stock_code=None),
    ]
    write_csv(
        tmp_path / "daily.csv", DAILY_HEADER, [row.values() for row in daily_rows]
    )
    return run_cli


def test_end_to_end_from_exports_to_reports(spark, tillhouse, tmp_path):
    assert "transacciones_diarias" in tillhouse("profile --daily ~/daily.csv")
    tillhouse("init --warehouse ~/w")
    command = "run --staging ~/s --warehouse ~/w"
    tillhouse(f"{command} --daily ~/daily.csv", status=EXIT_REJECTED)
    tillhouse(f"{command} --daily ~/daily.csv --rules extended")
    tillhouse(f"{command} --history ~/history.csv")
    assert "15.00" in tillhouse(
        "sql --tables ~/w", "SELECT revenue_neto FROM vw_revenue_mensual"
    )

    assert "fact_transacciones/write=" in tillhouse(
        "tidy --tables ~/w --retire-superseded"
    )
    tillhouse("reports --warehouse ~/w --output ~/r")
    assert "12.50" in tillhouse(
        "sql --tables ~/r", "SELECT * FROM report_monthly_net_sales"
    )
    tillhouse("query invoice_metrics --data ~/w --output ~/invoices")
    assert spark.read.parquet(str(tmp_path / "invoices")).count() == 2
    assert "report_product_count" in tillhouse("query publish_reports --data ~/w")


def test_runs_individual_tasks_and_filters_sales_by_date_range(tillhouse):
    tillhouse("init --warehouse ~/w --wide-counts --view-prefix shop_")
    command = "run --staging ~/s --warehouse ~/w --history ~/history.csv --run-id monday --task"
    with pytest.raises(SystemExit, match="waits for"):
        tillhouse(command, "load")
    *_, load_output = (
        tillhouse(command, task)
        for task in ("extract-history", "transform", "gate", "load")
    )
    assert json.loads(load_output) == {
        "filas_insertadas": 1,
        "filas_actualizadas": 0,
        "filas_rechazadas": 0,
    }
    assert "TAZA" in tillhouse(
        "sales --warehouse ~/w --start 2024-03-10 --end 2024-03-11"
    )
    assert "TAZA" not in tillhouse(
        "sales --warehouse ~/w --start 2024-03-10T00:00 --end 2024-03-10T02:30"
    )
    assert "carga_ventas" in tillhouse("query audit_run_health --data ~/w")


def test_run_exits_as_rejected_when_csv_record_has_too_few_fields(tillhouse, tmp_path):
    write_csv(tmp_path / "short.csv", DAILY_HEADER, [["1"] * 7])
    tillhouse("init --warehouse ~/w")
    tillhouse(
        "run --staging ~/s --warehouse ~/w --daily ~/short.csv", status=EXIT_REJECTED
    )


def test_adopt_rejects_tables_with_constraint_violations(tillhouse, tmp_path, caplog):
    write_tables(
        tmp_path / "in",
        {"fact_transacciones": [line(transaccion_id=1, pais=None, fuente="x" * 51)]},
    )
    tillhouse("adopt --data ~/in --warehouse ~/w", status=EXIT_REJECTED)
    assert "fact_transacciones.pais: 1, fact_transacciones.fuente: 1" in caplog.text
    tillhouse("adopt --data ~/in --warehouse ~/w --unchecked")


def test_adopt_and_apply_feed_commands(tillhouse, awkward_dir):
    tillhouse(f"adopt --data {awkward_dir} --warehouse ~/w")
    tillhouse(
        f"apply-feed --warehouse ~/w --feed {awkward_dir}/catalogo_productos.parquet"
    )
    assert "fecha_nula" in tillhouse(
        "sql --tables ~/w", "SELECT motivo FROM cuarentena_catalogo"
    )
    with pytest.raises(SystemExit, match="already"):
        tillhouse(f"adopt --data {awkward_dir} --warehouse ~/w")


def test_repaired_lines_are_loaded_and_appear_in_change_feed(
    spark, tillhouse, tmp_path
):
    rows = [
        make_export_row(),
        make_export_row(quantity="6", invoice_date="?", stock_code=None),
    ]
    write_tables(tmp_path / "in", {"raw_diario": [tuple(row.values()) for row in rows]})
    tillhouse("init --warehouse ~/w")
    export_args = "--daily ~/in/raw_diario.parquet --format parquet"
    tillhouse(
        f"run {export_args} --staging ~/s --warehouse ~/w --rules extended --keep-categories"
    )
    version = TableStore(spark, str(tmp_path / "w")).version

    tillhouse("query repair_rejected_lines --data ~/in --output ~/repaired")
    tillhouse("correct --batch ~/repaired --staging ~/s --warehouse ~/w")
    tillhouse(f"changes --warehouse ~/w --since {version} --output ~/changes")
    (change,) = spark.read.parquet(str(tmp_path / "changes")).collect()
    assert (change.cambio, change.cambio_neto) == ("alta", 15)


@pytest.mark.parametrize(
    ("job", "table", "count"),
    [
        ("csv-drop --input ~/drop", "stg_archivos", 2),
        ("new-lines --input ~/in --history ~/history.csv", "lineas_nuevas", 1),
        ("warehouse --input ~/in", "vw_ventas_detalle", 2),
        ("file-quality --input ~/in", "calidad_archivos", 1),
        ("category-revenue --input ~/in --warehouse ~/w", "revenue_categoria", 1),
        ("return-alerts --input ~/in", "ventanas_devolucion", 4),
    ],
)
def test_watch_jobs_process_input_directory(tillhouse, tmp_path, job, table, count):
    rows = [tuple(make_export_row(quantity=quantity).values()) for quantity in "12"]
    write_csv(tmp_path / "drop" / "rows.csv", DAILY_HEADER, rows)
    write_table(tmp_path / "in" / "rows.parquet", rows, DELIVERY_SCHEMA)
    tillhouse("init --warehouse ~/w")
    tillhouse(f"watch {job} --output ~/out")
    assert f"|{count} " in tillhouse(
        "sql --tables ~/out", f"SELECT count(*) FROM {table}"
    )


@pytest.mark.parametrize(
    "line", ["reports --output ~/r", "run --daily ~/daily.csv --staging ~/s"]
)
def test_nonexistent_warehouse_exits_with_error(tillhouse, line):
    with pytest.raises(SystemExit, match="Nothing has been published"):
        tillhouse(f"{line} --warehouse ~/typo")


def test_help_and_docs_list_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for text in (capsys.readouterr().out, query_docs):
        assert [name for name in discover_queries() if name not in text] == []
