"""Tests for streaming queries on small synthetic inputs. Each delivery restarts the query."""

from datetime import date
from decimal import Decimal
from itertools import count
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import DAILY_HEADER
from tests.support import (
    make_export_row,
    get_executed_plan,
    create_df,
    write_csv,
    write_table,
)
from tillhouse.cleaning.rejects import QUARANTINED_LINES
from tillhouse.operators import upsert
from tillhouse.sources import drop, exports
from tillhouse.sources.store import TableStore
from tillhouse.streaming import ingest, monitors
from tillhouse.streaming.sink import Sink
from tillhouse.tables import AUDIT, FACTS, INT, PRODUCTS, Table, schema

MONDAY = date(2024, 3, 11)
TUESDAY = date(2024, 3, 12)
SALE_DAY = date(2024, 3, 10)
COPIED = Table("copied", schema(quantity=INT))


def copy_rows(rows, sink: Sink):
    return sink.start(
        "copy", rows, lambda store, batch_df: store.append(COPIED, batch_df)
    )


@pytest.fixture
def sink(store) -> Sink:
    return Sink(store.root)


@pytest.fixture
def deliver(spark, tmp_path, sink):
    """Return a helper that writes an input file, runs the stream and opens the published store."""
    input_dir = tmp_path / "deliveries"
    file_ids = count()

    def write_and_process(start_query, *rows: dict, day: date = MONDAY) -> TableStore:
        values = [(*row.values(), day) for row in rows]
        write_table(
            input_dir / f"{next(file_ids)}.parquet", values, exports.DELIVERY_SCHEMA
        )
        start_query(
            ingest.stream_deliveries(spark, str(input_dir)), sink
        ).awaitTermination()
        return TableStore(spark, sink.root)

    return write_and_process


def test_ingests_each_file_once_and_treats_renamed_copy_as_new(spark, tmp_path, sink):
    landing_dir = tmp_path / "drop"
    valid_row = make_export_row().values()
    for name in ("first.csv", "copy.csv"):
        write_csv(landing_dir / name, DAILY_HEADER, [valid_row, ["too", "short"]])
        ingest.stage_dropped_files(spark, str(landing_dir), sink).awaitTermination()
    staging = TableStore(spark, sink.root)
    for table in (drop.INGESTED_ROWS, drop.QUARANTINED_RECORDS):
        names = [row.archivo for row in staging.read(table).collect()]
        assert sorted(names) == ["copy.csv", "first.csv"]


def test_each_file_is_staged_or_quarantined_once_regardless_of_name(
    spark, tmp_path, sink
):
    landing_dir = tmp_path / "drop"
    file_batches = [
        ["a.csv", "b[1].csv", "_c.csv"],
        ["d.csv", "e{2}.csv", "f *.csv"],
        [".g.csv"],
        [],
    ]
    write_csv(
        landing_dir / "h.csv._COPYING_", DAILY_HEADER, [make_export_row().values()]
    )
    (landing_dir / "empty.csv").touch()
    for names in file_batches:
        for name in names:
            write_csv(
                landing_dir / name, DAILY_HEADER, [make_export_row().values()] * 2
            )
        ingest.stage_dropped_files(spark, str(landing_dir), sink).awaitTermination()
    staged, quarantined = (
        sorted(
            row.archivo for row in TableStore(spark, sink.root).read(table).collect()
        )
        for table in (drop.INGESTED_ROWS, drop.QUARANTINED_RECORDS)
    )
    assert staged == sorted(sum(file_batches, []) * 2)
    assert quarantined == ["empty.csv", "h.csv._COPYING_"]


def test_brackets_in_file_name_do_not_duplicate_rows(deliver, tmp_path):
    rows = [(*make_export_row(quantity="5").values(), MONDAY)]
    write_table(tmp_path / "deliveries" / "b[1].parquet", rows, exports.DELIVERY_SCHEMA)
    store = deliver(copy_rows, make_export_row(), make_export_row())
    assert sorted(row.quantity for row in store.read(COPIED).collect()) == [1, 1, 5]
    assert (
        deliver(monitors.watch_file_quality).read(monitors.FILE_QUALITY).first().filas
        == 3
    )


def test_deduplication_reads_only_invoice_partitions_in_batch(
    spark, deliver, monkeypatch
):
    layout = exports.HISTORY_LAYOUT
    scanned_files = []
    original_unseen = ingest.unseen
    history_rows = [
        make_export_row(invoice_no=f"C{i * ingest.INVOICES_PER_PARTITION}")
        for i in range(6)
    ]
    raw_df = create_df(
        spark, [tuple(row.values()) for row in history_rows], layout.table_schema
    )
    history_df = exports.typed(exports.standardize_columns(raw_df, layout))

    def spy_unseen(batch_df, existing_df, key):
        scanned_files.extend(existing_df.inputFiles())
        return original_unseen(batch_df, existing_df, key)

    monkeypatch.setattr(ingest, "unseen", spy_unseen)
    incoming_rows = history_rows[4], history_rows[4] | {"quantity": "2"}
    store = deliver(
        lambda rows, sink: ingest.pass_on_new_lines(rows, history_df, sink),
        *incoming_rows,
    )
    assert [row.quantity for row in store.read(ingest.NEW_LINES).collect()] == [2]
    assert len(scanned_files) == 1 and "/tramo=4/" in scanned_files[0]


def test_deduplicates_within_stream_and_against_history(spark, deliver):
    layout = exports.HISTORY_LAYOUT
    raw_df = create_df(
        spark, [tuple(make_export_row(invoice_no="old").values())], layout.table_schema
    )
    history_df = exports.typed(exports.standardize_columns(raw_df, layout))

    def start_query(rows, sink):
        return ingest.pass_on_new_lines(rows, history_df, sink)

    null_invoice_row = make_export_row(invoice_no=None)
    deliver(
        start_query,
        make_export_row(invoice_no="old", stock_code=" p1"),
        null_invoice_row,
        null_invoice_row,
    )
    store = deliver(
        start_query,
        null_invoice_row,
        make_export_row(invoice_no="late", invoice_date="1/1/2001 0:00"),
    )
    new_lines = store.read(ingest.NEW_LINES).orderBy("invoice_no").collect()
    assert [row.invoice_no for row in new_lines] == [None, "late"]


def test_warehouse_loads_incrementally_and_preserves_ids(deliver):
    start_query = ingest.keep_warehouse_current
    first_snapshot = deliver(
        start_query,
        make_export_row(),
        make_export_row(),
        make_export_row(unit_price="0"),
    )
    second_snapshot = deliver(
        start_query,
        make_export_row(description="RENAMED"),
        make_export_row(stock_code="P2"),
    )

    for table in (PRODUCTS, FACTS):
        before = first_snapshot.read(table).collect()
        after = second_snapshot.read(table).collect()
        assert len(after) == 2 and set(before) < set(after)
    assert second_snapshot.read(QUARANTINED_LINES).count() == 1
    audit_counts = [row[3:8] for row in sorted(second_snapshot.read(AUDIT).collect())]
    assert audit_counts == [(3, 2, 1, 0, 1), (2, 2, 1, 1, 0)]


def test_deduplicated_lines_are_materialized_before_merge(deliver, monkeypatch):
    plans = []
    original_merge_facts = ingest.merge_facts

    def spy_merge_facts(warehouse, lines, now):
        plans.append(get_executed_plan(lines))
        return original_merge_facts(warehouse, lines, now)

    monkeypatch.setattr(ingest, "merge_facts", spy_merge_facts)
    store = deliver(ingest.keep_warehouse_current, make_export_row(), make_export_row())
    (plan,) = plans
    assert "Exchange" not in plan and store.read(FACTS).count() == 1


def test_daily_quality_metrics_aggregate_across_batches(deliver, caplog):
    start_query = monitors.watch_file_quality
    deliver(
        start_query,
        make_export_row(unit_price="0"),
        make_export_row(stock_code=None, invoice_date="?"),
    )
    assert f"File of {MONDAY}: over 10 % rejected" in caplog.text
    (daily_metrics,) = (
        deliver(start_query, *[make_export_row()] * 8)
        .read(monitors.FILE_QUALITY)
        .collect()
    )
    assert tuple(daily_metrics) == (MONDAY, 10, 1, 1, 1, Decimal("0.1"), False)


def test_late_line_updates_daily_revenue_but_late_duplicate_does_not(spark, deliver):
    products = create_df(
        spark, [("P1", "Hogar")], "stock_code string, categoria string"
    )

    def start_query(rows, sink):
        return monitors.keep_category_revenue(rows, products, sink)

    deliver(start_query, make_export_row(), make_export_row(stock_code="P2"))
    store = deliver(
        start_query,
        make_export_row(),
        make_export_row(quantity="-3"),
        day=date(2026, 1, 1),
    )
    assert {tuple(row) for row in store.read(monitors.CATEGORY_REVENUE).collect()} == {
        (SALE_DAY, "Hogar", Decimal("2.5"), Decimal("7.5"), -5, 2),
        (SALE_DAY, "SIN_CATEGORIA", Decimal("2.5"), 0, Decimal("2.5"), 1),
    }


def test_later_sales_clear_return_alerts_in_their_windows(deliver):
    start_query = monitors.keep_return_windows

    def get_alert_windows(store: TableStore) -> list[str]:
        return sorted(
            str(row.inicio) for row in monitors.return_alerts(store).collect()
        )

    after_returns = deliver(
        start_query,
        *(make_export_row(invoice_no=invoice, quantity="-1") for invoice in "AB"),
    )
    assert get_alert_windows(after_returns) == [
        "2024-02-12",
        "2024-02-19",
        "2024-02-26",
        "2024-03-04",
    ]
    after_sale = deliver(
        start_query,
        make_export_row(quantity="11", invoice_date="3/11/2024 0:00"),
        day=TUESDAY,
    )
    assert get_alert_windows(after_sale) == ["2024-02-12"]


def test_large_batch_of_returns_is_counted_once_without_broadcast(deliver, monkeypatch):
    plans = []
    original_materialize = monitors.materialize

    def spy_materialize(rows, label):
        plans.append(get_executed_plan(rows))
        return original_materialize(rows, label)

    first_return, second_return = (
        make_export_row(invoice_no=invoice, quantity="-1") for invoice in "AB"
    )
    deliver(monitors.keep_return_windows, first_return)
    monkeypatch.setattr(upsert, "SMALL_BATCH_BYTES", 0)
    monkeypatch.setattr(monitors, "materialize", spy_materialize)
    store = deliver(
        monitors.keep_return_windows, first_return, second_return, second_return
    )
    assert [row.devoluciones for row in monitors.return_alerts(store).collect()] == [
        2
    ] * 4
    (plan,) = plans
    assert "Broadcast" not in plan and plan.count("Exchange ") == 2


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_written_exactly_once_after_publish_failure(
    deliver, monkeypatch, published
):
    original_publish = TableStore.publish

    def failing_publish(store: TableStore) -> None:
        if published:
            original_publish(store)
        raise OSError("staged crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", failing_publish)
        deliver(copy_rows, make_export_row())
    store = deliver(copy_rows, make_export_row(quantity="2"))
    assert sorted(row.quantity for row in store.read(COPIED).collect()) == [1, 2]


def test_stream_fails_when_tables_are_restored_without_checkpoint(deliver, tmp_path):
    restored_dir = tmp_path / "restored"
    original_store = deliver(copy_rows, make_export_row())
    copytree(original_store.root, restored_dir, ignore=ignore_patterns("_checkpoints"))
    with pytest.raises(StreamingQueryException, match="these tables were built with"):
        deliver(
            lambda rows, _: copy_rows(rows, Sink(str(restored_dir))), make_export_row()
        )
