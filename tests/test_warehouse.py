"""Tests for warehouse merge guarantees: stable ids, partition isolation and idempotency."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import line
from tests.support import (
    assert_same_rows,
    get_scanned_files,
    get_executed_plan,
    create_df,
    records,
)
from tillhouse.catalog import categories
from tillhouse.quality import constraints
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.store import TableStore
from tillhouse.tables import (
    CATALOG_FEED,
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    REJECT_LOG,
    STAGED_LINES,
    STAGED_PRODUCTS,
    STAGED_REJECTS,
    WAREHOUSE_TABLES,
    Table,
)
from tillhouse.warehouse import facts, queries, rejects, upkeep, views
from tillhouse.warehouse.changes import diff_facts, apply_changes
from tillhouse.warehouse.dimensions import merge_products
from tillhouse.warehouse.facts import MergeCounts, merge_facts

NOW = datetime(2025, 1, 1)
JANUARY = datetime(2024, 1, 15)
FEBRUARY = datetime(2024, 2, 15)


@pytest.fixture
def data(spark, awkward_dir) -> DataFolder:
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def warehouse(store, data) -> TableStore:
    """Return a warehouse with synthetic dimensions, one January fact and one February fact."""
    for table in (PRODUCTS, CUSTOMERS):
        store.adopt(table, data.path(table.name))
    merge(store, line(time=JANUARY), line(time=FEBRUARY))
    return store


def merge(warehouse: TableStore, *lines: dict) -> MergeCounts:
    return merge_facts(
        warehouse, create_df(warehouse.spark, lines, STAGED_LINES.schema), NOW
    )


def files(store: TableStore, table: Table, *partitions: str) -> set[str]:
    return set(store.read(table, partitions or None).inputFiles())


@pytest.mark.parametrize(
    ("query", "table", "key", "stamp"),
    [
        (queries.upsert_dim_producto, PRODUCTS, "stock_code", "fecha_creacion"),
        (queries.upsert_dim_cliente, CUSTOMERS, "customer_id", "fecha_creacion"),
        (queries.upsert_fact, FACTS, "natural_key", "fecha_carga"),
        (queries.insert_fact_ignore, FACTS, "natural_key", "fecha_carga"),
    ],
)
def test_ids_and_timestamps_are_preserved_and_increase_for_new_rows(
    data, query, table, key, stamp
):
    existing = {
        row[key]: (row[table.id_column], row[stamp])
        for row in records(data.read(table))
    }
    max_id, max_timestamp = map(max, zip(*existing.values()))
    merged = records(query(data.spark, data.location))

    assert len({row[table.id_column] for row in merged}) == len(merged)
    assert any(row[key] not in existing for row in merged)
    for row in merged:
        if row[key] in existing:
            assert (row[table.id_column], row[stamp]) == existing[row[key]]
        else:
            assert row[table.id_column] > max_id and row[stamp] > max_timestamp


def test_dimension_merge_is_idempotent(spark, warehouse):
    staged = create_df(
        spark, [("P1", "A", "B", True), ("NEW", "A", "B", True)], STAGED_PRODUCTS.schema
    )
    merge_products(warehouse, staged, NOW)
    after_first_merge = records(warehouse.read(PRODUCTS))
    merge_products(warehouse, staged, NOW)
    assert_same_rows(warehouse.read(PRODUCTS), after_first_merge)


def test_merging_unchanged_lines_writes_no_fact_files(warehouse):
    files_before = files(warehouse, FACTS)
    assert merge(warehouse, line(time=JANUARY), line(time=FEBRUARY)) == MergeCounts(
        0, 2, 0
    )
    assert files(warehouse, FACTS) == files_before


def test_merge_appends_new_lines_and_counts_unmatched_lines(warehouse):
    files_before = files(warehouse, FACTS)
    assert merge(warehouse, line("2", time=JANUARY), line(code="NONE")) == MergeCounts(
        1, 0, 1
    )
    assert files(warehouse, FACTS) > files_before


def test_all_lines_are_counted_as_dropped_when_dimensions_are_empty(store):
    assert merge(store, line("1"), line("2")) == MergeCounts(0, 0, 2)


def test_correction_updates_only_amounts_in_affected_partition(warehouse):
    february_files = files(warehouse, FACTS, "2024-02")
    merge(
        warehouse,
        line(time=JANUARY, revenue_neto=Decimal(9), pais="Otro"),
        line(time=FEBRUARY),
    )
    (fact,) = warehouse.read(FACTS, ["2024-01"]).collect()
    assert (fact.revenue_neto, fact.pais) == (9, "Valdurnia")
    assert files(warehouse, FACTS, "2024-02") == february_files


def test_merge_handles_batch_too_large_to_broadcast(
    warehouse, cluster_like, monkeypatch
):
    monkeypatch.setattr(facts, "SMALL_BATCH_BYTES", 0)
    batch = (
        line(time=JANUARY, revenue_neto=Decimal(9)),
        line(time=FEBRUARY),
        line("2", quantity=2),
    )
    assert merge(warehouse, *batch, line(code="NONE")) == MergeCounts(1, 2, 1)
    assert sorted(fact.revenue_neto for fact in warehouse.read(FACTS).collect()) == [
        2.5,
        5,
        9,
    ]


def test_large_batch_limits_change_detection_to_existing_partitions(
    warehouse, cluster_like, monkeypatch
):
    compared_counts = []
    find_changes = facts.find_changes
    may = datetime(2024, 5, 15)

    def find_changes_spy(lines, *args):
        compared_counts.append(lines.count())
        return find_changes(lines, *args)

    monkeypatch.setattr(facts, "SMALL_BATCH_BYTES", 0)
    monkeypatch.setattr(facts, "find_changes", find_changes_spy)
    last_id = warehouse.last_id(FACTS)
    new_lines = [line(str(number), time=may) for number in range(30)]
    new_lines += [
        line("2", time=JANUARY),
        line(time=may) | {"natural_key": "spelled otherwise"},
    ]
    counts = merge(
        warehouse, *new_lines, line(time=JANUARY), line(time=may, code="NONE")
    )
    assert counts == MergeCounts(32, 1, 1) and compared_counts == [2]

    added = views.join_dimensions(*views.read_star_schema(warehouse)).where(
        F.col("transaccion_id") > last_id
    )
    staged = create_df(warehouse.spark, new_lines, STAGED_LINES.schema)
    assert_same_rows(added.select(*STAGED_LINES.columns), staged)
    ids = {fact.transaccion_id for fact in added.collect()}
    assert len(ids) == 32 and max(ids) == warehouse.last_id(FACTS)
    assert warehouse.read(FACTS, ["2024-05"]).count() == 30


def test_large_batch_is_counted_as_dropped_when_dimensions_are_empty(
    store, monkeypatch
):
    monkeypatch.setattr(facts, "SMALL_BATCH_BYTES", 0)
    assert merge(store, line("1"), line("2")) == MergeCounts(0, 0, 2)


def test_merge_actions_join_only_existing_facts_in_batch_partitions(
    warehouse, monkeypatch
):
    batch = (
        line(time=JANUARY),
        line("2", time=JANUARY),
        line(time=datetime(2024, 5, 15)),
    )
    last_id = warehouse.last_id(FACTS)
    staged = create_df(warehouse.spark, batch, STAGED_LINES.schema)
    merge(warehouse, *batch)
    join_input_counts = []
    original_join = type(staged).join

    def join_spy(left, right, *args):
        join_input_counts.append((left.count(), right.count()))
        return original_join(left, right, *args)

    monkeypatch.setattr(type(staged), "join", join_spy)
    result = queries.with_merge_actions(
        warehouse, FACTS, staged, "natural_key", last_id
    )
    actions = [
        fact.accion for fact in result.orderBy("fecha_utc", "invoice_no").collect()
    ]
    assert actions == ["actualizada", "insertada", "intacta", "insertada"]
    assert join_input_counts == [(1, 2)]


def test_applying_change_feed_to_snapshot_reproduces_current_facts(warehouse):
    merge(warehouse, line(time=JANUARY, source="transacciones_diarias"), line("5"))
    warehouse.publish()
    snapshot = warehouse.reopen()
    merge(
        warehouse, line(time=FEBRUARY, cantidad=7, revenue_neto=Decimal(9)), line("2")
    )
    upkeep.retire_superseded(warehouse)
    change_feed = diff_facts(snapshot, warehouse)
    changes = sorted(change_feed.select("cambio", "cambio_neto").collect())
    assert changes == [("alta", 2.5), ("baja", -2.5), ("correccion", 6.5)]
    assert_same_rows(
        apply_changes(snapshot.read(FACTS), change_feed), warehouse.read(FACTS)
    )


def test_period_scans_only_its_partitions_and_facts_with_mismatched_key_dates(
    warehouse,
):
    def read(period: views.Period) -> tuple[list[str], int]:
        detail = views.build_sales_detail(
            *views.read_star_schema_for_periods(warehouse, [period])
        )
        invoices = sorted(row.invoice_no for row in detail.collect())
        return invoices, len(get_scanned_files(detail, FACTS.name))

    by_time = views.Period.month(JANUARY)
    by_day = views.Period(date(2024, 1, 15), date(2024, 2, 1))
    assert read(by_time) == read(by_day) == (["1"], 1)
    assert read(views.Period(datetime(2024, 1, 1), JANUARY)) == ([], 1)
    merge(
        warehouse,
        line("time", fecha_utc=JANUARY),
        line("day", fecha_dia=JANUARY.date()),
        line(),
    )
    assert (read(by_time), read(by_day)) == ((["1", "time"], 2), (["1", "day"], 2))


def test_recompute_months_scans_only_requested_partition(warehouse, monkeypatch):
    written = []
    monkeypatch.setattr(
        warehouse, "overwrite", lambda table, df, months: written.append(df)
    )
    upkeep.recompute_months(warehouse, [JANUARY.date()])
    assert set(get_scanned_files(written[0], FACTS.name)) == files(
        warehouse, FACTS, "2024-01"
    )


def test_warehouse_copy_reuses_fact_files_and_leaves_source_unchanged(spark, warehouse):
    warehouse.publish()
    paths_before = set(Path(warehouse.root).rglob("*"))
    copy = DataFolder(spark, warehouse.root).warehouse_copy()
    assert files(copy, FACTS) == files(warehouse, FACTS)
    merge(copy, line(time=JANUARY, revenue_neto=Decimal(9)))
    copy.publish()
    assert sorted(
        fact.revenue_neto for fact in copy.reopen().read(FACTS).collect()
    ) == [2.5, 9]
    assert set(Path(warehouse.root).rglob("*")) == paths_before


def test_dimension_join_spreads_skewed_guest_key_across_partitions(
    spark, data, cluster_like
):
    guest_lines = [
        line(customer="UNKNOWN", transaccion_id=number) for number in range(400)
    ]
    detail = views.join_dimensions(
        create_df(spark, guest_lines, FACTS.schema), data.products, data.customers
    )
    partition_sizes = [
        size for _, size in detail.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def test_retire_superseded_removes_daily_duplicate_and_is_idempotent(warehouse):
    historical_facts = records(warehouse.read(FACTS))
    merge(warehouse, line(time=JANUARY, customer="8", source="transacciones_diarias"))
    assert upkeep.retire_superseded(warehouse).count() == 1
    assert upkeep.retire_superseded(warehouse).count() == 0
    assert_same_rows(warehouse.read(FACTS), historical_facts)


def test_recompute_months_overwrites_only_affected_partition(spark, warehouse):
    upkeep.store_monthly_revenue(warehouse)
    february_files = files(warehouse, upkeep.MONTHLY_REVENUE, "2024-02-01")
    late_line = line("2", time=JANUARY)
    merge(warehouse, late_line)
    months = upkeep.find_affected_months(
        warehouse, create_df(spark, [late_line], STAGED_LINES.schema)
    )
    upkeep.recompute_months(warehouse, months)

    assert months == [date(2024, 1, 1)]
    assert files(warehouse, upkeep.MONTHLY_REVENUE, "2024-02-01") == february_files
    expected = views.compute_monthly_revenue(*views.read_star_schema(warehouse))
    assert_same_rows(warehouse.read(upkeep.MONTHLY_REVENUE), expected)


def test_filter_on_source_and_month_prunes_partitions(warehouse):
    for _ in range(2):
        upkeep.write_facts_by_month(warehouse, warehouse.read(FACTS))
    filtered = warehouse.read(upkeep.FACTS_BY_MONTH).where(
        "fuente = 'historico' AND mes = '2024-01-01'"
    )
    assert filtered.count() == 1
    assert "PartitionFilters: [isnotnull(fuente" in get_executed_plan(filtered)


def test_replacing_rejects_twice_preserves_other_sources(spark, data):
    warehouse = data.warehouse_copy()
    is_other_source = F.col("fuente") != "historico"
    last_id = warehouse.last_id(REJECT_LOG)
    duplicates = create_df(
        spark, [("historico", "1", "P1", "otro", "{}")] * 2, STAGED_REJECTS.schema
    )
    for _ in range(2):
        rejects.replace_rejects(warehouse, duplicates, NOW)
    reject_log = warehouse.read(REJECT_LOG)
    ids = [row.rechazo_id for row in reject_log.where(~is_other_source).collect()]
    assert len(ids) == len(set(ids)) == 2 and min(ids) > last_id
    assert_same_rows(
        reject_log.where(is_other_source), data.read(REJECT_LOG).where(is_other_source)
    )


def test_rerun_without_rejects_clears_reject_history_partition(store, data):
    *earlier_dates, last_date = rejects.collect_file_dates(data.deliveries)
    rejects.record_reject_history(store, data.deliveries, [*earlier_dates, last_date])
    earlier_files = files(store, rejects.REJECT_HISTORY, *map(str, earlier_dates))
    assert files(store, rejects.REJECT_HISTORY) > earlier_files
    rejects.record_reject_history(store, data.deliveries.limit(0), [last_date])
    assert files(store, rejects.REJECT_HISTORY) == earlier_files


def test_split_batch_preserves_all_distinct_rows(store, data):
    batch = data.read(STAGED_LINES)
    valid = constraints.split_batch(store, batch, data.products, data.customers)
    quarantined = (
        store.reopen().read(constraints.QUARANTINED_LINES).select(*STAGED_LINES.columns)
    )
    assert_same_rows(valid.union(quarantined), batch.distinct())


def test_invalid_feed_entries_are_quarantined_with_reason(spark, warehouse):
    entries = {
        None: (" p1", "ROPA ", False, NOW),
        "stock_code_vacio": (" ", "Ropa", True, NOW),
        "fecha_nula": ("P1", "Ropa", True, None),
        "categoria_desconocida": ("P1", "Electrónica", True, NOW),
    }
    categories.apply_feed(
        warehouse, create_df(spark, entries.values(), CATALOG_FEED.schema), NOW
    )
    quarantined = {
        row.motivo: row[:-1]
        for row in warehouse.read(categories.QUARANTINED_ENTRIES).collect()
    }
    assert quarantined == {reason: entry for reason, entry in entries.items() if reason}
    (updated,) = [row for row in warehouse.read(PRODUCTS).collect() if row[-1] == NOW]
    assert (updated.stock_code, updated.categoria, updated.activo) == (
        "P1",
        "Ropa",
        False,
    )
