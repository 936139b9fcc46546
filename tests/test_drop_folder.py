"""Tests for how landing directory ingestion scales with the number of files."""

from py4j.java_gateway import JavaMember

from tests.awkward import DAILY_HEADER
from tests.support import make_export_row, write_csv
from tillhouse.sources import drop
from tillhouse.sources.store import TableStore
from tillhouse.streaming import ingest
from tillhouse.streaming.sink import Sink


def ingest_pending_files(store: TableStore, landing_dir) -> TableStore:
    ingest.stage_dropped_files(
        store.spark, str(landing_dir), Sink(store.root)
    ).awaitTermination()
    return store.reopen()


def test_only_files_skipped_by_spark_are_inspected_individually(
    store, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "drop"
    jvm_calls = []
    original_call = JavaMember.__call__
    for i in range(40):
        write_csv(landing_dir / f"{i}.csv", DAILY_HEADER, [make_export_row().values()])
    (landing_dir / "empty.csv").touch()

    def spy_call(method, *args):
        jvm_calls.append(method.name)
        return original_call(method, *args)

    monkeypatch.setattr(JavaMember, "__call__", spy_call)
    staging = ingest_pending_files(store, landing_dir)
    assert jvm_calls.count("getLen") == 1
    assert staging.read(drop.INGESTED_ROWS).count() == 40


def test_empty_file_arriving_alone_is_quarantined_once(store, tmp_path):
    landing_dir = tmp_path / "drop"
    names = ["a.csv", "b %20ñ.csv"]
    landing_dir.mkdir()
    ingest_pending_files(store, landing_dir)
    for name in names:
        (landing_dir / name).touch()
        quarantined_df = ingest_pending_files(store, landing_dir).read(
            drop.QUARANTINED_RECORDS
        )
    assert sorted(row.archivo for row in quarantined_df.collect()) == names
