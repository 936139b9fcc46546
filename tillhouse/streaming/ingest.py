"""Streaming ingestion into staging and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleaning import members
from tillhouse.cleaning.facts import to_fact_lines, deduplicate_by_natural_key
from tillhouse.cleaning.lines import LINE_KEY, normalize
from tillhouse.cleaning.rejects import (
    QUARANTINED_LINES,
    apply_extended_rules,
    rejected,
    filter_valid_lines,
)
from tillhouse.functions.dates import utc_now
from tillhouse.operators.upsert import OnConflict, unseen
from tillhouse.session import run_concurrently
from tillhouse.sources import drop, exports
from tillhouse.sources.arrivals import select_with_origin, build_origin_column
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore, collect_partitions
from tillhouse.streaming.sink import Sink
from tillhouse.tables import INT, PRICE, TEXT, Table, extended, schema
from tillhouse.vocabulary import DAILY
from tillhouse.warehouse import audit
from tillhouse.warehouse.dimensions import merge_customers, merge_products
from tillhouse.warehouse.facts import merge_facts
from tillhouse.warehouse.setup import create_missing

CONTINUOUS_LOAD = "carga_continua"

# Lines are partitioned by invoice number ranges of this size. Duplicates share a partition and
# numbers increase over time, so a batch reads few partitions however long the history is.
INVOICES_PER_PARTITION = 100_000
_INVOICE_NUMBER = "try_cast(regexp_extract(invoice_no, '[0-9]+', 0) AS BIGINT)"
_INVOICE_RANGE_PARTITIONING = {
    "tramo": f"ifnull({_INVOICE_NUMBER} DIV {INVOICES_PER_PARTITION}, -1)"
}

_LINE_KEY_SCHEMA = schema(
    invoice_no=TEXT, stock_code=TEXT, quantity=INT, unit_price=PRICE
)
HISTORY_LINES = Table(
    "lineas_historicas", _LINE_KEY_SCHEMA, _INVOICE_RANGE_PARTITIONING
)
NEW_LINES = Table(
    "lineas_nuevas",
    extended(_LINE_KEY_SCHEMA, tipo_linea=TEXT),
    _INVOICE_RANGE_PARTITIONING,
)
STREAMED_FILES = Table("archivos_leidos", schema(archivo=TEXT))
SKIPPED_FILES = Table("archivos_aparte", schema(archivo=TEXT))


def stream_deliveries(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream typed daily rows from the Parquet files that arrive in a folder.

    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
    """
    raw_df = spark.readStream.load(
        folder, "parquet", exports.DELIVERY_SCHEMA, **options
    )
    with_origin_df = raw_df.select(
        "*", build_origin_column("_metadata.file_path", F.col("_metadata.row_index"))
    )
    return exports.typed(
        exports.standardize_columns(with_origin_df, exports.DAILY_LAYOUT)
    )


def stage_dropped_files(
    spark: SparkSession, folder: str, sink: Sink, **options: str
) -> StreamingQuery:
    """Append the valid rows of each incoming CSV file to staging and quarantine the rest.

    Files that Spark's file source skips are ingested with each batch. An empty file triggers a
    batch but a hidden one doesn't, so hidden files are also ingested at startup. ``options`` are
    passed to the source.
    """

    def read_and_record_skipped(store: TableStore, names: set[str]) -> DataFrame:
        files_df = drop.read_skipped_files(spark, folder, sorted(names))
        store.append(SKIPPED_FILES, files_df)
        return files_df

    def process_batch(store: TableStore, files_df: DataFrame) -> None:
        store.append(STREAMED_FILES, files_df)
        ingested_df = store.read(STREAMED_FILES).union(store.read(SKIPPED_FILES))
        if names := drop.list_skipped_files(spark, folder, ingested_df):
            files_df = files_df.unionByName(read_and_record_skipped(store, names))
        drop.ingest_files(store, files_df)

    store = TableStore(spark, sink.root)
    ingested_names = {name for (name,) in store.read(SKIPPED_FILES).collect()}
    if hidden_names := drop.list_hidden_files(spark, folder) - ingested_names:
        drop.ingest_files(store, read_and_record_skipped(store, hidden_names))
        store.publish()
    return sink.start(
        "csv_ingest", drop.stream_drop_folder(spark, folder, **options), process_batch
    )


def pass_on_new_lines(
    deliveries: DataFrame, history: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append new lines, deduplicated against the history and earlier deliveries.

    The history is static, so it is parsed only once. Each batch reads only the partitions for its
    own invoice ranges.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        if HISTORY_LINES not in store:
            store.append(HISTORY_LINES, normalize(history).select(*LINE_KEY).distinct())
        for table in (HISTORY_LINES, NEW_LINES):
            if (
                store.declared(table) != table
            ):  # It was written with different partition ranges.
                store.overwrite(table, store.read(table))
        partitions = collect_partitions(NEW_LINES, batch)
        history_keys, delivered_keys = (
            store.read(t, partitions).select(*LINE_KEY)
            for t in (HISTORY_LINES, NEW_LINES)
        )
        store.append(
            NEW_LINES,
            unseen(batch.distinct(), history_keys.union(delivered_keys), LINE_KEY),
        )

    return sink.start(
        "new_lines",
        select_with_origin(normalize(deliveries), *NEW_LINES.columns),
        process_batch,
    )


def keep_warehouse_current(deliveries: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert each batch into the star schema, quarantine its rejects and write an audit row."""
    if create_missing(warehouse := TableStore(deliveries.sparkSession, sink.root)):
        warehouse.publish()
    lines_df = apply_extended_rules(normalize(deliveries)).drop("original")
    return sink.start("fact_upsert", lines_df, _load_batch)


def _load_batch(warehouse: TableStore, batch: DataFrame) -> None:
    """Load one micro-batch into the warehouse.

    Dimensions are insert-only here: one batch is too small a sample to justify renaming a product.
    """
    now = utc_now()
    valid_df = filter_valid_lines(batch)
    facts_df, valid_count, rejected_count, *_ = run_concurrently(
        warehouse.spark,
        # The merge reads its input several times, and deduplication doesn't need the dimensions.
        lambda: materialize(
            deduplicate_by_natural_key(to_fact_lines(valid_df)), "facts"
        ),
        valid_df.count,
        lambda: warehouse.append(QUARANTINED_LINES, rejected(batch)),
        lambda: merge_products(
            warehouse, members.products(valid_df), now, OnConflict.IGNORE
        ),
        lambda: merge_customers(
            warehouse, members.customers(valid_df), now, OnConflict.IGNORE
        ),
    )
    merge_result = merge_facts(warehouse, facts_df, now)
    attempt = audit.RunAttempt(
        DAILY,
        CONTINUOUS_LOAD,
        filas_leidas=valid_count + rejected_count,
        filas_validas=valid_count,
        filas_rechazadas=rejected_count,
        fecha_inicio=now,
    )
    audit.record(warehouse, merge_result.noted_in(attempt))
