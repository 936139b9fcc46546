"""Streaming aggregations for file quality, revenue by category and return alerts."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleaning.facts import to_fact_lines, deduplicate_by_natural_key
from tillhouse.cleaning.lines import normalize
from tillhouse.cleaning.rejects import (
    extended_reject_reason,
    is_missing_stock_code,
    is_unpriced_sale,
    filter_valid_lines,
)
from tillhouse.functions.numbers import revenue_totals
from tillhouse.operators.upsert import unseen
from tillhouse.quality.gate import WARNING_PERCENT, reject_rate
from tillhouse.session import run_concurrently
from tillhouse.sources.arrivals import select_with_origin
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.streaming.sink import Sink
from tillhouse.streaming.totals import RunningTotals
from tillhouse.tables import (
    DAY,
    FLAG,
    KEY_MONTH_PARTITIONING,
    LONG,
    RATE,
    REVENUES,
    TEXT,
    TOTAL,
    Table,
    schema,
)
from tillhouse.vocabulary import NO_CATEGORY, RETURN
from tillhouse.warehouse.facts import BatchStats
from tillhouse.warehouse.views import unit_totals

log = logging.getLogger(__name__)

FILE_QUALITY = Table(
    "calidad_archivos",
    schema(
        fecha_archivo=DAY,
        filas=LONG,
        rechazadas=LONG,
        fechas_nulas=LONG,
        codigos_vacios=LONG,
        tasa_rechazo=RATE,
        advertencia=FLAG,
    ),
)
CATEGORY_REVENUE = Table(
    "revenue_categoria",
    schema(
        fecha_dia=DAY, categoria=TEXT, **dict.fromkeys(REVENUES, TOTAL), lineas=LONG
    ),
)
RETURN_WINDOWS = Table(
    "ventanas_devolucion",
    schema(
        inicio=DAY,
        stock_code=TEXT,
        unidades_vendidas=LONG,
        unidades_devueltas=LONG,
        devoluciones=LONG,
        alerta=FLAG,
    ),
    partition_by={"mes": "trunc(inicio, 'month')"},
)

# An alert requires both thresholds: the number of returns and the percentage of sold units returned.
ALERT_RETURNS = 2
ALERT_PERCENT = 20

# The only columns that the running totals need.
_SUMMARY_INPUT_COLUMNS = (
    "stock_code",
    "fecha_utc",
    "fecha_dia",
    "cantidad",
    *REVENUES,
    "tipo_linea",
)


def watch_file_quality(deliveries: DataFrame, sink: Sink) -> StreamingQuery:
    """Count quality check failures per daily file, and warn when its reject rate is too high.

    Rows aren't deduplicated, because the metrics describe the file rather than its distinct lines.
    """
    checks = {
        "rechazadas": is_unpriced_sale(),
        "fechas_nulas": F.col("fecha_utc").isNull(),
        "codigos_vacios": is_missing_stock_code(),
    }
    rate_columns = reject_rate(F.col("rechazadas"), F.col("filas"))
    totals = RunningTotals(FILE_QUALITY, ["fecha_archivo"], rate_columns)

    def get_flagged_days(store: TableStore) -> set[date]:
        rows = store.read(FILE_QUALITY).where("advertencia").collect()
        return {row.fecha_archivo for row in rows}

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        already_flagged = get_flagged_days(store)
        counts_df = batch.groupBy("fecha_archivo").agg(
            F.count("*").alias("filas"),
            *(F.count_if(check).alias(check) for check in checks),
        )
        totals.add(store, counts_df)
        for day in sorted(get_flagged_days(store) - already_flagged):
            log.warning("File of %s: over %d %% rejected", day, WARNING_PERCENT)

    checked_df = select_with_origin(
        normalize(deliveries).withColumns(checks), "fecha_archivo", *checks
    )
    return sink.start("file_quality", checked_df, process_batch)


def keep_category_revenue(
    deliveries: DataFrame, products: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain revenue by sale date and category. Late-arriving rows restate their sale date."""

    def aggregate(lines_df: DataFrame) -> DataFrame:
        return (
            lines_df.join(
                products.select("stock_code", "categoria"), "stock_code", "left"
            )
            .fillna({"categoria": NO_CATEGORY})
            .groupBy("fecha_dia", "categoria")
            .agg(*revenue_totals(), F.count("*").alias("lineas"))
        )

    totals = RunningTotals(CATEGORY_REVENUE, ["fecha_dia", "categoria"])
    return _start_deduplicated_aggregation(deliveries, sink, totals, aggregate)


def keep_return_windows(deliveries: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain sold and returned units per product in four-week sliding windows starting Mondays.

    ``alerta`` flags the windows that currently meet the alert thresholds; later sales can clear it.
    """
    # Spark aligns windows to 1970-01-01, a Thursday.
    window = F.window("fecha_utc", "28 days", "7 days", startTime="4 days")

    def aggregate(lines_df: DataFrame) -> DataFrame:
        return (
            lines_df.groupBy(window, "stock_code")
            .agg(
                *unit_totals(),
                F.count_if(F.col("tipo_linea") == RETURN).alias("devoluciones"),
            )
            .withColumn("inicio", F.col("window.start").cast(DAY))
            .drop("window")
        )

    has_high_return_rate = (
        F.col("unidades_devueltas") * 100 >= F.col("unidades_vendidas") * ALERT_PERCENT
    )
    alert = (F.col("devoluciones") >= ALERT_RETURNS) & has_high_return_rate
    totals = RunningTotals(RETURN_WINDOWS, ["inicio", "stock_code"], {"alerta": alert})
    return _start_deduplicated_aggregation(deliveries, sink, totals, aggregate)


def return_alerts(store: TableStore) -> DataFrame:
    """Read the windows that have an active alert."""
    return store.read(RETURN_WINDOWS).where("alerta").drop("alerta")


def _start_deduplicated_aggregation(
    deliveries: DataFrame,
    sink: Sink,
    totals: RunningTotals,
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Aggregate each batch's valid lines into ``totals``, deduplicating across batches.

    Processed keys are partitioned by month like the facts, so a batch reads only its own months.
    """
    name = totals.table.name
    keys_table = Table(
        f"{name}_claves", schema(natural_key=TEXT), KEY_MONTH_PARTITIONING
    )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        lines_df = to_fact_lines(filter_valid_lines(batch)).select(
            "natural_key", *_SUMMARY_INPUT_COLUMNS
        )
        stats = BatchStats.of(lines_df)
        processed_keys = store.read(keys_table, stats.months)
        unprocessed_df = unseen(
            deduplicate_by_natural_key(lines_df),
            processed_keys,
            ["natural_key"],
            stats.key_bytes,
        )
        new_lines_df = materialize(unprocessed_df, "fresh")
        run_concurrently(
            store.spark,
            lambda: store.append(keys_table, new_lines_df),
            lambda: totals.add(store, aggregate(new_lines_df)),
        )

    checked_df = normalize(deliveries).withColumn("motivo", extended_reject_reason())
    return sink.start(
        name, checked_df.drop("original", "description", "invoice_date"), process_batch
    )
