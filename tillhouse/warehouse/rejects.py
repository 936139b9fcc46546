"""The reject log (latest rejects per source) and the reject history (rejects per run)."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.rejects import (
    QUARANTINED_LINES,
    RejectRules,
    rejected,
    validate_lines,
)
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.upsert import with_new_ids
from tillhouse.sources.scratch import materialize_with_metrics
from tillhouse.sources.store import TableStore, collect_partitions
from tillhouse.tables import DAY, REJECT_LOG, Table, extended

REJECT_HISTORY = Table(
    "historial_rechazos",
    extended(QUARANTINED_LINES.schema, fecha_ejecucion=DAY),
    partition_by={"fecha_ejecucion": "fecha_ejecucion", "fuente": "fuente"},
)

# Size history write tasks by days and rows: most days have few rejects, but a bad one has millions.
DAYS_PER_TASK = 30
REJECTS_PER_TASK = 1_000_000


def replace_rejects(warehouse: TableStore, rejects: DataFrame, now: datetime) -> None:
    """Overwrite the log partition of each source with rejects, so reruns don't add duplicates."""
    if sources := collect_partitions(REJECT_LOG, rejects):
        entries = with_new_ids(
            rejects, REJECT_LOG.id_column, warehouse.last_id(REJECT_LOG)
        )
        entries = entries.withColumn("fecha_carga", timestamp_literal(now))
        warehouse.overwrite(REJECT_LOG, entries, sources)


def collect_file_dates(deliveries: DataFrame) -> list[date]:
    """Return the distinct file delivery dates in ascending order."""
    return sorted(
        file_date
        for (file_date,) in deliveries.select("fecha_archivo").distinct().collect()
    )


def record_reject_history(
    store: TableStore, deliveries: DataFrame, run_dates: Collection[date]
) -> None:
    """Validate each run date's files independently and overwrite its reject history partition.

    If a date's file no longer has rejects, its earlier rejects are cleared.
    """
    partitions = [run_date.isoformat() for run_date in run_dates]
    runs_df = deliveries.withColumnRenamed("fecha_archivo", "fecha_ejecucion")
    selected_df = runs_df.where(F.col("fecha_ejecucion").isin(*run_dates))
    validated_df = validate_lines(
        selected_df, RejectRules.EXTENDED, within=["fecha_ejecucion"]
    )
    rejects, metrics = materialize_with_metrics(
        rejected(validated_df), "rejects", rows=F.count("*")
    )
    num_tasks = 1 + max(
        len(run_dates) // DAYS_PER_TASK, metrics["rows"] // REJECTS_PER_TASK
    )
    store.overwrite(REJECT_HISTORY, rejects, partitions, num_tasks)


def summarize_reject_history(history: DataFrame) -> DataFrame:
    """Count rejected lines and distinct invoices per run date, source and reason."""
    return history.groupBy("fecha_ejecucion", "fuente", "motivo").agg(
        F.count("*").alias("rechazos"), F.count_distinct("invoice_no").alias("facturas")
    )
