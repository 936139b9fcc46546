"""Load batches of late-arriving lines and corrections between daily runs."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import utc_now
from tillhouse.operators.upsert import OnConflict
from tillhouse.quality.constraints import QUARANTINED_LINES, split_batch
from tillhouse.sources.store import TableStore
from tillhouse.tables import CUSTOMERS, PRODUCTS
from tillhouse.warehouse import audit
from tillhouse.warehouse.facts import merge_facts

CORRECTIONS_LOAD = "carga_correcciones"


def load_corrections(
    staging: TableStore,
    warehouse: TableStore,
    batch: DataFrame,
    on_conflict: OnConflict,
) -> None:
    """Quarantine invalid rows in staging, then merge and publish the rest with an audit record."""
    now = utc_now()
    valid_lines = split_batch(
        staging, batch, warehouse.read(PRODUCTS), warehouse.read(CUSTOMERS)
    )
    merge_result = merge_facts(warehouse, valid_lines, now, on_conflict)
    attempt = audit.RunAttempt(
        None,
        CORRECTIONS_LOAD,
        filas_leidas=batch.count(),
        filas_validas=valid_lines.count(),
        filas_insertadas=merge_result.inserted,
        filas_actualizadas=(
            merge_result.matched if on_conflict == OnConflict.UPDATE else 0
        ),
        filas_rechazadas=staging.read(QUARANTINED_LINES).count(),
        fecha_inicio=now,
    )
    audit.record(warehouse, attempt)
    warehouse.publish()
