"""The audit trail: one row per load attempt, whether it succeeded or failed."""

from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.quality.errors import ConstraintError
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.store import TableStore
from tillhouse.tables import AUDIT, INT, WIDE_AUDIT
from tillhouse.vocabulary import OK

SALES_LOAD = "carga_ventas"


@dataclass(frozen=True)
class RunAttempt:
    """A load attempt's current metrics and status. Field names match the audit table's columns."""

    fuente: str | None
    proceso: str = SALES_LOAD
    filas_leidas: int = 0
    filas_validas: int = 0
    filas_insertadas: int = 0
    filas_actualizadas: int = 0
    filas_rechazadas: int = 0
    fecha_inicio: datetime = field(default_factory=utc_now)
    estado: str = OK
    mensaje: str | None = None

    def ended_now(self) -> dict[str, Any]:
        """Return the attempt's audit row, without an ID and with the end time set to now."""
        return {**asdict(self), "fecha_fin": utc_now()}


def record(warehouse: TableStore, attempt: RunAttempt) -> None:
    """Append the attempt to the audit table. Raise ``ConstraintError`` if a count overflows."""
    table = warehouse.declared(AUDIT)
    row = {**attempt.ended_now(), table.id_column: warehouse.last_id(table) + 1}
    int_columns = (column.name for column in table.schema if column.dataType == INT)
    if overflows := {
        f"desborda:{name}": row[name] for name in int_columns if row[name] >= 2**31
    }:
        raise ConstraintError(overflows)
    warehouse.append(table, create_literal_df(warehouse.spark, [row], table.schema))


def read_attempts(warehouse: TableStore) -> DataFrame:
    """Read the audit table with its stored schema, which may use 32-bit or 64-bit counts."""
    return warehouse.read(warehouse.declared(AUDIT))


def latest(warehouse: TableStore) -> DataFrame:
    """Return the most recently recorded audit row, with 64-bit counts."""
    is_latest = F.col(AUDIT.id_column) == warehouse.last_id(AUDIT)
    return read_attempts(warehouse).where(is_latest).to(WIDE_AUDIT.schema)
