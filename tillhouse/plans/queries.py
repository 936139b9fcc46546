"""Predefined job runs. Each uses a temporary staging area and a copy of the warehouse."""

import logging
from contextlib import suppress
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleaning.rejects import RejectRules
from tillhouse.functions.numbers import total
from tillhouse.plans.dropped import load_files
from tillhouse.quality.errors import DataError, QualityError
from tillhouse.sources.exports import Export
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.store import TableStore
from tillhouse.tables import (
    CUSTOMERS,
    DROPPED_FILES,
    FACTS,
    INT,
    LONG,
    PRODUCTS,
    RATE,
    REJECT_LOG,
    STAGED_LINES,
    STAGED_REJECTS,
    TEXT,
    TOTAL,
    schema,
)
from tillhouse.vocabulary import DAILY, HISTORY, OK
from tillhouse.warehouse import audit, views
from tillhouse.warehouse.queries import with_merge_actions

log = logging.getLogger(__name__)

_TASK_NAMES = (
    "preparar",
    "extraer_diario",
    "extraer_historico",
    "transformar",
    "validar",
    "cargar",
)
_TASK_REPORT = schema(
    orden=INT,
    tarea=TEXT,
    **dict.fromkeys(("filas_leidas", "filas_validas", "filas_rechazadas"), LONG),
    tasa_rechazo=RATE,
    **dict.fromkeys(("filas_insertadas", "filas_actualizadas", "lineas_vista"), LONG),
    neto_vista=TOTAL,
)


class _SimulatedFailure(Exception):
    """A failure injected to test recovery."""


def _simulate_failure(_: TableStore) -> None:
    raise _SimulatedFailure("stopped between writing and publishing")


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _fact_totals(warehouse: TableStore) -> Column:
    """Return fact count and net revenue. Spark reuses identical subqueries, so it scans once."""
    totals = F.struct(F.count("*").alias("rows"), total("revenue_neto").alias("net"))
    return warehouse.read(FACTS).agg(totals).scalar()


def _table_sizes(warehouse: TableStore) -> list[Column]:
    return [
        _row_count(warehouse.read(PRODUCTS)).alias("productos"),
        _row_count(warehouse.read(CUSTOMERS)).alias("clientes"),
        _fact_totals(warehouse)["rows"].alias("hechos"),
        _row_count(warehouse.read(REJECT_LOG)).alias("rechazos"),
    ]


def _net_revenue(warehouse: TableStore) -> Column:
    return _fact_totals(warehouse)["net"].alias("revenue_neto")
