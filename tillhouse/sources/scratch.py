"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.sources.files import (
    TemporaryFolder,
    generate_unique_name,
    write_new_parquet,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp dir."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


@cache
def _get_session_folder(spark: SparkSession, shared: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so it doesn't accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up with the enclosing scope or else on application exit."""
    folder = _scope.get() or _get_session_folder(spark, get_checkpoint_dir(spark))
    return f"{folder.location}/{label}-{generate_unique_name()}"


def materialize(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, using the ``reader`` session if given.

    This computes it once, truncates the lineage, enables column pruning for each consumer and gives
    the planner actual size statistics for choosing join strategies.
    """
    return materialize_with_metrics(rows, label, reader)[0]


def materialize_with_metrics(
    rows: DataFrame,
    label: str,
    reader: SparkSession | None = None,
    /,
    dense: bool = False,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return named aggregate metrics computed in the same pass."""
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, label)
    metric_values = write_new_parquet(rows, path, (), dense, **metrics)
    return spark.read.schema(rows.schema).parquet(path), metric_values
