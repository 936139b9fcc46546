"""Spark helpers for the corpus operators: materialization, Arrow batches, sampling and row keys."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache, wraps
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.sources.files import (
    TemporaryFolder,
    generate_unique_name,
    write_new_parquet,
)
from tillhouse.sources.scratch import (
    new_scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)

Columns = Mapping[str, Any]

BATCH_BYTES = 2 << 20
BROADCAST_BYTES = 16 << 20

# Applied only while a step is being materialized. These settings do not affect results.
STEP_SETTINGS = {
    # Once a step is written to shared storage, its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def select_texts(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``id``, ``text`` and ``text_hash``, which distinguishes rows that share an id."""
    text = or_empty(F.col(text_col))
    return rows.select(
        F.col(id_col).cast("long").alias("id"),
        text.alias("text"),
        F.xxhash64(text).alias("text_hash"),
    )


def or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def row_key() -> Column:
    """Return the join key for ``select_texts`` rows. It is a struct so that null ids also match."""
    return _build_row_key(F.col("id"), F.col("text_hash")).alias("row_key")


def row_key_of(rows: DataFrame, id_col: str, text_col: str) -> Column:
    """Build ``row_key`` from the caller's own columns, without adding helper columns."""
    return _build_row_key(rows[id_col], F.xxhash64(or_empty(rows[text_col])))


def _build_row_key(row_id: Column, text_hash: Column) -> Column:
    """Build the key with its exact stored type, as a cast in the join would reshuffle the texts."""
    return F.struct(row_id, text_hash).cast("struct<id:long,text_hash:long>")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows to shared storage, so they are computed once and survive executor loss."""
    return materialize_with_metrics(rows, label)[0]


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows like ``stored`` and compute the named aggregates in the same pass."""
    return _materialize(rows, new_scratch_path(rows.sparkSession, label), metric_exprs)


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table for a join, broadcasting it only if its measured size is small."""
    size = F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))
    rows, metrics = materialize_with_metrics(rows, label, size=size)
    return F.broadcast(rows) if (metrics["size"] or 0) <= BROADCAST_BYTES else rows


@contextmanager
def working_space(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up data materialized inside the block on exit.

    Yields a function that saves one result so that it outlives the block.
    """
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        yield lambda result: _materialize(result, path, {})[0]


def _materialize(
    rows: DataFrame, path: str, metric_exprs: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    spark = rows.sparkSession
    original_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    try:
        for name, value in STEP_SETTINGS.items():
            spark.conf.set(name, value)
        metrics = write_new_parquet(rows, path, **metric_exprs)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(path), metrics


def bounded_sample(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """Sample approximately ``size`` rows, and never more, by hashing the key columns.

    Rows are filtered on the hash before sorting, so that tasks don't each send ``size`` rows.
    """
    hash_fraction = F.pmod(F.xxhash64(*key, F.lit("sample")), F.lit(1 << 52)) / (
        1 << 52
    )
    return (
        rows.where(hash_fraction < size / max(rows.count(), 1))
        .orderBy(hash_fraction)
        .limit(size)
    )


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches of bounded size. ``func`` yields columns keyed by name."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @wraps(func)
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in sliced(batch, batch_bytes))
        for columns in func(chunks):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        pa.default_memory_pool().release_unused()  # The worker stays alive while other stages run.

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless function to each batch using ``map_partitions``."""
    return map_partitions(rows, wraps(func)(lambda batches: map(func, batches)), schema)


def map_groups(
    rows: DataFrame,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to many bounded-size groups per call, reducing overhead for small groups.

    The first of ``sort_cols`` is the numeric group key, and the rest order rows within a group.
    ``func`` receives a batch of complete groups and the offsets of the group boundaries.
    """

    @wraps(func)
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = np.append(
                0, np.flatnonzero(np.diff(batch[sort_cols[0]].to_numpy())) + 1
            )
            if len(offsets) > 1:
                yield from func(batch.slice(0, offsets[-1]), offsets)
            pending = [batch.slice(offsets[-1])]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return map_partitions(
        rows.repartition(sort_cols[0]).sortWithinPartitions(*sort_cols),
        process_partition,
        schema,
    )


def sliced[Rows: (pa.RecordBatch, pa.Array)](
    rows: Rows, batch_bytes: int = BATCH_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``batch_bytes``. An oversized row gets its own slice."""
    if rows.nbytes > batch_bytes and len(rows) > 1:
        yield from sliced(rows.slice(0, len(rows) // 2), batch_bytes)
        yield from sliced(rows.slice(len(rows) // 2), batch_bytes)
    elif len(rows):
        yield rows


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, even if it is installed only on the driver."""
    _add_package_archive(spark.sparkContext)


@cache
def _add_package_archive(context: SparkContext) -> None:
    package_dir = Path(tillhouse.__file__).parent
    if not package_dir.is_dir():
        return  # It is already an archive, as with ``spark-submit --py-files``.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    name = f"tillhouse-{generate_unique_name()}.zip"
    folder.create(name, buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{name}")
