"""Upsert helpers and surrogate key generation."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.operators.running import add_row_numbers
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# Number of low bits in ``monotonically_increasing_id`` for the row index, below the partition ID.
_ROW_INDEX_BITS = 33

# Broadcast threshold for the total size of a batch's keys, inclusive.
SMALL_BATCH_BYTES = 8 * 2**20


class OnConflict(StrEnum):
    """The action to take when an incoming key matches an existing row."""

    UPDATE = "update"
    IGNORE = "ignore"


def apply_updates(
    existing: DataFrame, updates: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the existing rows, overwriting ``columns`` where an update matches on ``key``.

    Nulls in an update also overwrite existing values. Keys in ``updates`` must be unique.
    """
    update = F.col("_update")
    values = {
        c: F.when(update.isNull(), F.col(c)).otherwise(update[c]) for c in columns
    }
    update_structs = updates.select(key, F.struct(*columns).alias("_update"))
    return (
        existing.join(update_structs, key, "left").withColumns(values).drop("_update")
    )


def unseen(
    incoming: DataFrame,
    known: DataFrame,
    key: Sequence[str],
    key_bytes: int | None = None,
) -> DataFrame:
    """Return the incoming rows whose key is not in ``known``, using null-safe equality.

    An anti join can only broadcast its right side, which is the large one here. For a small batch,
    a broadcast semi join filters the known keys first, which avoids shuffling all of them.

    Batch size is taken from ``key_bytes``, which is computed if omitted. Spark's own estimate is
    not used: it is derived from compressed file sizes and can be a hundred times too low.
    """
    if key_bytes is None:
        serialized_key = F.concat_ws("|", *(F.col(name).cast("string") for name in key))
        key_bytes = (
            incoming.agg(F.sum(F.octet_length(serialized_key) + 1)).first()[0] or 0
        )
    known_keys = known.select(*(F.col(name).alias(f"_known_{name}") for name in key))
    conditions = [_key_equality_condition(incoming.schema[name]) for name in key]
    if key_bytes <= SMALL_BATCH_BYTES:
        known_keys = known_keys.join(
            F.broadcast(incoming.select(*key)), conditions, "left_semi"
        )
    return incoming.join(known_keys.hint("merge"), conditions, "left_anti")


def _key_equality_condition(field: StructField) -> Column:
    """Compare null-safely only if nullable: ``==`` avoids reshuffling rows grouped by key."""
    incoming_key = F.col(field.name)
    known_key = F.col(f"_known_{field.name}")
    return (
        incoming_key.eqNullSafe(known_key)
        if field.nullable
        else incoming_key == known_key
    )


def with_new_ids(rows: DataFrame, id_column: str, after: int) -> DataFrame:
    """Materialize the rows and assign unique IDs greater than ``after``, without a shuffle.

    Partition *k* of *n* uses offsets k, k+n, k+2n..., so partition sizes need not be known; uneven
    partitions leave gaps. Materializing keeps the IDs stable if an executor is lost later.
    """
    partition_id = F.shiftright(id_column, _ROW_INDEX_BITS)
    indexed = rows.withColumn(id_column, F.monotonically_increasing_id())
    materialized, metrics = materialize_with_metrics(
        indexed, "new", last_task=F.max(partition_id)
    )
    return _assign_interleaved_ids(
        materialized, id_column, after, (metrics["last_task"] or 0) + 1
    )


def with_ids_on_write(
    rows: DataFrame, id_column: str, after: int, tasks: int
) -> DataFrame:
    """Like ``with_new_ids``, but unmaterialized, for rows written once by up to ``tasks`` tasks."""
    indexed = rows.coalesce(tasks).withColumn(
        id_column, F.monotonically_increasing_id()
    )
    return _assign_interleaved_ids(indexed, id_column, after, tasks)


def _assign_interleaved_ids(
    df: DataFrame, id_column: str, after: int, tasks: int
) -> DataFrame:
    partition_id = F.shiftright(id_column, _ROW_INDEX_BITS)
    row_index = F.col(id_column) % 2**_ROW_INDEX_BITS
    return df.withColumn(id_column, row_index * tasks + partition_id + (after + 1))


def assign_consecutive_ids(
    incoming: DataFrame, existing: DataFrame, key: str, id_column: str, flag: str
) -> DataFrame:
    """Map each distinct incoming key to its existing ID or, in key order, the next after the max.

    ``flag`` names the boolean column that marks new keys.
    """
    joined = (
        incoming.select(key)
        .distinct()
        .join(existing.select(key, id_column), key, "left")
    )
    keys = materialize(joined.withColumn(flag, F.col(id_column).isNull()), "keys")
    max_id = existing.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    new_keys = add_row_numbers(keys.where(flag).drop(id_column), [], [key], id_column)
    return keys.where(~F.col(flag)).unionByName(
        new_keys.withColumn(id_column, F.col(id_column) + max_id)
    )
