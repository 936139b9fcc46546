"""Incremental merge of staged lines into the fact table.

Merge cost scales with the batch, not the table. A merge reads only the batch's month partitions,
appends new facts, and rewrites a partition only if one of its stored values changes.
Lines in a month with no existing facts are always inserts, so large batches skip comparing them.
"""

import logging
from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.cleaning.facts import natural_key
from tillhouse.functions.dates import month_start, timestamp_literal
from tillhouse.operators.rules import first_violated_rule
from tillhouse.operators.upsert import (
    SMALL_BATCH_BYTES,
    OnConflict,
    apply_updates,
    with_ids_on_write,
    with_new_ids,
)
from tillhouse.quality.constraints import enforce_row_constraints, row_constraints
from tillhouse.sources.store import TableStore, top_partition_expr
from tillhouse.tables import CUSTOMERS, FACTS, PRODUCTS, REVENUES
from tillhouse.warehouse.audit import RunAttempt
from tillhouse.warehouse.dimensions import resolve_ids

log = logging.getLogger(__name__)

# Columns that a merge may update on an existing fact. All others are immutable after insert.
UPDATABLE_COLUMNS = ("cantidad", "precio_unitario", *REVENUES, "tipo_linea")

# When writing new months, allow one extra task per this many lines.
LINES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BatchStats:
    """Per-month line counts and total key sizes in bytes, used to plan a merge."""

    by_month: dict[str, tuple[int, int]]

    @property
    def months(self) -> list[str]:
        return list(self.by_month)

    @property
    def lines(self) -> int:
        return sum(line_count for line_count, _ in self.by_month.values())

    @property
    def key_bytes(self) -> int:
        return sum(size for _, size in self.by_month.values())

    def within(self, months: Iterable[str]) -> Self:
        return type(self)({month: self.by_month[month] for month in months})

    @classmethod
    def of(cls, lines: DataFrame, validate: bool = False) -> Self:
        """Compute batch statistics. With ``validate``, enforce row constraints in the same scan."""
        is_invalid = (
            first_violated_rule(row_constraints()).isNotNull()
            if validate
            else F.lit(False)
        )
        monthly_stats_df = lines.groupBy(top_partition_expr(FACTS)).agg(
            F.count("*"), F.sum(F.octet_length("natural_key")), F.bool_or(is_invalid)
        )
        months, line_counts, key_bytes, violation_flags = (
            list(zip(*monthly_stats_df.collect())) or [()] * 4
        )
        if any(violation_flags):
            enforce_row_constraints(lines)
        return cls(dict(zip(months, zip(line_counts, key_bytes))))


@dataclass(frozen=True)
class MergeCounts:
    """Counts of lines inserted, matched by key, and dropped after a failed dimension lookup."""

    inserted: int
    matched: int
    unresolved: int

    def noted_in(self, attempt: RunAttempt) -> RunAttempt:
        """Return a copy of the attempt with these counts and any dropped lines in its message."""
        dropped_message = (
            f"{self.unresolved} lines dropped: unknown product or customer"
        )
        return replace(
            attempt,
            filas_insertadas=self.inserted,
            filas_actualizadas=self.matched,
            mensaje=dropped_message if self.unresolved else attempt.mensaje,
        )


@dataclass(frozen=True)
class FactChanges:
    """A batch's fact inserts and updates. ``stale_months`` lists the partitions to rewrite."""

    new: DataFrame
    corrections: DataFrame
    stale_months: list[str]
    counts: MergeCounts


def find_changes(
    lines: DataFrame,
    extent: BatchStats,
    facts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    now: datetime,
    last_id: int = 0,
    on_conflict: OnConflict = OnConflict.UPDATE,
) -> FactChanges:
    """Compare staged lines with stored facts and resolve dimension ids for new or changed lines.

    An export mostly repeats what is stored, so comparing first keeps most lines out of both
    dimension joins.
    """
    existing_df = facts.select(
        "natural_key", F.struct(*UPDATABLE_COLUMNS).alias("stored")
    )
    is_changed = F.col("stored") != F.struct(*UPDATABLE_COLUMNS)
    is_new = F.col("is_new")
    is_resolved = F.col("resuelta")
    observation = Observation()
    changes_df = (
        lines.join(existing_df, "natural_key", "left")
        .withColumn("is_new", F.col("stored").isNull())
        .where(is_new | is_changed if on_conflict == OnConflict.UPDATE else is_new)
        .drop("stored")
        .transform(resolve_ids, products, customers)
        .observe(
            observation,
            F.count_if(is_resolved & is_new).alias("inserted"),
            F.count_if(~is_resolved).alias("unresolved"),
            F.collect_set(
                F.when(is_resolved & ~is_new, top_partition_expr(FACTS))
            ).alias("stale_months"),
        )
        .where(is_resolved)
        .drop("stock_code", "customer_id", "resuelta")
        .transform(with_new_ids, FACTS.id_column, last_id)
    )
    metrics = observation.get
    inserted = metrics["inserted"]
    unresolved = metrics["unresolved"]
    counts = MergeCounts(inserted, extent.lines - inserted - unresolved, unresolved)
    log.info(
        "Facts: %d new, %d already stored (%s)",
        counts.inserted,
        counts.matched,
        on_conflict,
    )
    _warn_dropped_lines(counts)

    inserts_df = (
        changes_df.where("is_new")
        .withColumn("fecha_carga", timestamp_literal(now))
        .to(FACTS.schema)
    )
    updates_df = changes_df.where(~F.col("is_new")).select(
        "natural_key", *UPDATABLE_COLUMNS
    )
    return FactChanges(inserts_df, updates_df, metrics["stale_months"], counts)


def merge_facts(
    warehouse: TableStore,
    lines: DataFrame,
    now: datetime,
    on_conflict: OnConflict = OnConflict.UPDATE,
    extent: BatchStats | None = None,
) -> MergeCounts:
    """Merge staged lines whose product and customer exist. ``natural_key`` must be unique."""
    extent = extent or BatchStats.of(lines)
    months = set(extent.months)
    months_to_compare = (
        months & warehouse.partitions(FACTS)
        if extent.key_bytes > SMALL_BATCH_BYTES
        else months
    )
    if months_to_compare == months:
        return _merge_with_existing(warehouse, lines, extent, now, on_conflict)
    if not months_to_compare:
        return _append_new_months(warehouse, lines, extent, now)
    needs_comparison = top_partition_expr(FACTS).isin(*months_to_compare)
    partial_counts = (
        _merge_with_existing(
            warehouse,
            lines.where(needs_comparison),
            extent.within(months_to_compare),
            now,
            on_conflict,
        ),
        _append_new_months(
            warehouse,
            lines.where(~needs_comparison),
            extent.within(months - months_to_compare),
            now,
        ),
    )
    return MergeCounts(*map(sum, zip(*map(astuple, partial_counts))))


def _append_new_months(
    warehouse: TableStore, lines: DataFrame, extent: BatchStats, now: datetime
) -> MergeCounts:
    """Append lines for months with no existing facts, assigning surrogate ids in the same write.

    A natural key that can be derived from the other columns is nulled before the shuffles and
    rebuilt afterwards. If there are few months, they are salted so that every core writes data.
    """
    key = F.col("natural_key")
    derived_key = natural_key("cantidad", "precio_unitario")
    salt_buckets = (
        2 * warehouse.spark.sparkContext.defaultParallelism // len(extent.months) + 1
    )
    rebalance_keys = {
        "month": month_start("fecha_utc"),
        "piece": F.pmod(F.hash("invoice_no"), salt_buckets),
    }
    num_tasks = len(extent.months) * salt_buckets + extent.lines // LINES_PER_TASK
    observation = Observation()
    inserts_df = (
        lines.withColumn(
            "natural_key", F.when(~key.eqNullSafe(derived_key), F.struct(key))
        )
        .transform(resolve_ids, warehouse.read(PRODUCTS), warehouse.read(CUSTOMERS))
        .withColumns(rebalance_keys)
        .hint("rebalance", *rebalance_keys)
        .transform(
            with_ids_on_write, FACTS.id_column, warehouse.last_id(FACTS), num_tasks
        )
        .observe(observation, F.count_if(~F.col("resuelta")).alias("unresolved"))
        .where("resuelta")
        .withColumn(
            "natural_key",
            F.when(key.isNull(), derived_key).otherwise(key["natural_key"]),
        )
        .withColumn("fecha_carga", timestamp_literal(now))
    )
    inserted = warehouse.append(replace(FACTS, dense=True), inserts_df, grouped=True)
    counts = MergeCounts(inserted, 0, observation.get["unresolved"])
    log.info("Facts: %d new in %d new months", counts.inserted, len(extent.months))
    _warn_dropped_lines(counts)
    return counts


def _warn_dropped_lines(counts: MergeCounts) -> None:
    if counts.unresolved:
        log.warning(
            "%d lines dropped: their product or customer is unknown", counts.unresolved
        )


def _merge_with_existing(
    warehouse: TableStore,
    lines: DataFrame,
    extent: BatchStats,
    now: datetime,
    on_conflict: OnConflict,
) -> MergeCounts:
    existing_df = _read_candidate_facts(warehouse, lines, extent)
    last_id = warehouse.last_id(FACTS)
    products = warehouse.read(PRODUCTS)
    customers = warehouse.read(CUSTOMERS)
    changes = find_changes(
        lines, extent, existing_df, products, customers, now, last_id, on_conflict
    )
    if changes.stale_months:
        stale_df = warehouse.read(FACTS, changes.stale_months)
        updated_df = apply_updates(
            stale_df, changes.corrections, "natural_key", UPDATABLE_COLUMNS
        )
        warehouse.overwrite(
            FACTS, updated_df.unionByName(changes.new), changes.stale_months
        )
    elif changes.counts.inserted:
        warehouse.append(FACTS, changes.new)
    return changes.counts


def _read_candidate_facts(
    warehouse: TableStore, lines: DataFrame, extent: BatchStats
) -> DataFrame:
    """Read the facts in the batch's months, filtered to the batch's keys if it is small.

    The lines are the preserved side of the comparison's left join, so Spark can't broadcast them
    there. Prefiltering with a semi join avoids shuffling whole months for a few late-arriving
    lines. Whole months are never broadcast, regardless of their size on disk.
    """
    facts = warehouse.read(FACTS, extent.months)
    if extent.lines and extent.key_bytes <= SMALL_BATCH_BYTES:
        return facts.join(
            F.broadcast(lines.select("natural_key")), "natural_key", "left_semi"
        )
    return facts.hint("merge")
