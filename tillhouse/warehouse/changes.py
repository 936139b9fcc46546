"""Change data capture for the fact table between two warehouse snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.store import TableStore
from tillhouse.tables import FACTS, TOTAL

ADDED = "alta"
CORRECTED = "correccion"
REMOVED = "baja"

_IDENTITY_COLUMNS = ["transaccion_id", "natural_key"]


def diff_facts(old_snapshot: TableStore, new_snapshot: TableStore) -> DataFrame:
    """Return the facts that were inserted, updated or deleted between two snapshots.

    Each row has the fact's new values (old values for a delete), the change type in ``cambio`` and
    the net revenue delta in ``cambio_neto``. Month partitions with unchanged folders aren't read.
    """
    months = new_snapshot.differing_partitions(FACTS, old_snapshot)
    value_columns = [name for name in FACTS.columns if name not in _IDENTITY_COLUMNS]
    before_df, after_df = (
        snapshot.read(FACTS, months).select(
            *_IDENTITY_COLUMNS, F.struct(*value_columns).alias(name)
        )
        for name, snapshot in (("was", old_snapshot), ("now", new_snapshot))
    )
    before, after = F.col("was"), F.col("now")
    change_type = (
        F.when(before.isNull(), ADDED)
        .when(after.isNull(), REMOVED)
        .otherwise(CORRECTED)
    )
    net_before, net_after = (
        F.coalesce(side["revenue_neto"], F.lit(0)) for side in (before, after)
    )
    return (
        before_df.join(after_df, _IDENTITY_COLUMNS, "full")
        .where(~before.eqNullSafe(after))
        .withColumns(
            {"cambio": change_type, "cambio_neto": (net_after - net_before).cast(TOTAL)}
        )
        .withColumn("fact", F.coalesce(after, before))
        .select(*_IDENTITY_COLUMNS, "fact.*", "cambio", "cambio_neto")
    )


def apply_changes(replica_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply ``diff_facts`` output to a replica of the old facts to reproduce the new snapshot."""
    upserts_df = changes_df.where(F.col("cambio") != REMOVED).select(*FACTS.columns)
    return upserts_df.unionByName(
        replica_df.join(changes_df, _IDENTITY_COLUMNS, "left_anti")
    )
