"""As-of join: match each row to the latest row of another table at or before its time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import SortedRows, running_max


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    *,
    on: Sequence[str],
    time: str,
    probe_id: str,
    event_id: str,
    name: str,
) -> DataFrame:
    """Add a struct ``name`` with the latest event on each probe's join keys at or before its time.

    Ties on time go to the greatest ``event_id``. The struct is null if no event matches; null
    keys and null times never match. Both sides are unioned into one timeline instead of joined
    pairwise, so the cost grows with the sum of their sizes, not the product.
    """
    payload_cols = [
        column for column in events.columns if column not in (*on, time, event_id)
    ]
    candidate_events = (
        events.where(F.col(time).isNotNull())
        .transform(skew_join, probes.select(*on).distinct(), on, "left_semi")
        .select(*on, time, F.struct(time, event_id, *payload_cols).alias("_event"))
    )
    timeline = probes.unionByName(candidate_events, allowMissingColumns=True)
    events_first = F.col("_event")[event_id].asc_nulls_last()
    return (
        SortedRows.of(timeline, on, [time, events_first, probe_id])
        .with_running(**{name: running_max(F.col("_event"))})
        .rows.where(F.col("_event").isNull())
        .drop("_event")
    )
