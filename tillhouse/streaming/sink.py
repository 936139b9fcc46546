"""Exactly-once micro-batch writes to a ``TableStore``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.arrivals import materialize_deduplicated
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.store import TableStore


@dataclass(frozen=True)
class Sink:
    """A stream's target store and trigger interval.

    With an ``interval``, such as ``"5 minutes"``, the stream runs until it is stopped. Without
    one it processes all available data and stops; restarting it resumes from the checkpoint.
    """

    root: str
    interval: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[TableStore, DataFrame], object],
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch of ``stream_df`` and publish its changes.

        The batch ID is published with the changes, so a batch that Spark replays after a crash is
        skipped. Batch IDs are only valid within one checkpoint, so the query fails if its original
        checkpoint is lost. Each batch is materialized first, so it is parsed once however often
        ``process_batch`` reads it.
        """
        spark = stream_df.sparkSession
        checkpoint = f"{self.root}/_checkpoints/{name}"

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            store = TableStore(spark, self.root)
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            last_commit = store.notes.setdefault(
                f"stream:{name}", {"id": query_id, "batch": -1}
            )
            if last_commit["id"] != query_id:
                raise RuntimeError(
                    f"{checkpoint} isn't the one that these tables were built with"
                )
            if batch_id > last_commit["batch"]:
                with scratch_scope(spark):
                    process_batch(store, materialize_deduplicated(batch, spark))
                last_commit["batch"] = batch_id
                store.publish()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )
        return writer.foreachBatch(commit_batch).start()
