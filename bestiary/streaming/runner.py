"""Run a streaming query that applies each micro-batch to the stored tables exactly once.

These streams accept arbitrarily late data, so a watermark cannot bound Spark-managed state.
The stored tables hold the state instead: each batch is reduced to one row per key and merged in.
The batch ID is committed together with its changes, so a batch that Spark replays after a restart
is skipped if it was already committed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bestiary.storage.scratch import scratch_scope
from bestiary.storage.store import Change, Store


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per batch. If unset, each batch reads all available
            files, which minimizes the number of merges.
        every: Processing-time trigger interval, such as ``"1 minute"``. If unset, the stream
            processes the available files and stops.
    """

    files_per_batch: int | None = None
    every: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: Store,
    stage_batch: Callable[[DataFrame], Sequence[Change]],
    trigger: TriggerConfig,
) -> None:
    """Commit the changes from ``stage_batch`` for each micro-batch, resuming from the checkpoint."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch(name):
            with scratch_scope(store.spark):
                store.publish(stage_batch(batch_df), batch=(name, batch_id))

    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", store.stream_folder(name))
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.last_batch(name) < 0:
        # No data has arrived yet. Commit an empty batch so the output tables still exist.
        store.publish(stage_batch(store.spark.createDataFrame([], stream_df.schema)))
