"""Exactly-once processing of streaming micro-batches into a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ardoise.sources.scratch import materialize, scratch_scope
from ardoise.sources.store import Store


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
    after_commit: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with the new and updated rows of each micro-batch.

    The query triggers every `interval` (e.g. "1 minute"); without one, it processes the available data and stops.
    Each batch's changes are committed atomically with its batch ID, so a batch that Spark replays after a restart
    is not applied twice. `after_commit` is called after the commit, and also for replayed batches. The checkpoint
    is kept in the store, under `name`.

    None of these streams use a watermark: data can arrive weeks late and must not be dropped.
    """
    progress_key = f"{name}_batch"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Even a replayed batch must be computed so that Spark commits the streaming state. Reading it
            # back through the store's session restores adaptive query execution, which streaming disables.
            materialized_df = materialize(batch_df, store.spark)
            if batch_id > store.progress(progress_key, -1):
                with store.transaction():
                    process_batch(materialized_df)
                    store.record(progress_key, batch_id)
            after_commit()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{store.root}/_checkpoints/{name}")
