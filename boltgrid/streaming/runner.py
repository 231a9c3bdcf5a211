"""Apply each micro-batch of a stream to a store exactly once.

These jobs do not set a watermark, because strikes can arrive years late and must still be counted. Data that must be
retained indefinitely, such as seen IDs or past windows, is therefore kept in tables rather than in streaming state.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boltgrid.sources.scratch import scratch_scope
from boltgrid.sources.store import Transaction, Store


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a store's streaming query ``name``.

    With a ``trigger_interval`` such as ``"30 seconds"`` it runs until stopped; otherwise it processes the available
    data and terminates. Each batch ID is committed atomically with the batch's writes, so retries after a failure
    are idempotent. The checkpoint is kept inside the store so that the two stay in sync.
    """
    checkpoint_dir = store.root / "_streams" / name

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so progress is keyed by the checkpoint's query ID.
        progress_key = (
            f"{name} {json.loads((checkpoint_dir / 'metadata').read_text())['id']}"
        )
        if batch_id <= store.current().progress.get(progress_key, -1):
            # A stateful query must still evaluate an already committed batch to save its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.change(f"{name} batch {batch_id}") as txn:
            process_batch(txn, batch_df)
            txn.progress[progress_key] = batch_id

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", str(checkpoint_dir)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(commit_batch).start()
