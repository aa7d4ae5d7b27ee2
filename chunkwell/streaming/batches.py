"""Shared ``foreachBatch`` helper for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each non-empty micro-batch.

    If ``every`` is a trigger interval such as '1 minute', the query runs until it is stopped.
    Otherwise it processes all available data and terminates.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        # Persisting and counting evaluates every partition, and so commits its state, exactly once.
        batch.persist()
        try:
            if batch.count():
                handler(batch)
        finally:
            batch.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
