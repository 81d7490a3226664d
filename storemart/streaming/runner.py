"""Runner for streams that merge their micro-batches into warehouse tables.

These jobs accept arbitrarily late data, so a watermark could never evict their state. They keep
it in tables instead of the state store. A micro-batch looks up only its own keys and appends to
the tables' change logs, so write volume does not grow with table size.

Spark replays an interrupted micro-batch, so every job is idempotent under both full and partial
replays. Combined with checkpointing, this gives exactly-once semantics.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from storemart.session import cached
from storemart.warehouse.layers import Warehouse


@dataclass(frozen=True)
class Schedule:
    """The trigger interval and stop condition of a stream.

    If `interval_seconds` is `None`, the stream processes the available input and stops. Otherwise
    it runs indefinitely, or until it has processed `max_batches` micro-batches.
    """

    interval_seconds: int | None = 300
    max_batches: int | None = None


EVERY_FIVE_MINUTES = Schedule()
AVAILABLE_NOW = Schedule(interval_seconds=None)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    schedule: Schedule,
) -> None:
    """Call `process_batch` on each cached micro-batch, resuming from the checkpoint for `name`."""
    processed_ids: list[int] = []
    stop_requested = threading.Event()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if len(processed_ids) == schedule.max_batches:
            # Returning would commit the batch. Raise so that it is replayed on restart.
            stop_requested.set()
            raise InterruptedError(
                f"{name} has applied its {len(processed_ids)} batches"
            )
        with cached(batch):
            process_batch(batch)
        processed_ids.append(batch_id)

    writer = stream_df.writeStream.foreachBatch(handle_batch)
    if schedule.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.interval_seconds} seconds")
    query = writer.start(checkpointLocation=warehouse.folder("streams", name))

    def has_committed_max_batches() -> bool:
        if len(processed_ids) != schedule.max_batches:
            return False
        progress = query.lastProgress
        return not processed_ids or (
            progress is not None and progress.batchId >= processed_ids[-1]
        )

    try:
        while not query.awaitTermination(0.2) and not has_committed_max_batches():
            pass
    except StreamingQueryException:
        if not stop_requested.is_set():
            raise
    finally:
        query.stop()
