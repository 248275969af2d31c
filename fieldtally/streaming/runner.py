"""Run a batch job on each micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldtally.plans.maintenance import merge_small_parts
from fieldtally.sources.warehouse import CommitConflict, Warehouse

# Maximum attempts per micro-batch when concurrent writers cause commit conflicts.
_MAX_ATTEMPTS = 5


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    every: str | None = None,
) -> None:
    """Run `batch_fn` on each micro-batch of `stream`.

    Stops after processing the available data, or runs indefinitely if `every` is a trigger interval such as `5 minutes`.

    Checkpoints are stored under the warehouse root, so a restart resumes where the stream stopped. Spark then replays
    the last micro-batch; each job is idempotent and skips rows it has already committed. State is stored in tables
    rather than bounded by a watermark, because corrections can arrive arbitrarily late.
    """

    def process_micro_batch(batch_df: DataFrame, _: int) -> None:
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            warehouse.refresh()
            try:
                merge_small_parts(warehouse)
                batch_fn(batch_df)
                return
            except CommitConflict:
                if not attempts_left:
                    raise

    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.root / f"streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.foreachBatch(process_micro_batch).start().awaitTermination()
