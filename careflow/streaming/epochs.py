"""Stored updates of a streaming aggregate.

Each micro-batch writes its updated rows to ``{sink}/epoch=<id>``, replacing
that folder if the batch is re-run after a failure, and the checkpoint
records which batches are done, so a restart neither loses nor repeats
entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_epochs(updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run the aggregate in update mode, writing each epoch's changed rows to the sink."""
    base = sink.rstrip("/")

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/epoch={epoch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_epoch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
