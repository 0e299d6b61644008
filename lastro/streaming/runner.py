"""Helper for starting a streaming query that writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lastro.warehouse import Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from the checkpoint for `name`.

    With a `trigger_interval` such as `"5 minutes"` it keeps running; with None it processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
