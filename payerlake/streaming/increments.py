"""Shared helpers for streaming jobs: checkpointing and one audit run per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from payerlake.plans.audit import Run
from payerlake.plans.warehouse import Warehouse


def for_each_micro_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, Run], object],
) -> DataStreamWriter:
    """Build a stream writer that calls ``process_batch`` on each micro-batch and checkpoints in the warehouse.

    Spark replays a micro-batch if the job stopped while processing it. ``process_batch`` then receives the same
    run id and must be idempotent, leaving the tables as a single uninterrupted call would.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, Run(f"{query_id}-{batch_id}"))

    writer = stream.writeStream.option(
        "checkpointLocation", f"{warehouse.path}/progress/{job_name}"
    )
    return writer.outputMode("update").foreachBatch(run_batch)


def drain(writer: DataStreamWriter) -> None:
    """Resume a streaming job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
