"""Run a streaming query until all available input is processed."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from partwise.runtime.session import session_settings


def run_available_now(
    spark: SparkSession,
    sink: DataStreamWriter,
    checkpoint: str,
    state_partitions: int | None = None,
) -> None:
    """Process all input that is new since the checkpoint, then stop.

    Call this on a schedule, or start the sink with your own trigger to run it continuously.
    Set ``state_partitions`` for small aggregates, which would otherwise commit one state file per
    shuffle partition in every batch. The count is fixed when the checkpoint is first created.
    """
    settings = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with session_settings(spark, settings):
        query = (
            sink.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
