"""Streaming file sources and helpers that replay stored data into them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from partwise.runtime.paths import StoragePath
from partwise.runtime.scratch import temporary_folder
from partwise.sources.delivery import PERIOD_COLUMNS, PERIOD_SCHEMA, Delivery
from partwise.sources.layouts import LINE, RecordLayout, MalformedRecordPolicy
from partwise.sources.text_folders import LINE_BREAK


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive anywhere under a folder.

    Set ``max_batch_bytes`` to process a backlog in several micro-batches instead of one.
    """
    return _create_stream_reader(spark, schema, max_batch_bytes).parquet(
        folder, recursiveFileLookup=True
    )


def read_text_stream(
    spark: SparkSession,
    folder: str,
    layout: RecordLayout,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream records from text files as they arrive in ``year=/month=/day=`` subfolders.

    Parsing is permissive so that a malformed line can't stop the stream. Each row includes its
    file's ``year``, ``month`` and ``day``.
    """
    reader = _create_stream_reader(
        spark, f"{LINE} string, {PERIOD_SCHEMA}", max_batch_bytes
    )
    return layout.parse(
        reader.text(folder, lineSep=LINE_BREAK), MalformedRecordPolicy.KEEP_WITH_NULLS
    )


def write_rows_in_batches(
    df: DataFrame, folder: StoragePath, num_batches: int
) -> Iterator[None]:
    """Randomly split rows into batches and move one batch into the folder per iteration.

    Each batch appears atomically via a rename. Random order is the worst case for a sink: every
    batch has late rows for every partition.
    """
    with temporary_folder(df.sparkSession, "waves") as staging_folder:
        batched_df = df.withColumn("wave", floor(rand(seed=0) * num_batches))
        batched_df.write.mode("append").partitionBy("wave").parquet(staging_folder.uri)
        for batch_folder in staging_folder.glob("wave=*"):
            batch_folder.move_to(folder / batch_folder.name)
            yield


def write_files_in_batches(
    delivery: Delivery, folder: StoragePath, num_batches: int
) -> Iterator[None]:
    """Write the delivered files to the folder in arrival order, one batch per iteration."""
    batch_size = max(math.ceil(len(delivery.files) / num_batches), 1)
    for start in range(0, len(delivery.files), batch_size):
        batch = replace(delivery, files=delivery.files[start : start + batch_size])
        batch.lay_out(folder, PERIOD_COLUMNS)
        yield


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, max_batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )
