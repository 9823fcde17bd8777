"""Streaming jobs.

Input is written to a landing directory in batches. After each batch, the stream processes all
available data and stops, so every batch after the first restarts from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from partwise import shop
from partwise.catalog import Field, Warehouse
from partwise.jobs.inputs import read_delivery
from partwise.reports.sales import monthly_sales
from partwise.runtime.scratch import temporary_folder
from partwise.sources.datasets import read_dataset
from partwise.sources.layouts import RecordLayout
from partwise.streaming import aggregates
from partwise.streaming.revisions import REVISION_COUNT, RevisionStore
from partwise.streaming.runner import run_available_now
from partwise.streaming.sessions import PARTIAL_SESSIONS, SessionStore
from partwise.streaming.sinks import (
    append_distinct,
    append_exactly_once,
    upsert_aggregate,
)
from partwise.streaming.sources import (
    write_files_in_batches,
    write_rows_in_batches,
    read_text_stream,
    read_parquet_stream,
)

ROW_BATCH_COUNT = 3
FILE_BATCH_COUNT = 2

# State stays small: the running counts have a few groups per hour or day, regardless of row count.
COUNT_STATE_PARTITIONS = 4

Sink = Callable[[DataFrame], DataStreamWriter]


def stream_sales_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new sales file to its monthly partition exactly once; return monthly totals."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.create_table("sales_data", shop.SALES)
    commit_log_dir = (warehouse.root / "notes").uri
    _stream_feed(
        spark,
        data_dir,
        "sales",
        lambda sales: append_exactly_once(sales, table, commit_log_dir),
    )
    return monthly_sales(table.scan())


def stream_log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log files and upsert daily record counts per log level."""
    table = Warehouse.scratch(spark).create_table("log_levels", aggregates.DAILY_LEVELS)
    key_columns = aggregates.DAILY_LEVELS_KEY

    def sink(logs: DataFrame) -> DataStreamWriter:
        return upsert_aggregate(aggregates.daily_level_counts(logs), table, key_columns)

    _stream_feed(spark, data_dir, "logs", sink, COUNT_STATE_PARTITIONS)
    return table.scan().select(*key_columns, "record_count")


def stream_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of events into daily partitions, deduplicating redelivered rows."""
    table = Warehouse.scratch(spark).create_table("user_events", shop.EVENTS)
    _stream_dataset(
        spark, data_dir, "user_events", lambda events: append_distinct(events, table)
    )
    return table.scan()


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly event counts and purchase amounts, including arbitrarily late events."""
    table = Warehouse.scratch(spark).create_table(
        "hourly_events", aggregates.HOURLY_EVENTS
    )
    key_columns = aggregates.HOURLY_EVENTS_KEY

    def sink(events: DataFrame) -> DataStreamWriter:
        return upsert_aggregate(
            aggregates.hourly_event_counts(events), table, key_columns
        )

    _stream_dataset(spark, data_dir, "user_events", sink, COUNT_STATE_PARTITIONS)
    return table.scan().select(table.definition.column_names)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events, merging sessions when a late event closes the gap between them."""
    table = Warehouse.scratch(spark).create_table("session_pieces", PARTIAL_SESSIONS)
    store = SessionStore(table)
    _stream_dataset(spark, data_dir, "user_events", store.sink)
    return store.sessions()


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed revisions into a monthly table, keeping the latest version of each sale."""
    revision_definition = shop.SALES.with_columns(Field("exported_at", "timestamp"))
    store = RevisionStore.open(
        Warehouse.scratch(spark),
        "current_sales",
        revision_definition,
        "id",
        shop.REVISION_PRECEDENCE,
    )
    _stream_dataset(spark, data_dir, "sales_revisions", store.sink)
    return store.table.scan().select(
        *(field.name for field in shop.SALES.fields), REVISION_COUNT
    )


def _stream_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str,
    sink: Sink,
    state_partitions: int | None = None,
) -> None:
    source_df = read_dataset(spark, data_dir, name)
    with temporary_folder(spark, "stream") as temp_dir:
        landing_dir = (temp_dir / "landing").make_folder()
        for _ in write_rows_in_batches(source_df, landing_dir, ROW_BATCH_COUNT):
            stream = read_parquet_stream(spark, landing_dir.uri, source_df.schema)
            run_available_now(
                spark, sink(stream), (temp_dir / "checkpoint").uri, state_partitions
            )


def _stream_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    sink: Sink,
    state_partitions: int | None = None,
) -> None:
    delivery = read_delivery(spark, data_dir).of_feeds(feed)
    with temporary_folder(spark, "stream") as temp_dir:
        landing_dir = (temp_dir / "landing").make_folder()
        for _ in write_files_in_batches(delivery, landing_dir, FILE_BATCH_COUNT):
            stream = read_text_stream(
                spark, landing_dir.uri, RecordLayout.of(shop.FEED_DEFINITIONS[feed])
            )
            run_available_now(
                spark, sink(stream), (temp_dir / "checkpoint").uri, state_partitions
            )
