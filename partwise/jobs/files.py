"""Jobs that validate, read, load and export delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from partwise import shop
from partwise.catalog import Warehouse
from partwise.catalog.fields import schema_ddl
from partwise.errors import SourceNotFoundError
from partwise.jobs.inputs import ensure_feed_tables, read_delivery
from partwise.operators.loading import (
    QUARANTINE,
    load_by_period,
    load_or_quarantine,
    load_valid_files,
)
from partwise.reports.deliveries import duplicate_files, validate_files
from partwise.reports.events import event_timeline
from partwise.runtime.frames import control_frame
from partwise.runtime.scratch import new_folder
from partwise.sources.datasets import read_dataset
from partwise.sources.delivery import PERIOD_COLUMNS
from partwise.sources.export import export_text_partitions
from partwise.sources.files import FILE_ID, read_delimited
from partwise.sources.layouts import LINE, MalformedRecordPolicy
from partwise.sources.text_folders import LINE_BREAK


def read_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three-column sales files as typed rows with their source path and parse error."""
    paths = read_dataset(spark, data_dir, "source_files").select(FILE_ID, "path")
    sales = _read_feed_folder(spark, data_dir, "sales_short", traced=True)
    return sales.join(paths, FILE_ID).select(
        *shop.SHORT_SALES.column_names, "path", "fault"
    )


def read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a nested directory of sales files as typed rows without loading a table."""
    return _read_feed_folder(spark, data_dir, "sales")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read event files in place, preserving JSON payloads that contain unquoted commas."""
    return _read_feed_folder(spark, data_dir, "events")


def sales_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales files into a monthly Parquet table, rejecting files with malformed records."""
    table = Warehouse.scratch(spark).create_table("sales_data", shop.SALES)
    with read_delivery(spark, data_dir).of_feeds("sales").as_text_files() as files:
        load_valid_files(table, files)
    return table.scan()


def event_files_to_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event files into an ORC table partitioned by day and return events in time order."""
    table = Warehouse.scratch(spark).create_table("user_events", shop.EVENTS)
    with read_delivery(spark, data_dir).of_feeds("events").as_text_files() as files:
        load_by_period(table, files, MalformedRecordPolicy.KEEP_WITH_NULLS)
    return event_timeline(table.scan())


def log_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all log files into a text table partitioned by day."""
    table = Warehouse.scratch(spark).create_table("logs", shop.LOGS)
    with read_delivery(spark, data_dir).of_feeds("logs").as_text_files() as files:
        load_by_period(table, files, MalformedRecordPolicy.KEEP_WITH_NULLS)
    return table.scan()


def sales_schema_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three-column sales files, add ``sale_date`` to the schema, then load the newer files."""
    table = Warehouse.scratch(spark).create_table("sales_data", shop.SHORT_SALES)
    with read_delivery(spark, data_dir).of_feeds(
        "sales_short", "sales"
    ).as_text_files() as files:
        load_by_period(
            table, files.of_feeds("sales_short"), MalformedRecordPolicy.KEEP_WITH_NULLS
        )
        table.add_columns("sale_date string")
        load_by_period(
            table, files.of_feeds("sales"), MalformedRecordPolicy.KEEP_WITH_NULLS
        )
    return table.scan()


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from all feeds and return the quarantined lines."""
    warehouse = Warehouse.scratch(spark)
    tables = ensure_feed_tables(warehouse)
    quarantine = warehouse.create_table("quarantine", QUARANTINE)
    with read_delivery(spark, data_dir).of_feeds(*tables).as_text_files() as files:
        load_or_quarantine(tables, quarantine, files)
    return quarantine.scan().select("path", "feed", "line", "reason")


def source_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file against its feed's schema and count its lines by outcome."""
    return validate_files(read_delivery(spark, data_dir), shop.FEED_DEFINITIONS)


def duplicate_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files delivered more than once, since loading every copy would duplicate rows."""
    return duplicate_files(read_delivery(spark, data_dir))


def event_partition_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each daily event partition as reloadable text files and return the exported lines."""
    folder = new_folder(spark, "export")
    events = read_dataset(spark, data_dir, "user_events")
    export_uri = (folder / "events").uri
    rejected_uri = (folder / "refused").uri
    return export_text_partitions(events, shop.EVENTS, export_uri, rejected_uri).select(
        "date", LINE
    )


def _read_feed_folder(
    spark: SparkSession, data_dir: str, feed: str, traced: bool = False
) -> DataFrame:
    """Read a feed's rows, including the ``fault`` and file id columns if ``traced`` is set."""
    folder = new_folder(spark, "landing")
    definition = shop.FEED_DEFINITIONS[feed]
    read_delivery(spark, data_dir).of_feeds(feed).lay_out(
        folder, [*PERIOD_COLUMNS, FILE_ID]
    )
    try:
        df = read_delimited(
            spark,
            folder.uri,
            definition.columns,
            line_break=LINE_BREAK,
            free_text_column=definition.free_text_column,
            on_malformed=MalformedRecordPolicy.KEEP_WITH_NULLS,
            traced=True,
        )
    except SourceNotFoundError:
        df = control_frame(
            spark, [], f"{schema_ddl(definition.columns)}, fault string, file string"
        )
    file_id = (
        regexp_extract("file", rf"/{FILE_ID}=(-?\d+)/[^/]*$", 1)
        .cast("bigint")
        .alias(FILE_ID)
    )
    return df.select(*definition.column_names, *(["fault", file_id] if traced else []))
