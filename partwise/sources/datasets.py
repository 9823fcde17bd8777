"""Parquet input datasets for the jobs, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise import shop
from partwise.catalog.fields import schema_ddl
from partwise.runtime.paths import StoragePath

SCHEMAS = {
    "sales_data": schema_ddl(shop.SALES.fields),
    "sales_revisions": f"{schema_ddl(shop.SALES.fields)}, exported_at timestamp",
    "user_events": schema_ddl(shop.EVENTS.fields),
    "app_logs": schema_ddl(shop.LOGS.fields),
    "source_files": (
        "file_id bigint, path string, feed string, year int, month int, day int, "
        "arrived_at timestamp"
    ),
    "source_lines": "file_id bigint, line_no bigint, line string",
    "load_requests": (
        "request_id bigint, database_name string, table_name string, source_path string, "
        "partition_spec string, source_type string, overwrite_flag boolean, "
        "append_flag boolean, create_flag boolean, batch_size int"
    ),
    "table_requests": (
        "request_id bigint, database_name string, table_name string, column_list string, "
        "partition_list string, storage_format string, table_location string"
    ),
    "sql_requests": "request_id bigint, database_name string, statement string",
}


def dataset_path(spark: SparkSession, data_dir: str, name: str) -> StoragePath:
    return StoragePath(spark, str(data_dir)) / f"{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        dataset_path(spark, data_dir, name).uri
    )
