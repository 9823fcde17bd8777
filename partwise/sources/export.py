"""Export partitions as delimited files in the loader's input format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from partwise.catalog import TableDefinition
from partwise.catalog.fields import schema_ddl
from partwise.functions.text import empty_to_null
from partwise.plans.writes import clustered_by
from partwise.runtime.paths import StoragePath
from partwise.runtime.session import run_concurrently
from partwise.sources.layouts import LINE, RecordLayout
from partwise.sources.text_folders import read_text_folders, write_text_folders


def export_text_partitions(
    df: DataFrame, definition: TableDefinition, folder: str, rejected_folder: str
) -> DataFrame:
    """Write each partition as delimited text in a subfolder and return the stored lines.

    The format has no quoting, so a row is rejected if a value would be split on read or if a
    partition value is null or empty. Rejected rows go to ``rejected_folder`` unchanged, as Parquet.
    """
    spark = df.sparkSession
    layout = RecordLayout.of(definition)
    partition_names = definition.partition_names
    target = StoragePath(spark, folder)
    if target.holds_data() or StoragePath(spark, rejected_folder).holds_data():
        raise FileExistsError(f"{folder} or {rejected_folder} already holds files")

    is_exportable = layout.can_format()
    for name in partition_names:
        is_exportable &= empty_to_null(col(name).cast("string")).isNotNull()
    lines_df = (
        clustered_by(df, partition_names)
        .where(is_exportable)
        .withColumn(LINE, layout.format())
    )
    rejected_df = df.where(~is_exportable).hint("rebalance")
    run_concurrently(
        spark,
        lambda: write_text_folders(lines_df, target, partition_names),
        lambda: rejected_df.write.mode("append").parquet(rejected_folder),
    )
    return read_text_folders(target, schema_ddl(definition.partition_columns))
