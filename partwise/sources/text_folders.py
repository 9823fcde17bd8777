"""Read and write UTF-8 text in Hive-style ``key=value`` partition folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from partwise.runtime.frames import control_frame
from partwise.runtime.paths import StoragePath
from partwise.sources.layouts import LINE

LINE_BREAK = "\n"


def write_text_folders(
    lines_df: DataFrame, folder: StoragePath, partition_by: Sequence[str]
) -> None:
    """Append the ``line`` column to ``folder`` as text, partitioned by the given columns."""
    writer = (
        lines_df.select(LINE, *partition_by)
        .write.mode("append")
        .partitionBy(*partition_by)
    )
    writer.text(folder.uri, lineSep=LINE_BREAK)


def read_text_folders(folder: StoragePath, partition_schema: str) -> DataFrame:
    """Read lines and partition columns. The explicit schema keeps date-like strings as strings."""
    schema = f"{LINE} string, {partition_schema}"
    if not folder.pattern_for("*=*").matches_any():
        # Without partition folders, Spark would look for the partition columns inside the files.
        return control_frame(folder.spark, [], schema)
    return folder.spark.read.schema(schema).text(
        folder.as_literal_pattern(), lineSep=LINE_BREAK
    )
