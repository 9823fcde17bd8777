"""Read delimited text files and folders in place."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from contextlib import ExitStack
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from partwise.catalog.fields import Columns, parse_fields
from partwise.errors import SourceNotFoundError
from partwise.functions.text import is_blank
from partwise.runtime.frames import union_by_name
from partwise.runtime.paths import StoragePath
from partwise.runtime.scratch import temporary_folder
from partwise.sources.layouts import LINE, RecordLayout, MalformedRecordPolicy

FILE_ID = "file_id"

LOCAL = "local"
FOLDER_SOURCE_TYPES = ("hdfs", "s3")
SOURCE_TYPES = (LOCAL, *FOLDER_SOURCE_TYPES)


class LineSource(Protocol):
    """The interface the loader uses to find and read input files."""

    def match(self, source_path: str, source_type: str) -> Sequence[int]:
        """Resolve a request's path to file IDs. A ``local`` source is always a single file."""

    def read(self, file_ids: Collection[int]) -> DataFrame:
        """Return a ``file_id`` and ``line`` row for every line under the given IDs."""


class StorageSource:
    """A line source backed by storage paths, which must be readable from every executor."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._ids: dict[str, int] = {}

    def match(self, source_path: str, source_type: str) -> Sequence[int]:
        source = StoragePath(self.spark, source_path)
        if source_type == LOCAL and not source.is_file() or not _has_files(source):
            return ()
        return (self._ids.setdefault(source_path, len(self._ids)),)

    def read(self, file_ids: Collection[int]) -> DataFrame:
        return union_by_name(
            read_lines(self.spark, path).withColumn(
                FILE_ID, lit(file_id).cast("bigint")
            )
            for path, file_id in self._ids.items()
            if file_id in file_ids
        )


class StagingSource(StorageSource):
    """A storage source that also accepts ``local`` files readable only by the submitting machine.

    Each file is copied to shared storage once, and the staged copies are deleted when the ``with``
    block exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._copies: dict[str, StoragePath] = {}
        self._folders = ExitStack()

    def __enter__(self) -> StagingSource:
        return self

    def __exit__(self, *_) -> None:
        self._folders.close()

    def match(self, source_path: str, source_type: str) -> Sequence[int]:
        if source_type != LOCAL:
            return super().match(source_path, source_type)
        local_path = StoragePath.on_client(self.spark, source_path)
        if not local_path.is_file():
            return ()
        if local_path.uri not in self._copies:
            folder = self._folders.enter_context(
                temporary_folder(self.spark, "staging")
            )
            self._copies[local_path.uri] = stage_file(local_path, folder)
        return super().match(self._copies[local_path.uri].uri, source_type)


def stage_file(source: StoragePath, folder: StoragePath) -> StoragePath:
    """Copy a file unchanged into a dedicated folder, keeping only the extension of its name."""
    if not source.is_file():
        raise FileNotFoundError(f"there is no file {source.uri}")
    staged_path = folder / "".join(
        ["copy", *re.findall(r"\.[A-Za-z0-9]+$", source.name)]
    )
    source.copy_to(staged_path)
    return staged_path


def read_lines(
    spark: SparkSession, path: str, line_break: str | None = None
) -> DataFrame:
    """Read a file, a folder (recursively) or a glob into a single ``line`` column.

    Without ``line_break``, lines end at LF, CR or CRLF. Spark skips files whose names start with
    a dot or an underscore, so those files don't count as a source.
    """
    source = StoragePath(spark, path)
    if not _has_files(source):
        raise SourceNotFoundError(f"no file at {path}")
    pattern = source.as_literal_pattern() if source.exists() else path
    return spark.read.text(pattern, lineSep=line_break, recursiveFileLookup=True).toDF(
        LINE
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Columns,
    *,
    separator: str = ",",
    line_break: str | None = None,
    free_text_column: str | None = None,
    on_malformed: MalformedRecordPolicy | str = MalformedRecordPolicy.FAIL,
    traced: bool = False,
) -> DataFrame:
    """Read headerless delimited files into typed rows. See ``RecordLayout`` for the parsing rules.

    ``on_malformed`` is ``"fail"``, ``"null"`` or ``"skip"``. If ``traced`` is set, each row also
    includes its parse error in ``fault`` and its source URI in ``file``.
    """
    layout = RecordLayout(parse_fields(columns), free_text_column, separator)
    lines_df = read_lines(spark, path, line_break)
    if traced:
        trace_columns = {
            "fault": layout.fault(col(LINE)),
            "file": col("_metadata.file_path"),
        }
        lines_df = lines_df.withColumns(trace_columns)
    return layout.parse(lines_df, MalformedRecordPolicy(on_malformed))


def count_records(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Count total (``records``) and malformed (``faults``) records per ``file_id`` with lines."""
    line = col(LINE)
    return lines_df.groupBy(FILE_ID).agg(
        count_if(~is_blank(line)).alias("records"),
        count(layout.fault(line)).alias("faults"),
    )


def _has_files(source: StoragePath) -> bool:
    """Return whether a path or glob matches any data file, stopping at the first match."""
    return any(
        path.holds_data()
        for path in ([source] if source.exists() else source.matches())
    )
