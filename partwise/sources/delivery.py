"""Delivered source files, represented as a small manifest and a DataFrame of lines."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat, lit, unix_micros, when

from partwise.catalog import Partition, TableDefinition
from partwise.functions.text import BYTE_ORDER_MARK
from partwise.runtime.frames import collect_control, control_frame
from partwise.runtime.paths import StoragePath
from partwise.runtime.scratch import temporary_folder
from partwise.sources.files import FILE_ID, FOLDER_SOURCE_TYPES
from partwise.sources.layouts import LINE
from partwise.sources.text_folders import (
    LINE_BREAK,
    read_text_folders,
    write_text_folders,
)

PERIOD_COLUMNS = ("year", "month", "day")
PERIOD_SCHEMA = "year int, month int, day int"


class SourceFile(NamedTuple):
    """A manifest entry. ``path`` is the sender's name for the file and is never opened."""

    file_id: int
    path: str
    feed: str
    year: int
    month: int
    day: int

    def partition(self, definition: TableDefinition) -> Partition:
        """Return the partition for the file's period, regardless of the dates in its records."""
        date = f"{self.year:04d}-{self.month:02d}-{self.day:02d}"
        return Partition.from_row(
            definition.partition_columns, {**self._asdict(), "date": date}
        )


@dataclass(frozen=True)
class Delivery:
    """A file manifest in arrival order and a DataFrame of the files' lines.

    Implements ``LineSource``, so load requests can reference its files by their senders' paths.
    """

    files: tuple[SourceFile, ...]
    all_lines: DataFrame

    @classmethod
    def from_frames(cls, manifest_df: DataFrame, lines_df: DataFrame) -> Delivery:
        """Build a delivery by collecting the manifest. Lines from unlisted files are ignored."""
        arrival_micros = unix_micros("arrived_at")
        entries = collect_control(
            manifest_df.select(arrival_micros, *SourceFile._fields), "source files"
        )
        return cls(tuple(SourceFile(*entry[1:]) for entry in sorted(entries)), lines_df)

    @property
    def file_ids(self) -> list[int]:
        return [file.file_id for file in self.files]

    def where(self, predicate: Callable[[SourceFile], bool]) -> Delivery:
        return replace(self, files=tuple(filter(predicate, self.files)))

    def of_feeds(self, *feeds: str) -> Delivery:
        return self.where(lambda file: file.feed in feeds)

    def for_partitions(
        self, definition: TableDefinition, *partitions: Partition
    ) -> Delivery:
        """Filter to the files whose period maps to one of the given partitions."""
        return self.where(lambda file: file.partition(definition) in partitions)

    def match(self, source_path: str, source_type: str) -> Sequence[int]:
        """Return the file IDs for a path. On shared storage, a trailing slash matches by prefix."""
        is_folder = source_type in FOLDER_SOURCE_TYPES and source_path.endswith("/")
        return tuple(
            file.file_id
            for file in self.files
            if (
                file.path.startswith(source_path)
                if is_folder
                else file.path == source_path
            )
        )

    def read(self, file_ids: Collection[int]) -> DataFrame:
        # Use a single SQL expression because isin() makes a JVM call for every value.
        id_literals = (
            ", ".join(f"{file_id:d}L" for file_id in sorted(file_ids)) or "NULL"
        )
        return self.all_lines.where(f"{FILE_ID} IN ({id_literals})").select(
            FILE_ID, LINE
        )

    def manifest(self) -> DataFrame:
        """Return one row per manifest entry, including its ``arrival_no``."""
        schema = (
            f"file_id bigint, path string, feed string, {PERIOD_SCHEMA}, arrival_no int"
        )
        rows = ((*file, arrival_no) for arrival_no, file in enumerate(self.files))
        return control_frame(self.all_lines.sparkSession, rows, schema)

    def lines(self) -> DataFrame:
        """Return the lines of the listed files, joined to their manifest entries."""
        return self.read(self.file_ids).join(broadcast(self.manifest()), FILE_ID)

    def lay_out(self, folder: StoragePath, partition_by: Sequence[str]) -> None:
        """Append the files to ``folder`` as text, partitioned by the given manifest columns.

        No shuffle is needed: each task writes its portion of a source file as one part file.
        """
        line = col(LINE)
        # Readers strip a byte order mark at the start of a file; prepend a blank line to keep it.
        bom_safe_line = when(
            line.startswith(BYTE_ORDER_MARK), concat(lit(LINE_BREAK), line)
        )
        write_text_folders(
            self.lines().withColumn(LINE, bom_safe_line.otherwise(line)),
            folder,
            partition_by,
        )

    def stored_in(self, folder: StoragePath) -> Delivery:
        """Write the files as text to an empty folder and return a delivery backed by them."""
        self.lay_out(folder, [FILE_ID])
        return replace(self, all_lines=read_text_folders(folder, f"{FILE_ID} bigint"))

    @contextmanager
    def as_text_files(self) -> Iterator[Delivery]:
        """Yield this delivery backed by text files in a temporary folder, deleted on exit."""
        with temporary_folder(self.all_lines.sparkSession, "landing") as folder:
            yield self.stored_in(folder)
