"""Load local files that are accessible only from the client machine."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from partwise.catalog import Table
from partwise.operators.loading import load_by_period
from partwise.runtime.frames import collect_control, control_frame
from partwise.runtime.paths import StoragePath
from partwise.runtime.scratch import temporary_folder
from partwise.runtime.session import map_concurrently, run_concurrently
from partwise.sources.delivery import Delivery, SourceFile
from partwise.sources.files import FILE_ID, count_records, stage_file
from partwise.sources.layouts import RecordLayout, MalformedRecordPolicy
from partwise.sources.text_folders import read_text_folders

logger = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "file_id bigint, path string, feed string, partition_name string, "
    "staged_bytes bigint, rows_loaded bigint, rows_in_partition bigint"
)


def load_client_files(
    tables: Mapping[str, Table], local_paths: Mapping[SourceFile, str]
) -> DataFrame:
    """Stage each file on shared storage, append it to its feed's table, and remove the copies.

    ``local_paths`` maps each file to its path on the client, which executors never open. Records
    are parsed permissively and loaded into the partition for the file's period. Returns one
    ``REPORT_SCHEMA`` row per file. Files that are missing or can't be copied are skipped and
    reported with null metrics.
    """
    spark = next(iter(tables.values())).spark
    with temporary_folder(spark, "staging") as staging_dir:

        def stage(file: SourceFile) -> int | None:
            try:
                local_path = StoragePath.on_client(spark, local_paths[file])
                return stage_file(
                    local_path, staging_dir / f"{FILE_ID}={file.file_id}"
                ).size()
            except OSError as error:
                logger.warning("%s was not loaded: %s", file.path, error)
                return None

        sizes = dict(
            zip(local_paths, map_concurrently(spark, stage, local_paths), strict=True)
        )
        staged_files = tuple(file for file, size in sizes.items() if size is not None)
        staged = Delivery(
            staged_files, read_text_folders(staging_dir, f"{FILE_ID} bigint")
        )
        loads = (
            partial(_load, table, staged.of_feeds(feed))
            for feed, table in tables.items()
        )
        metrics = ChainMap(*run_concurrently(spark, *loads))

    def build_report_row(file: SourceFile) -> Sequence:
        partition = file.partition(tables[file.feed].definition)
        return *file[:3], partition.name, sizes[file], *metrics.get(file, (None, None))

    return control_frame(spark, map(build_report_row, local_paths), REPORT_SCHEMA)


def _load(table: Table, staged: Delivery) -> dict[SourceFile, tuple[int, int]]:
    """Load one table and return each file's record count and post-load partition row count."""
    load_by_period(table, staged, MalformedRecordPolicy.KEEP_WITH_NULLS)
    counts_df = count_records(
        staged.read(staged.file_ids), RecordLayout.of(table.definition)
    )
    records_by_file = dict(
        collect_control(counts_df.select(FILE_ID, "records"), "source files")
    )
    rows_by_partition = table.row_counts(
        file.partition(table.definition) for file in staged.files
    )
    return {
        file: (
            records_by_file.get(file.file_id, 0),
            rows_by_partition[file.partition(table.definition)],
        )
        for file in staged.files
    }
