"""Reports on delivered files: validation, duplicate detection and load reconciliation."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
)

from partwise.catalog import TableDefinition, TableName
from partwise.functions.hashing import multiset_checksum
from partwise.functions.text import is_blank
from partwise.plans.loads import Load, LoadRequest, check_request, record_counts
from partwise.runtime.frames import collect_control, control_frame
from partwise.runtime.scratch import materialize
from partwise.sources.delivery import Delivery
from partwise.sources.files import FILE_ID
from partwise.sources.layouts import (
    BAD_NUMBER,
    LINE,
    TOO_FEW_FIELDS,
    TOO_MANY_FIELDS,
    RecordLayout,
    parse_error_by_feed,
)

_FAULT_COUNTS = {
    TOO_FEW_FIELDS: "short_records",
    TOO_MANY_FIELDS: "long_records",
    BAD_NUMBER: "bad_number_records",
}


def validate_files(
    delivery: Delivery, feeds: Mapping[str, TableDefinition]
) -> DataFrame:
    """Count lines by category for each file in the feeds, and flag files a strict load accepts."""
    delivery = delivery.of_feeds(*feeds)
    parse_error = parse_error_by_feed(
        {feed: RecordLayout.of(definition) for feed, definition in feeds.items()}
    )
    line_kind = when(is_blank(col(LINE)), "blank").otherwise(
        coalesce(parse_error, lit("good"))
    )
    counts_by_kind = delivery.lines().groupBy(FILE_ID, line_kind.alias("kind")).count()

    def count_lines(*kinds: str):
        return F.sum(when(col("kind").isin(*kinds), col("count")).otherwise(0))

    count_columns = {"blank": "blank_lines", **_FAULT_COUNTS, "good": "good_records"}
    return (
        delivery.manifest()
        .join(counts_by_kind, FILE_ID, "left")
        .groupBy(FILE_ID, "path", "feed")
        .agg(
            count_lines(*count_columns).alias("line_count"),
            *(count_lines(kind).alias(name) for kind, name in count_columns.items()),
            (count_lines(*_FAULT_COUNTS) == 0).alias("loadable"),
        )
    )


def duplicate_files(delivery: Delivery) -> DataFrame:
    """Flag duplicate files, ignoring name and record order. The first to arrive is the original.

    A checksum finds candidate duplicates without shuffling any lines. Only the candidates are
    then compared line by line. On a checksum collision, detection is retried with another seed,
    so the result is exact.
    """
    for seed in itertools.count():
        files = materialize(_find_duplicate_candidates(delivery, seed))
        if _copies_match(delivery, files.where(col("copy_count") > 1)):
            return files.withColumn(
                "is_duplicate", col(FILE_ID) != col("original_file_id")
            )


def reconcile_loads(
    delivery: Delivery,
    requests: Sequence[LoadRequest],
    tables: Mapping[TableName, TableDefinition],
) -> DataFrame:
    """Count each file's load requests, successful loads and copies remaining after overwrites.

    Requests go through the loader's own validation, and nothing is written.
    """
    spark = delivery.all_lines.sparkSession
    check_results = [
        check_request(request, tables.get, delivery) for request in requests
    ]
    loads = {
        result.request.request_id: result
        for result in check_results
        if isinstance(result, Load)
    }

    def get_target(request: LoadRequest) -> tuple[str | None, str | None]:
        load = loads.get(request.request_id)
        return (str(load.table), load.partition.clause) if load else (None, None)

    requested_files = control_frame(
        spark,
        [
            (request.request_id, file_id, request.overwrite_flag, *get_target(request))
            for request in requests
            for file_id in request.match(delivery)
        ],
        "request_id long, file_id long, overwrites boolean, table_name string, partition string",
    )
    if loads:
        counts = record_counts(list(loads.values()), delivery)
        requested_files = requested_files.join(counts, ["table_name", FILE_ID], "left")
    else:
        requested_files = requested_files.withColumn("faults", lit(0))

    error_count = F.sum(coalesce("faults", lit(0))).over(
        Window.partitionBy("request_id")
    )
    is_loaded = col("loaded")
    request_id = col("request_id")
    last_overwrite_id = F.max(when(is_loaded & col("overwrites"), request_id)).over(
        Window.partitionBy("table_name", "partition")
    )
    load_status = requested_files.withColumn(
        "loaded", col("partition").isNotNull() & (error_count == 0)
    )
    not_overwritten = request_id >= coalesce(last_overwrite_id, request_id)
    load_status = load_status.withColumn("present", is_loaded & not_overwritten)
    state = (
        when(col("times_requested") == 0, "unrequested")
        .when(col("times_loaded") == 0, "failed")
        .when(col("copies_present") == 0, "overwritten")
        .when(col("copies_present") == 1, "present")
        .otherwise("doubled")
    )
    return (
        delivery.manifest()
        .join(load_status, FILE_ID, "left")
        .groupBy(FILE_ID, "path")
        .agg(
            count("request_id").alias("times_requested"),
            count_if(is_loaded).alias("times_loaded"),
            count_if("present").alias("copies_present"),
        )
        .withColumn("state", state)
    )


def _read_records(delivery: Delivery, file_ids: Sequence[int]) -> DataFrame:
    return delivery.read(file_ids).where(~is_blank(col(LINE)))


def _find_duplicate_candidates(delivery: Delivery, seed: int) -> DataFrame:
    checksums = (
        _read_records(delivery, delivery.file_ids)
        .groupBy(FILE_ID)
        .agg(
            count("*").alias("record_count"),
            multiset_checksum([LINE], seed).alias("checksum"),
        )
    )
    checksum_window = Window.partitionBy("record_count", "checksum")
    return checksums.join(delivery.manifest(), FILE_ID).select(
        FILE_ID,
        "path",
        "record_count",
        count("*").over(checksum_window).alias("copy_count"),
        min_by(FILE_ID, "arrival_no").over(checksum_window).alias("original_file_id"),
    )


def _copies_match(delivery: Delivery, candidates: DataFrame) -> bool:
    """Return whether each line occurs equally often in every file of its candidate group."""
    file_ids = [
        row.file_id
        for row in collect_control(candidates.select(FILE_ID), "source files")
    ]
    line_stats = (
        _read_records(delivery, file_ids)
        .groupBy(FILE_ID, LINE)
        .count()
        .join(broadcast(candidates), FILE_ID)
        .groupBy("original_file_id", "copy_count", LINE)
        .agg(
            count("*").alias("files"), (F.min("count") == F.max("count")).alias("even")
        )
    )
    return line_stats.where(
        (col("files") != col("copy_count")) | ~col("even")
    ).isEmpty()
