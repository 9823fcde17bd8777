"""Load bucketed tables and aggregate them by bucket key without a full shuffle."""

from __future__ import annotations

import json
import math
import statistics
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, regexp_extract, struct

from partwise.catalog import Table
from partwise.operators.statistics import file_inventory

FILE_BYTES = 64 * 2**20
MIN_BUCKETS = 4

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# A bucket is hot if its row count exceeds this multiple of the median. Skew is measured in rows
# rather than bytes because a hot key's rows tend to compress very well.
HOT_BUCKET_FACTOR = 2


def bucket_count(table_bytes: int, partitions: int) -> int:
    """Choose a bucket count targeting ``FILE_BYTES`` per file (one per partition and bucket)."""
    files_per_partition = math.ceil(table_bytes / max(partitions, 1) / FILE_BYTES)
    return min(max(files_per_partition, MIN_BUCKETS), MAX_BUCKETS)


def append_bucketed(table: Table, df: DataFrame) -> list[int]:
    """Append ``df`` and return its hot buckets, based on row counts observed during the write."""
    if df.isEmpty():
        return []
    bucketing = table.definition.bucketing
    observation = Observation()
    cast_columns = {
        field.name: col(field.name).cast(field.value_type)
        for field in table.definition.columns
    }
    # The sketch has capacity for every bucket, so its counts are exact.
    sizes_sql = f"approx_top_k({bucketing.number_sql}, {bucketing.buckets}, {2 * bucketing.buckets})"
    table.append(
        df.withColumns(cast_columns).observe(
            observation, expr(f"to_json({sizes_sql})").alias("sizes")
        )
    )
    entries = json.loads(observation.get["sizes"])
    return _select_hot_buckets(
        table, {entry["item"]: entry["count"] for entry in entries}
    )


def aggregate_by_bucket_key(
    table: Table, *aggregates: Column, hot: Collection[int] | None = None
) -> DataFrame:
    """Aggregate a table by its bucket columns without shuffling its rows.

    Each bucket is aggregated by one task, with no exchange. A hot key would make that task a
    straggler, so ``hot`` buckets are aggregated per file split instead, and only their partial
    aggregates are shuffled. If ``hot`` is None, hot buckets are detected from the table's files.
    """
    keys = table.definition.bucketing.columns
    df = table.scan()
    hot = hot_buckets(table) if hot is None else hot
    if not hot:
        return df.groupBy(*keys).agg(*aggregates)
    is_hot = _parse_bucket_id(col("_metadata.file_name")).isin(*hot)
    regular_agg_df = df.where(~is_hot).groupBy(*keys).agg(*aggregates)
    # A struct of the keys doesn't match the bucket spec, so Spark plans a non-bucketed scan.
    hot_agg_df = df.where(is_hot).groupBy(struct(*keys).alias("_key")).agg(*aggregates)
    return regular_agg_df.unionByName(hot_agg_df.select("*", "_key.*").drop("_key"))


def hot_buckets(table: Table) -> list[int]:
    """Return the ids of buckets with skewed row counts. Opens every file in the table."""
    bucket_sizes_df = (
        file_inventory(table)
        .groupBy(_parse_bucket_id(col("file_name")))
        .sum("row_count")
    )
    return _select_hot_buckets(table, dict(bucket_sizes_df.collect()))


def _select_hot_buckets(table: Table, rows_by_bucket: Mapping[int, int]) -> list[int]:
    sizes = [
        rows_by_bucket.get(bucket, 0)
        for bucket in range(table.definition.bucketing.buckets)
    ]
    threshold = HOT_BUCKET_FACTOR * statistics.median_low(sizes)
    return [bucket for bucket, size in enumerate(sizes) if size > threshold]


def _parse_bucket_id(file_name: Column) -> Column:
    """Extract the bucket id that Spark appends to a file name, before the extensions."""
    return regexp_extract(file_name, r"_(\d+)(?:\..*)?$", 1).try_cast("int")
