"""Deduplicate rows in an existing table or on append.

64-bit hashes are only used to find candidate duplicates. Candidates are compared by value or by
SHA-256 digest, so a 64-bit hash collision can cause extra work but never data loss.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Set

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, broadcast, col, count, lit, when

from partwise.catalog import Partition, Table
from partwise.catalog.partitions import in_partitions
from partwise.functions.hashing import row_digest, row_hash
from partwise.plans.writes import clustering_for
from partwise.runtime.frames import union_by_name
from partwise.runtime.paths import StoragePath
from partwise.runtime.scratch import materialize, temporary_folder
from partwise.runtime.session import session_settings

# 16 MB of 64-bit hashes. Above this limit, rows are not prefiltered before the shuffle.
MAX_BROADCAST_HASHES = 2_000_000


def remove_repeats(
    table: Table, where: Column | None = None, max_broadcast: int = MAX_BROADCAST_HASHES
) -> list[Partition]:
    """Remove duplicate rows and return the partitions that were rewritten.

    Detection shuffles 64-bit hashes instead of rows. If the duplicate hashes are few enough to
    broadcast, all other rows are rewritten without a shuffle. Only partitions with confirmed
    duplicates are rewritten.
    """
    table.finish_pending()
    partition_cols = table.definition.partition_names
    rows = table.scan() if where is None else table.scan().where(where)

    with temporary_folder(table.spark, "repeats") as folder:
        # AQE coalesces partitions by shuffle size, which greatly understates the hashes' memory use.
        no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        with session_settings(table.spark, no_coalesce_conf):
            duplicate_hashes = materialize(_find_duplicate_hashes(table, rows), folder)
        counts = table.count_by_partition(duplicate_hashes)
        if not counts:
            return []
        if counts.total() > max_broadcast:
            changed = _confirm_duplicate_partitions(
                table, counts.keys(), duplicate_hashes
            )
            if changed:
                table.overwrite(table.scan_partitions(changed).distinct())
            return changed
        candidates = _filter_by_hash(
            table, table.scan_partitions(counts), duplicate_hashes, "left_semi"
        )
        candidate_counts = materialize(_count_copies(candidates), folder)
        changed = table.partitions_of(candidate_counts.where(col("its copies") > 1))
        if changed:
            unique_rows = _filter_by_hash(
                table, table.scan_partitions(changed), duplicate_hashes, "left_anti"
            )
            deduplicated = candidate_counts.where(in_partitions(changed)).drop(
                "its copies"
            )
            table.overwrite(
                unique_rows.union(deduplicated.hint("rebalance", *partition_cols)),
                clustered=True,
            )
        return changed


def append_new_rows(
    table: Table, rows: DataFrame, max_broadcast: int = MAX_BROADCAST_HASHES
) -> None:
    """Idempotently append the distinct rows that are not already in the table.

    Only the target partitions are read, regardless of table size. A row with a unique hash is
    guaranteed to be new, and is shuffled only if the write requires it.
    ``rows`` is evaluated several times, so it should be read directly from files.
    """
    table.finish_pending()
    rows = _normalize_to_table(table, rows)
    partition_cols = table.definition.partition_names
    with temporary_folder(table.spark, "unseen") as folder:
        stored = _find_candidate_matches(table, rows, max_broadcast, folder)
        duplicate_hashes = materialize(
            _find_duplicate_hashes(table, union_by_name([rows, stored])), folder
        )
        counts = table.count_by_partition(duplicate_hashes)
        if counts.total() > max_broadcast:
            table.append(find_new_rows(table, rows, stored=stored))
            return
        unique_rows = _filter_by_hash(table, rows, duplicate_hashes, "left_anti")
        candidates = _filter_by_hash(table, rows, duplicate_hashes, "left_semi")
        stored = _filter_by_hash(
            table, stored.where(in_partitions(counts)), duplicate_hashes, "left_semi"
        )
        deduplicated = find_new_rows(table, candidates, stored=stored).hint(
            "rebalance", *partition_cols
        )
        new_rows = unique_rows.union(deduplicated)
        if not table.definition.bucketing:
            new_rows = clustering_for(rows, partition_cols)(new_rows)
        table.append(new_rows, clustered=True)


def find_new_rows(
    table: Table,
    rows: DataFrame,
    max_broadcast: int = MAX_BROADCAST_HASHES,
    *,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct rows that are not already in the table.

    For existing rows, only digests are shuffled. If the existing rows that could match ``rows``
    are already known, pass them as ``stored``.
    """
    rows = _normalize_to_table(table, rows)
    if stored is None:
        stored = _find_candidate_matches(table, rows, max_broadcast)

    # Each task deduplicates locally first. Stored digests sort ahead of matching incoming rows.
    digest = row_digest(rows.columns).alias("row digest")
    combined = union_by_name(
        [rows.select("*", digest, lit(True).alias("is new")), stored.select(digest)]
    )
    row_number = F.row_number().over(
        Window.partitionBy("row digest").orderBy(asc_nulls_first("is new"))
    )
    deduplicated = combined.withColumn("its turn", row_number).where(
        col("its turn") == 1
    )
    return deduplicated.where(col("is new")).select(rows.columns)


def _normalize_to_table(table: Table, rows: DataFrame) -> DataFrame:
    """Cast data columns and null out empty partition values, as a write and read would."""
    definition = table.definition
    data_cols = (col(field.name).cast(field.value_type) for field in definition.columns)
    partition_cols = (
        when(col(name).cast("string") != "", col(name)).alias(name)
        for name in definition.partition_names
    )
    return rows.select(*data_cols, *partition_cols)


def _find_candidate_matches(
    table: Table, rows: DataFrame, max_broadcast: int, folder: StoragePath | None = None
) -> DataFrame:
    """Return the stored rows that could match any of ``rows``.

    For a small batch, a broadcast join on row hashes filters out most stored rows. The result is
    materialized in ``folder``, if given, so that reusing it doesn't rescan the table.
    """
    existing_partitions = set(table.partitions())
    counts = table.count_by_partition(rows) if existing_partitions else Counter()
    stored = table.scan_partitions(existing_partitions.intersection(counts))
    if not 0 < counts.total() <= max_broadcast:
        return stored
    hashes = rows.select(row_hash(table.definition.column_names).alias("_hash"))
    matches = _filter_by_hash(table, stored, hashes, "left_semi")
    return materialize(matches, folder) if folder else matches


def _find_duplicate_hashes(table: Table, rows: DataFrame) -> DataFrame:
    """Return the partition columns and each ``_hash`` that is duplicated within a partition."""
    columns = table.definition.column_names
    partition_cols = table.definition.partition_names
    return _find_duplicate_rows(
        rows.select(*partition_cols, row_hash(columns).alias("_hash"))
    )


def _confirm_duplicate_partitions(
    table: Table, candidates: Set[Partition], duplicate_hashes: DataFrame
) -> list[Partition]:
    """Return the candidate partitions that actually contain duplicate rows.

    Checking one hash per partition is enough, however many are duplicated. If that hash turns out
    to be a collision, fall back to comparing all of the partition's rows.
    """
    sample_hashes = duplicate_hashes.groupBy(table.definition.partition_names).agg(
        F.min("_hash").alias("_hash")
    )
    sample_rows = _filter_by_hash(
        table, table.scan_partitions(candidates), sample_hashes, "left_semi"
    )
    confirmed = table.partitions_of(_find_duplicate_rows(sample_rows))
    if unconfirmed := candidates - set(confirmed):
        confirmed += table.partitions_of(
            _find_duplicate_rows(table.scan_partitions(unconfirmed))
        )
    return sorted(confirmed, key=Partition.sort_key)


def _count_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(rows.columns).agg(count("*").alias("its copies"))


def _find_duplicate_rows(rows: DataFrame) -> DataFrame:
    return _count_copies(rows).where(col("its copies") > 1).drop("its copies")


def _filter_by_hash(
    table: Table, rows: DataFrame, broadcast_hashes: DataFrame, how: str
) -> DataFrame:
    join_condition = row_hash(table.definition.column_names) == col("_hash")
    return rows.join(broadcast(broadcast_hashes.select("_hash")), join_condition, how)
