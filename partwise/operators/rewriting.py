"""In-place table rewrites: upsert and delete by key, and move rows between partitions.

Each operator first identifies the affected partitions, reading as few columns as possible, and
then replaces only those with ``Table.overwrite``. A failure before the new rows are fully written
preserves all existing rows; a change interrupted after that is completed by the next write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
)

from partwise.catalog import Partition, Table
from partwise.runtime.frames import null_safe_join_condition
from partwise.runtime.scratch import materialize, temporary_folder

# Broadcast keys up to this total size to avoid shuffling the stored rows.
MAX_BROADCAST_KEY_BYTES = 32 * 2**20


class _AffectedPartitions(NamedTuple):
    rewritten: list[Partition]
    emptied: list[Partition]


class _KeyJoin(NamedTuple):
    """Null-safe join of stored rows to keys. ``in_place`` broadcasts keys to avoid a shuffle."""

    keys: DataFrame
    in_place: bool

    def __call__(self, stored: DataFrame, how: str) -> DataFrame:
        keys = broadcast(self.keys) if self.in_place else self.keys
        return stored.join(
            keys, null_safe_join_condition(stored, keys, keys.columns), how
        )


def latest_by_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the latest record per key, ordered by ``order_cols`` with nulls sorting lowest.

    The result contains the key, ``order_cols`` and ``agg_exprs``. Uses an aggregate rather than a
    window so that each task reduces a hot key to one row before the shuffle.
    """
    latest_df = rows.groupBy(*key).agg(
        F.max(struct(*order_cols)).alias("_latest"), *agg_exprs
    )
    return latest_df.select("*", "_latest.*").drop("_latest")


def upsert(table: Table, updates_df: DataFrame, key: Sequence[str]) -> list[Partition]:
    """Upsert by key, replacing all matching stored rows, and return the changed partitions.

    ``updates_df`` must have one row per key; key matching is null-safe. Each update is written to
    the partition given by its own values, so rows can change partition. If the key includes the
    partition columns, rows cannot move and no other partitions are read.
    """
    with temporary_folder(table.spark, "upsert") as temp_dir:
        return upsert_stored(table, materialize(updates_df, temp_dir), key)


def upsert_stored(
    table: Table,
    updates_df: DataFrame,
    key: Sequence[str],
    matched_partitions: Sequence[Partition] | None = None,
) -> list[Partition]:
    """Upsert updates that are already materialized, and therefore cheap and safe to re-read.

    If the partitions containing the keys are known, pass ``matched_partitions`` to skip the lookup.
    """
    table.finish_pending()
    updates_df = updates_df.select(*(field.name for field in table.definition.fields))
    target_partitions = table.partitions_of(updates_df)
    key_join = _build_key_join(updates_df, key)
    if set(table.definition.partition_names) <= set(key):
        matched_partitions = []
    elif matched_partitions is None:
        matched_partitions = table.partitions_of(key_join(table.scan(), "left_semi"))
    return _rewrite_without_keys(
        table, key_join, matched_partitions, target_partitions, updates_df
    )


def erase(table: Table, keys: DataFrame) -> list[Partition]:
    """Delete rows that match ``keys`` on all of its columns, using null-safe equality.

    Returns the affected partitions. Their old files are removed; all other files are untouched.
    """
    table.finish_pending()
    with temporary_folder(table.spark, "erasure") as temp_dir:
        key_join = _build_key_join(materialize(keys, temp_dir), keys.columns)
        return _rewrite_without_keys(
            table, key_join, table.partitions_of(key_join(table.scan(), "left_semi"))
        )


def refile(table: Table, partition_exprs: Mapping[str, Column]) -> list[Partition]:
    """Move rows to their correct partitions and return the changed partitions.

    ``partition_exprs`` maps partition columns to their correct values; a null keeps the row's
    current value. A partition that loses all its rows stays registered but empty.
    """
    table.finish_pending()
    partition_cols = table.definition.partition_names
    target_exprs = {
        name: coalesce(partition_exprs.get(name, lit(None)), name)
        for name in partition_cols
    }
    source = struct(*partition_cols)
    target = struct(*(expr.alias(name) for name, expr in target_exprs.items()))
    mapping_df = table.scan().select(source.alias("old"), target.alias("new"))
    is_moved = (col("old") != col("new")).alias("moved")
    changes = array(
        struct("old.*", is_moved, lit(False).alias("holds")),
        struct("new.*", is_moved, lit(True).alias("holds")),
    )
    affected = _collect_affected_partitions(
        table, mapping_df.distinct().select(inline(changes))
    )
    if affected.rewritten:
        # Most rows keep their partition and are already clustered, so shuffle only those that move.
        rows = table.scan_partitions(affected.rewritten)
        moved_df = (
            rows.where(source != target)
            .withColumns(target_exprs)
            .hint("rebalance", *partition_cols)
        )
        output_df = rows.where(source == target).union(moved_df)
        table.overwrite(output_df, emptied=affected.emptied, clustered=True)
    return affected.rewritten


def _build_key_join(rows: DataFrame, key: Sequence[str]) -> _KeyJoin:
    keys = rows.select(*key)
    size_bytes = keys.agg(F.sum(octet_length(to_json(struct(*key))))).first()[0] or 0
    return _KeyJoin(keys, size_bytes <= MAX_BROADCAST_KEY_BYTES)


def _rewrite_without_keys(
    table: Table,
    key_join: _KeyJoin,
    matched_partitions: Sequence[Partition],
    target_partitions: Sequence[Partition] = (),
    inserts_df: DataFrame | None = None,
) -> list[Partition]:
    """Delete rows matching the keys, add ``inserts_df``, and return the rewritten partitions."""

    def scan_unmatched_rows(partitions: Iterable[Partition]) -> DataFrame:
        return key_join(table.scan_partitions(partitions), "left_anti")

    changed = sorted({*matched_partitions, *target_partitions}, key=Partition.sort_key)
    if changed:
        delete_only = set(matched_partitions).difference(target_partitions)
        emptied = (
            delete_only.difference(
                table.partitions_of(scan_unmatched_rows(delete_only))
            )
            if delete_only
            else ()
        )
        output_df = scan_unmatched_rows(changed)
        if inserts_df is not None:
            rebalanced_df = inserts_df.hint(
                "rebalance", *table.definition.partition_names
            )
            output_df = output_df.unionByName(
                rebalanced_df if key_join.in_place else inserts_df
            )
        table.overwrite(output_df, emptied=emptied, clustered=key_join.in_place)
    return changed


def _collect_affected_partitions(
    table: Table, changes_df: DataFrame
) -> _AffectedPartitions:
    """Collect the partitions to rewrite and identify those that will be left empty.

    ``changes_df`` has the partition columns followed by two flags: whether the partition changes,
    and whether it contains a row afterwards.
    """
    partition_cols = table.definition.partition_names
    affected_df = (
        changes_df.toDF(*partition_cols, "_changes", "_holds")
        .groupBy(*partition_cols)
        .agg(bool_or("_changes").alias("_changes"), bool_or("_holds").alias("_holds"))
        .where("_changes")
    )
    rows = table.collect_by_partition(affected_df)
    rewritten = sorted({partition for partition, _ in rows}, key=Partition.sort_key)
    non_empty = {partition for partition, row in rows if row["_holds"]}
    return _AffectedPartitions(
        rewritten, [partition for partition in rewritten if partition not in non_empty]
    )
