"""Jobs that audit and maintain populated tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, length, lit, pmod

from partwise import shop
from partwise.catalog import Warehouse
from partwise.functions.hashing import row_hash
from partwise.functions.times import calendar_date, parse_iso_date, utc_date
from partwise.jobs.inputs import create_dataset_table
from partwise.operators.backup import BackupSet
from partwise.operators.compaction import compact
from partwise.operators.deduplication import remove_repeats
from partwise.operators.loading import load_routed
from partwise.operators.migration import convert_format
from partwise.operators.retention import archive_definition, archive_expired
from partwise.operators.rewriting import erase, refile
from partwise.operators.statistics import analyze, column_statistics, partition_sizes
from partwise.plans.writes import clustered_by, clustering_for
from partwise.reports import audits
from partwise.runtime.frames import null_safe_join_condition, union_by_name
from partwise.runtime.session import map_concurrently
from partwise.sources.datasets import read_dataset

COMPACTED_DATES = ("2024-01-01", "2024-01-31")
KEEP_LOGS_FROM = {"year": 2024, "month": 2, "day": 15}
AUDITED_DAYS = (datetime.date(2024, 1, 1), datetime.date(2024, 3, 31))

# Users with no events in this partition or a later one are considered inactive.
ACTIVE_FROM = "2024-03-01"

EVENT_BATCHES = 4


def partition_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all events in several batches, compact January, and return per-partition metrics."""
    table = Warehouse.scratch(spark).create_table("user_events", shop.EVENTS)
    events = read_dataset(spark, data_dir, "user_events")
    cluster = clustering_for(events, ["date"])
    batch_col = pmod(row_hash(shop.EVENTS.column_names), EVENT_BATCHES)
    for batch_id in range(EVENT_BATCHES):
        table.append(cluster(events.where(batch_col == batch_id)), clustered=True)

    (start, end), sizes = COMPACTED_DATES, table.collect_by_partition(
        partition_sizes(table)
    )
    in_date_range = col("date").between(start, end)
    compact(
        table,
        sizes=[(day, size) for day, size in sizes if start <= (size.date or "") <= end],
    )

    before = table.partition_frame(
        ((partition, size.file_count) for partition, size in sizes),
        "files_before bigint",
    )
    after = (
        table.scan()
        .groupBy("date", "user_id", col("_metadata.file_name").alias("file"))
        .agg(F.count("*").alias("rows"), F.sum(length("event_data")).alias("chars"))
        .groupBy("date")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            coalesce(F.sum("chars"), lit(0)).alias("payload_chars"),
            count_distinct("file").alias("files_after"),
        )
        .withColumn("compacted", coalesce(in_date_range, lit(False)))
    )
    metrics = (
        "compacted",
        "row_count",
        "user_count",
        "payload_chars",
        "files_before",
        "files_after",
    )
    return after.join(before, null_safe_join_condition(after, before, ["date"])).select(
        after["date"], *metrics
    )


def partition_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events loaded more than once, rewriting only the affected partitions."""
    table = create_dataset_table(spark, data_dir, "user_events")
    before = table.row_counts(table.partitions())
    remove_repeats(table)
    after = table.row_counts(before)
    return table.partition_frame(
        ((day, count, after[day], after[day] < count) for day, count in before.items()),
        "rows_before bigint, rows_after bigint, rewritten boolean",
    )


def late_events_refile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move events loaded into the wrong partition to the one for their UTC event date."""
    table = create_dataset_table(spark, data_dir, "user_events")
    refile(table, {"date": utc_date(col("timestamp")).cast("string")})
    return table.scan()


def dormant_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive users' events from every daily partition."""
    table = create_dataset_table(spark, data_dir, "user_events")
    events = table.scan().dropna(subset="user_id")
    users = events.groupBy("user_id").agg(F.max("date").alias("last"))
    erase(table, users.where(coalesce("last", lit("")) < ACTIVE_FROM).select("user_id"))
    return table.scan()


def table_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the sales table before and after a backfill, drop it, and restore both backups."""
    warehouse = Warehouse.scratch(spark)
    backups = BackupSet(spark, (warehouse.root / "backups").uri)
    table = create_dataset_table(spark, data_dir, "sales_data", warehouse)
    before = backups.take(table)
    load_routed(table, read_dataset(spark, data_dir, "sales_revisions"), overwrite=True)
    after = backups.take(table)
    warehouse.drop_table(table.name)

    def restore_backup(backup_no: int) -> DataFrame:
        df = backups.restore(
            warehouse, f"sales_at_backup_{backup_no}", backup_no
        ).scan()
        return df.select(lit(backup_no).alias("backup_no"), "*")

    return union_by_name(
        map_concurrently(spark, restore_backup, [before.number, after.number])
    )


def partition_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register existing log directories as partitions of a new table without rewriting files."""
    warehouse = Warehouse.scratch(spark)
    definition = shop.LOGS.stored_as("parquet")
    partition_cols = definition.partition_names
    location = (warehouse.root / "app_logs").uri
    logs = read_dataset(spark, data_dir, "app_logs")
    clustered_by(logs, partition_cols).write.partitionBy(*partition_cols).parquet(
        location
    )

    table = warehouse.create_table(
        "app_logs", definition, location=location, adopt=True
    )
    return (
        table.scan()
        .groupBy(partition_cols)
        .agg(
            F.count("*").alias("row_count"),
            coalesce(F.sum(length("message")), lit(0)).alias("message_chars"),
        )
    )


def log_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move expired daily log partitions to a monthly archive and return both tiers."""
    warehouse = Warehouse.scratch(spark)
    live = create_dataset_table(spark, data_dir, "app_logs", warehouse)
    archive = warehouse.create_table(
        "app_logs_archive", archive_definition(live.definition, 2)
    )
    archive_expired(live, archive, KEEP_LOGS_FROM)
    columns = [field.name for field in live.definition.fields]
    tiers = {"live": live, "archive": archive}
    return union_by_name(
        table.scan().select(lit(tier).alias("tier"), *columns)
        for tier, table in tiers.items()
    )


def table_format_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the populated event table from ORC to Parquet, keeping its name."""
    warehouse = Warehouse.scratch(spark)
    table = create_dataset_table(spark, data_dir, "user_events", warehouse)
    return convert_format(warehouse, table.name, "parquet").scan()


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales table's statistics and return exact column statistics per partition."""
    table = create_dataset_table(spark, data_dir, "sales_data")
    analyze(table)
    return column_statistics(
        table.scan(), shop.SALES.partition_names, shop.SALES.column_names
    )


def partition_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the quarter's daily event and log partitions that are missing or have low row counts."""
    events = read_dataset(spark, data_dir, "user_events").groupBy("date").count()
    logs = (
        read_dataset(spark, data_dir, "app_logs")
        .groupBy("year", "month", "day")
        .count()
    )
    daily_counts = {
        "user_events": events.withColumn("day", parse_iso_date(events["date"])),
        "app_logs": logs.withColumn(
            "day", calendar_date(logs["year"], logs["month"], logs["day"])
        ),
    }
    return audits.partition_gaps(daily_counts, *AUDITED_DAYS)


def misfiled_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for sales that belong to another month or have no parseable date."""
    return audits.misfiled_sales(read_dataset(spark, data_dir, "sales_data"))


def sales_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale ids, distinguishing exact duplicates from conflicting records."""
    return audits.key_conflicts(
        read_dataset(spark, data_dir, "sales_data"), shop.SALES, "id"
    )
