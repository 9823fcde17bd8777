"""Tests for query plans, shuffle volume and task sizes on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, rand, spark_partition_id, when

from partwise import define_table, load_partition
from partwise.jobs import all_jobs, maintenance
from partwise.operators import pagerank
from partwise.operators.bucketing import (
    aggregate_by_bucket_key,
    append_bucketed,
    bucket_count,
    hot_buckets,
)
from partwise.operators.deduplication import (
    append_new_rows,
    remove_repeats,
    find_new_rows,
)
from partwise.operators.sessions import Sessionizer
from partwise.operators.totals import with_group_totals
from partwise.plans.explain import plan_text
from partwise.plans.writes import clustered_by
from partwise.reports.events import event_timeline, user_aggregates, user_sessions
from partwise.runtime.scratch import materialize
from partwise.runtime.session import session_settings
from partwise.shop import EVENTS
from tests.helpers import to_multiset, get_data_file_mtimes, measure_shuffle_writes

ROWS = 90_000


@pytest.fixture
def skewed_events(spark):
    """Yield events where a third of the rows are identical, with AQE thresholds scaled down."""
    is_hot = col("id") % 3 == 0
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with session_settings(spark, settings):
        yield spark.range(ROWS, numPartitions=12).select(
            when(is_hot, -1).otherwise(col("id")).alias("user_id"),
            lit("view").alias("event_type"),
            lit("{}").alias("event_data"),
            when(is_hot, 5).otherwise(col("id")).alias("timestamp"),
            when(is_hot, "hot").otherwise((col("id") % 2).cast("string")).alias("date"),
        )


def generate_distinct_events(spark, day=f"id * 9 div {ROWS}"):
    """Generate distinct events over nine days, in date order unless ``day`` is overridden."""
    return spark.range(ROWS, numPartitions=12).selectExpr(
        "id % 100 AS user_id",
        "'view' AS event_type",
        "md5(string(id)) AS event_data",
        "id + 1 AS timestamp",
        f"string({day}) AS date",
    )


def test_skewed_partition_is_written_by_multiple_tasks(warehouse, skewed_events):
    table = warehouse.create_table("t", EVENTS)
    table.append(skewed_events)
    assert len(get_data_file_mtimes(table, "date=hot")) > 2


def test_input_is_shuffled_only_if_not_clustered_by_partition(spark):
    df = spark.range(10_000, numPartitions=10)
    for day_expr, expect_shuffle in [("id div 500", False), ("id % 20", True)]:
        plan = plan_text(clustered_by(df.withColumn("day", expr(day_expr)), ["day"]))
        assert ("REBALANCE" in plan, "Exchange" in plan) == (
            expect_shuffle,
            expect_shuffle,
        )


def test_bucketed_load_writes_one_file_per_bucket(spark, warehouse):
    table = warehouse.create_table(
        "t", define_table("id bigint", "p int").bucketed(4, "id")
    )
    load_partition(table, spark.range(1000, numPartitions=10), "p=1")
    assert len(get_data_file_mtimes(table)) == 4


def test_duplicate_sort_keys_are_spread_across_tasks(skewed_events):
    partition_ids_df = event_timeline(skewed_events).select(spark_partition_id())
    assert max(to_multiset(partition_ids_df).values()) < ROWS / 4


def test_group_totals_use_skew_join_for_hot_key(skewed_events):
    df = materialize(skewed_events.select("user_id", rand(1).alias("noise")))
    joined_df = with_group_totals(df, ["user_id"], count("*").alias("size"))
    assert sum(row.size == ROWS // 3 for row in joined_df.collect()) == ROWS // 3
    assert "skew=true" in plan_text(joined_df, "simple")


def test_bucketed_aggregation_splits_only_hot_buckets(warehouse, skewed_events):
    table = warehouse.create_table("t", EVENTS.bucketed(8, "user_id"))
    hot_bucket_ids = append_bucketed(table, skewed_events)
    assert len(hot_bucket_ids) == 1 and hot_bucket_ids == hot_buckets(table)

    unsplit_df = aggregate_by_bucket_key(table, *user_aggregates(), hot=[])
    split_df = aggregate_by_bucket_key(table, *user_aggregates())
    assert "Exchange" not in plan_text(unsplit_df)
    assert re.findall(r"Bucketed: (\w+)", plan_text(split_df)) == ["true", "false"]
    expected_df = skewed_events.groupBy("user_id").agg(*user_aggregates())
    assert to_multiset(split_df) == to_multiset(unsplit_df) == to_multiset(expected_df)


@pytest.mark.parametrize(
    "name, columns, pushed",
    [
        ("monthly_sales", "amount year month", ""),
        ("product_sales_in_month", "product amount year month", "EqualTo(month,1)"),
        ("weekly_retention", "user_id timestamp", "GreaterThanOrEqual(timestamp,1)"),
        ("partition_count", "", ""),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, data_root, name, columns, pushed
):
    plan = plan_text(all_jobs()[name](spark, data_root / "sf0.001"))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split() and pushed in plan


def test_top_products_scans_once_and_limits_before_shuffle(spark, data_root):
    top_products_df = all_jobs()["top_products_per_month"](spark, data_root / "sf0.001")
    top_products_df.collect()
    final_plan = plan_text(top_products_df, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and re.search(
        "WindowGroupLimit.*Partial", final_plan
    )


@pytest.mark.parametrize("terabytes", [1, 100])
def test_bucket_count_keeps_files_near_target_size(terabytes):
    file_count = 91 * bucket_count(terabytes * 10**12, partitions=91)
    assert 60e6 < terabytes * 10**12 / file_count < 70e6


def test_large_batch_shuffles_only_hashes_of_existing_rows(warehouse, skewed_events):
    table = warehouse.create_table("t", EVENTS)
    table.append(skewed_events)
    plan = plan_text(find_new_rows(table, skewed_events, max_broadcast=0), "simple")
    scan_parent_node = plan.partition("FileScan orc")[0].splitlines()[-2]
    assert re.search(
        r"Project \[null AS user_id.*null AS event_data.*sha2", scan_parent_node
    )
    assert plan.count("Exchange") == 1 and re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("max_broadcast", [ROWS // 10, ROWS])
def test_appending_clustered_new_rows_shuffles_only_hashes(
    spark, warehouse, max_broadcast
):
    table = warehouse.create_table("t", EVENTS)
    events_df = generate_distinct_events(spark)
    table.append(events_df.where("user_id < 50"))
    batch_df = events_df.where("user_id >= 49")
    shuffle_writes = measure_shuffle_writes(
        spark, lambda: append_new_rows(table, batch_df, max_broadcast)
    )
    assert 0 < shuffle_writes.bytes < 20 * ROWS
    assert to_multiset(table.scan()) == to_multiset(events_df)


def test_appending_unclustered_new_rows_writes_one_file_per_partition(spark, warehouse):
    table = warehouse.create_table("t", EVENTS)
    append_new_rows(table, generate_distinct_events(spark, day="id % 9"))
    assert len(get_data_file_mtimes(table)) == 9


def test_hot_row_is_deduplicated_before_shuffle(spark, warehouse, skewed_events):
    table = warehouse.create_table("t", EVENTS)
    duplicates_df = skewed_events.where("date = 'hot'")
    assert (
        0
        < measure_shuffle_writes(
            spark, lambda: append_new_rows(table, duplicates_df)
        ).rows
        < 100
    )
    assert table.scan().count() == 1


def test_duplicate_detection_shuffles_one_short_hash_per_row(spark, warehouse):
    table = warehouse.create_table("t", EVENTS)
    events_df = generate_distinct_events(spark)
    table.append(events_df.union(events_df.where("timestamp % 1000 = 0")))
    assert (
        0
        < measure_shuffle_writes(spark, lambda: remove_repeats(table)).bytes
        < 16 * ROWS
    )
    assert to_multiset(table.scan()) == to_multiset(events_df)


def test_sessionization_shuffles_each_event_once(spark):
    shuffle_writes = measure_shuffle_writes(
        spark, lambda: user_sessions(generate_distinct_events(spark)).collect()
    )
    assert ROWS <= shuffle_writes.rows < 1.1 * ROWS


def test_skewed_time_slice_is_preaggregated_by_second_before_shuffle(spark):
    events_df = spark.range(ROWS, numPartitions=12).selectExpr(
        "if(id < 100, id, -1) AS user",
        "id % 10 AS start_timestamp",
        "false AS opens",
        "false AS closes",
        "1 AS n",
    )
    sessionizer = Sessionizer("user", 5, ["n"])
    partial_sessions_df = sessionizer.pieces(sessionizer.spans(events_df))
    assert 0 < measure_shuffle_writes(spark, partial_sessions_df.collect).rows < 1000
    assert sorted(row.n for row in partial_sessions_df.collect()) == [1] * 100 + [
        ROWS - 100
    ]


def test_page_rank_avoids_skewed_join_key(spark, monkeypatch):
    original_step = pagerank._step
    max_rows_per_key = []

    def spy_step(walk, flows):
        max_rows_per_key.append(max(to_multiset(flows.select("node")).values()))
        return original_step(walk, flows)

    monkeypatch.setattr(pagerank, "_step", spy_step)
    links_df = spark.range(500).selectExpr(
        "id AS source", "id + 500 AS target", "1 AS weight"
    )
    assert pagerank.page_rank(links_df, 1).agg(F.sum("score")).first()[
        0
    ] == pytest.approx(1)
    assert max_rows_per_key == [1]


def test_compaction_job_checks_input_clustering_once(spark, data_root, monkeypatch):
    original_clustering_for = maintenance.clustering_for
    calls = []
    monkeypatch.setattr(
        maintenance,
        "clustering_for",
        lambda *args: calls.append(1) or original_clustering_for(*args),
    )
    maintenance.partition_compact(spark, data_root / "sf0.001")
    assert calls == [1]
