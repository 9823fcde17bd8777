"""Tests for maintenance and statistics operators on populated tables."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length

from partwise import Table, define_table
from partwise.errors import VerificationError
from partwise.jobs.maintenance import partition_compact
from partwise.jobs.maintenance_sql import COMPACTED_CONTENTS
from partwise.jobs.tables import pruning_report
from partwise.jobs.tables_sql import JANUARY_ROW_COUNTS
from partwise.operators import deduplication, retention, rewriting, statistics
from partwise.operators.compaction import compact
from partwise.operators.deduplication import append_new_rows, remove_repeats
from partwise.operators.migration import convert_format, differing_partitions
from partwise.operators.rewriting import erase, refile, upsert
from partwise.shop import EVENTS, LOGS, SALES
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    get_data_file_mtimes,
    inject_task_failure,
    create_populated_table,
    create_df,
    local,
    names,
    collect_tuples,
)


def make_sale(sale_id, month, product="p"):
    return sale_id, product, 1.0, None, 2024, month


def make_event(user, date, payload="{}"):
    return user, "view", payload, None, date


def create_fragmented_table(warehouse, definition, rows, appends=3):
    table = warehouse.create_table("t", definition)
    for _ in range(appends):
        table.append(create_df(warehouse.spark, definition, rows))
    return table


@pytest.mark.parametrize("storage_format", ["parquet", "orc", "textfile"])
def test_compaction_merges_files_and_preserves_rows(warehouse, storage_format):
    rows = [
        make_event(1, "a"),
        make_event(None, "a", None),
        make_event(2, "b"),
        make_event(3, None),
    ]
    table = create_fragmented_table(warehouse, EVENTS.stored_as(storage_format), rows)
    mtimes_before = get_data_file_mtimes(table, "date=b")
    partition_filter = ~col("date").eqNullSafe("b")
    assert [partition.values for partition in compact(table, partition_filter)] == [
        (None,),
        ("a",),
    ]
    assert to_multiset(table.scan()) == to_multiset(rows * 3)
    assert (
        len(get_data_file_mtimes(table)) == 2 + 3
        and get_data_file_mtimes(table, "date=b") == mtimes_before
    )
    assert compact(table, partition_filter) == []


def test_compaction_splits_large_partition_of_identical_rows_evenly(warehouse):
    table = create_fragmented_table(
        warehouse, EVENTS, [make_event(1, "a")] * 1000, appends=6
    )
    compact(table, target_file_bytes=1, min_file_rows=2000)
    row_counts = [file.row_count for file in statistics.file_inventory(table).collect()]
    assert len(row_counts) == 3 and sum(row_counts) == 6000 and min(row_counts) > 1700


def test_compaction_preserves_bucketing(warehouse):
    rows = [make_event(user, "a") for user in range(40)]
    table = create_fragmented_table(warehouse, EVENTS.bucketed(4, "user_id"), rows)
    compact(table)
    assert len(get_data_file_mtimes(table)) == 4
    assert to_multiset(table.scan().groupBy("user_id").count()) == to_multiset(
        [(user, 3) for user in range(40)]
    )


def test_compaction_job(spark, data_dir):
    report_df = partition_compact(spark, data_dir)
    contents_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(contents_df, data_dir, COMPACTED_CONTENTS)
    for row in report_df.collect():
        assert row.files_before > 1
        assert row.files_after == (1 if row.compacted else row.files_before)


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    existing_rows = [
        make_sale(1, 1),
        make_sale(1, 2),
        make_sale(2, 2),
        make_sale(None, 2),
        make_sale(3, 3),
        make_sale(3, 3),
    ]
    table = create_populated_table(warehouse, SALES, existing_rows)
    mtimes_before = get_data_file_mtimes(table, "year=2024/month=3")
    updates = [make_sale(1, 4, None), make_sale(9, 2)]
    changed_partitions = upsert(table, create_df(spark, SALES, updates), ["id"])
    assert [partition.values[1] for partition in changed_partitions] == [1, 2, 4]
    upsert(table, create_df(spark, SALES, updates), ["id"])
    assert to_multiset(table.scan()) == to_multiset(existing_rows[2:] + updates)
    assert get_data_file_mtimes(table, "year=2024/month=3") == mtimes_before


def test_upsert_supports_timestamp_and_double_partition_columns(spark, warehouse):
    definition = define_table("id int", "hour timestamp, rate double")
    partition = datetime.datetime(2024, 1, 15, 8, tzinfo=datetime.UTC), 1e10
    table = create_populated_table(warehouse, definition, [(1, *partition)])
    assert (
        upsert(table, create_df(spark, definition, [(2, *partition)]), ["id"])
        == table.partitions()
    )
    assert to_multiset(table.scan().select("id")) == to_multiset([(1,), (2,)])


def test_refile_moves_rows_and_empties_source_partitions(warehouse):
    rows = [make_event(1, "a", "b"), make_event(2, None, "n"), make_event(3, "c", None)]
    table = create_populated_table(warehouse, EVENTS, rows)
    mtimes_before = get_data_file_mtimes(table, "date=c")
    refile(table, {"date": col("event_data")})
    assert to_multiset(table.scan()) == to_multiset(
        [make_event(1, "b", "b"), make_event(2, "n", "n"), make_event(3, "c", None)]
    )
    assert list(table.row_counts(table.partitions()).values()) == [0, 0, 1, 1, 1]
    assert get_data_file_mtimes(table, "date=c") == mtimes_before
    assert refile(table, {"date": col("event_data")}) == []


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_deduplication_rewrites_only_partitions_with_duplicates(
    warehouse, max_broadcast
):
    rows = [
        make_event(None, "a", None),
        make_event(1, "a"),
        make_event(1, "b"),
        make_event(1, "b", "{ }"),
    ]
    table = create_populated_table(warehouse, EVENTS, rows + rows[:1])
    mtimes_before = get_data_file_mtimes(table, "date=b")
    assert names(remove_repeats(table, max_broadcast=max_broadcast)) == ["date=a"]
    assert (
        to_multiset(table.scan()) == to_multiset(rows)
        and get_data_file_mtimes(table, "date=b") == mtimes_before
    )
    assert remove_repeats(table) == []


def test_hash_collisions_do_not_drop_distinct_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        deduplication, "row_hash", lambda columns, seed=0: length("event_type")
    )
    table = create_populated_table(
        warehouse, EVENTS, [make_event(1, "a"), make_event(2, "a"), make_event(2, "a")]
    )
    remove_repeats(table)
    append_new_rows(
        table, create_df(spark, EVENTS, [make_event(2, "a"), make_event(3, "a")])
    )
    assert to_multiset(table.scan()) == to_multiset(
        [make_event(user, "a") for user in (1, 2, 3)]
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_hash_collisions_do_not_trigger_partition_rewrite(
    warehouse, monkeypatch, max_broadcast
):
    monkeypatch.setattr(
        deduplication, "row_hash", lambda columns, seed=0: col("user_id") % 2
    )
    rows = [make_event(user, date) for user in (1, 2, 4) for date in "ab"]
    table = create_populated_table(warehouse, EVENTS, [*rows, make_event(1, "a")])
    mtimes_before = get_data_file_mtimes(table, "date=b")
    assert names(remove_repeats(table, max_broadcast=max_broadcast)) == ["date=a"]
    assert (
        to_multiset(table.scan()) == to_multiset(rows)
        and get_data_file_mtimes(table, "date=b") == mtimes_before
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_deduplication_handles_nulls_and_empty_strings(spark, warehouse, max_broadcast):
    table = warehouse.create_table("t", EVENTS)
    assert remove_repeats(table, max_broadcast=max_broadcast) == []
    rows = [
        (None,) * 5,
        make_event(1, None, None),
        make_event(1, None, ""),
        make_event(1, "a", None),
    ]
    table.append(
        create_df(spark, EVENTS, [*rows, rows[0], rows[0], make_event(1, "", None)])
    )
    (changed_partition,) = remove_repeats(table, max_broadcast=max_broadcast)
    assert changed_partition.values == (None,) and to_multiset(
        table.scan()
    ) == to_multiset(rows)


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_append_new_rows_is_idempotent(spark, warehouse, max_broadcast):
    table = create_populated_table(
        warehouse, EVENTS, [make_event(None, None, None), make_event(1, "a")]
    )
    batch_df = create_df(
        spark,
        EVENTS,
        [make_event(None, "", None), make_event(1, "a")] + [make_event(1, "b")] * 2,
    )
    for _ in range(2):
        append_new_rows(table, batch_df, max_broadcast)
        assert to_multiset(table.scan()) == to_multiset(
            [make_event(None, None, None), make_event(1, "a"), make_event(1, "b")]
        )


@pytest.mark.parametrize("max_broadcast", [0, 5, 100])
def test_append_new_rows_handles_nulls_and_empty_strings(
    spark, warehouse, max_broadcast
):
    null_row = (None,) * 5
    existing_rows = [
        null_row,
        make_event(1, "a"),
        make_event(1, "a"),
        make_event(2, "a", None),
    ]
    new_rows = [
        make_event(2, "a", ""),
        make_event(2, "b", None),
        make_event(1, "a", "{ }"),
        make_event(3, None),
    ]
    table = create_populated_table(warehouse, EVENTS, existing_rows)
    for batch in (
        [],
        [
            *new_rows,
            null_row,
            (*null_row[:4], ""),
            make_event(3, ""),
            make_event(1, "a"),
        ],
    ):
        append_new_rows(table, create_df(spark, EVENTS, batch), max_broadcast)
    assert to_multiset(table.scan()) == to_multiset(existing_rows + new_rows)


@pytest.mark.parametrize(
    "rewrite",
    [
        compact,
        remove_repeats,
        lambda table: refile(table, {"month": col("id").cast("int")}),
        lambda table: upsert(
            table, create_df(table.spark, SALES, [make_sale(2, 5)]), ["id"]
        ),
    ],
    ids=["compact", "remove_repeats", "refile", "upsert"],
)
def test_task_failure_during_rewrite_preserves_all_rows(
    warehouse, monkeypatch, rewrite
):
    rows = [make_sale(2, 1), make_sale(3, 2), make_sale(3, 3)]
    table = create_fragmented_table(warehouse, SALES, rows, appends=2)
    original_overwrite = Table.overwrite

    def failing_overwrite(self, df, **options):
        original_overwrite(
            self,
            inject_task_failure(df, col("id") == 2),
            **options | {"clustered": True}
        )

    monkeypatch.setattr(Table, "overwrite", failing_overwrite)
    with pytest.raises(PySparkException):
        rewrite(table)
    table.refresh()
    assert to_multiset(table.scan()) == to_multiset(rows * 2)


@pytest.mark.parametrize("stopped_in", ["_replace", "_empty"])
@pytest.mark.parametrize(
    "move",
    [
        lambda table: refile(table, {"month": col("id").cast("int")}),
        lambda table: upsert(
            table, create_df(table.spark, SALES, [make_sale(2, 2)]), ["id"]
        ),
    ],
    ids=["refile", "upsert"],
)
def test_move_interrupted_before_source_cleanup_retries_without_duplicates(
    warehouse, monkeypatch, move, stopped_in
):
    table = create_populated_table(
        warehouse, SALES, [make_sale(2, 1), make_sale(None, 2), make_sale(3, 3)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, stopped_in, lambda *_, **__: 1 / 0)
        move(table)
    move(warehouse.reopened().table("t"))
    (table,) = warehouse.reopened().tables()
    assert to_multiset(table.scan()) == to_multiset(
        [make_sale(2, 2), make_sale(None, 2), make_sale(3, 3)]
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_erase_purges_rows_from_disk_and_skips_unaffected_partitions(
    spark, warehouse, monkeypatch, max_broadcast
):
    monkeypatch.setattr(rewriting, "MAX_BROADCAST_KEY_BYTES", max_broadcast)
    retained_rows = [make_event(None, "a"), make_event(2, "c")] * 2
    rows_to_erase = [make_event(1, date, "forget me") for date in ("a", "b", None)]
    table = create_populated_table(
        warehouse, EVENTS.stored_as("textfile"), retained_rows + rows_to_erase
    )
    mtimes_before = get_data_file_mtimes(table, "date=c")
    user_ids_df = spark.range(1, 2).toDF("user_id")
    assert [partition.values for partition in erase(table, user_ids_df)] == [
        (None,),
        ("a",),
        ("b",),
    ]
    assert erase(table, user_ids_df) == []
    assert (
        to_multiset(table.scan()) == to_multiset(retained_rows)
        and get_data_file_mtimes(table, "date=c") == mtimes_before
    )
    files = [path for path in local(warehouse.root).rglob("*") if path.is_file()]
    assert not any(b"forget me" in path.read_bytes() for path in files)


class TestRetention:
    KEEP_FROM = "year=2024,month=2,day=2"
    OLD = [("a", "two\nlines", None, 2024, 1, 31)] * 2 + [("b", "", "INFO", 2024, 2, 1)]
    NEW = [("c", "x", "INFO", 2024, 2, 2)]

    @pytest.fixture
    def tiers(self, warehouse):
        archive = warehouse.create_table(
            "archive", retention.archive_definition(LOGS, 2)
        )
        return create_populated_table(warehouse, LOGS, self.OLD + self.NEW), archive

    def archived(self, live, archive):
        return to_multiset(archive.scan().select(live.scan().columns))

    def test_archives_expired_partitions_and_deletes_source_files(self, tiers):
        live, archive = tiers
        assert len(retention.archive_expired(*tiers, self.KEEP_FROM)) == 2
        assert retention.archive_expired(*tiers, self.KEEP_FROM) == []
        assert (
            collect_tuples(live.scan()) == self.NEW
            and len(get_data_file_mtimes(live)) == 1
        )
        assert self.archived(*tiers) == to_multiset(self.OLD)
        assert names(archive.partitions()) == ["year=2024/month=1", "year=2024/month=2"]

    def test_archives_late_arriving_rows_exactly_once_after_interruption(
        self, spark, tiers
    ):
        live, _ = tiers
        retention.archive_expired(*tiers, self.KEEP_FROM)
        live.append(create_df(spark, LOGS, self.OLD))
        retention.copy_to_archive(*tiers, live.partitions()[:2])
        retention.archive_expired(*tiers, "year=2025,month=1,day=1")
        assert self.archived(*tiers) == to_multiset(self.OLD * 2 + self.NEW)

    def test_incomplete_copy_does_not_drop_source_partitions(self, tiers, monkeypatch):
        original_append = Table.append
        monkeypatch.setattr(
            Table, "append", lambda self, df, **_: original_append(self, df.distinct())
        )
        with pytest.raises(VerificationError):
            retention.archive_expired(*tiers, self.KEEP_FROM)
        assert to_multiset(tiers[0].scan()) == to_multiset(self.OLD + self.NEW)


class TestConversion:
    ROWS = [
        make_event(1, "a b/c", ""),
        make_event(1, "a b/c", ""),
        make_event(None, None, None),
    ]

    @pytest.mark.parametrize("storage_format", ["parquet", "textfile"])
    def test_preserves_rows_table_name_and_empty_partitions(
        self, warehouse, storage_format
    ):
        original_table = create_populated_table(warehouse, EVENTS, self.ROWS)
        original_table.add_partitions(["date=empty one"])
        partitions = original_table.partitions()
        table = convert_format(warehouse, "t", storage_format)
        file_mtimes = get_data_file_mtimes(table)
        assert table.definition == EVENTS.stored_as(storage_format)
        assert (table.partitions(), table.location.uri) == (
            partitions,
            original_table.location.uri,
        )
        assert to_multiset(table.scan()) == to_multiset(self.ROWS)
        assert not any(name.endswith(".orc") for name in file_mtimes)
        assert (
            get_data_file_mtimes(convert_format(warehouse, "t", storage_format))
            == file_mtimes
        )
        assert [catalog_table.name.table for catalog_table in warehouse.tables()] == [
            "t"
        ]

    def test_failed_verification_preserves_original_table(self, warehouse, monkeypatch):
        create_populated_table(warehouse, EVENTS, self.ROWS)
        original_append = Table.append
        monkeypatch.setattr(
            Table, "append", lambda self, df, **_: original_append(self, df.fillna(0))
        )
        with pytest.raises(VerificationError):
            convert_format(warehouse, "t", "parquet")
        (table,) = warehouse.tables()
        assert table.definition == EVENTS and to_multiset(table.scan()) == to_multiset(
            self.ROWS
        )

    def test_resumes_table_swap_interrupted_between_renames(self, warehouse):
        create_populated_table(warehouse, EVENTS, self.ROWS, "t__retired")
        create_populated_table(
            warehouse, EVENTS.stored_as("parquet"), self.ROWS, "t__converting"
        )
        assert to_multiset(
            convert_format(warehouse, "t", "parquet").scan()
        ) == to_multiset(self.ROWS)
        assert len(warehouse.tables()) == 1

    def test_verification_supports_map_columns(self, warehouse):
        create_populated_table(
            warehouse,
            define_table("m map<string,int>", "p int", "orc"),
            [({"a": 1}, 1)],
        )
        assert collect_tuples(convert_format(warehouse, "t", "parquet").scan()) == [
            ({"a": 1}, 1)
        ]

    def test_comparison_detects_different_duplicate_counts(self, warehouse):
        left = create_populated_table(
            warehouse,
            EVENTS,
            [make_event(1, "a")] * 2 + [make_event(2, "a"), make_event(1, "b")],
            "one",
        )
        right = create_populated_table(
            warehouse,
            EVENTS,
            [make_event(2, "a")] * 2 + [make_event(1, "a"), make_event(1, "b")],
            "two",
        )
        assert names(differing_partitions(left, right)) == ["date=a"]


def test_scan_cost_and_stored_statistics_match_data_files(warehouse):
    table = create_fragmented_table(
        warehouse, SALES, [make_sale(1, 1), make_sale(2, 1), make_sale(3, 2)]
    )
    root = local(table.location)
    size_bytes = sum(
        (root / name).stat().st_size
        for name in get_data_file_mtimes(table, "year=2024/month=1")
    )
    cost_df = statistics.scan_cost(table, "month=1")
    assert (
        collect_tuples(cost_df) == [(2024, 1, 6, 3, size_bytes)]
        and len(cost_df.inputFiles()) == 3
    )

    assert statistics.stored_statistics(table, "year=2024,month=1") is None
    statistics.analyze(table)
    assert statistics.stored_statistics(table, "year=2024,month=1") == (size_bytes, 6)


def test_pruning_job(spark, data_dir):
    report_df = pruning_report(spark, data_dir).where(
        "file_count > 0 AND size_bytes > 0"
    )
    assert_matches_sql(
        report_df.drop("file_count", "size_bytes"), data_dir, JANUARY_ROW_COUNTS
    )
