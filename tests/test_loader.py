"""Tests for validated, journaled and per-period loads. Malformed input files are synthetic."""

import dataclasses
import logging

import pytest
from pyspark.errors import PySparkException

from partwise import Loader, LoadJournal, LoadRequest, Status, define_table, load_files
from partwise.catalog.statements import DEFINITION_FOLDER
from partwise.errors import QueueError, VerificationError
from partwise.jobs.inputs import ensure_feed_tables, read_delivery
from partwise.operators.loading import (
    QUARANTINE,
    load_by_period,
    load_or_quarantine,
    load_valid_files,
)
from partwise.plans.loads import plan_loads
from partwise.shop import LOGS, SALES
from partwise.sources.files import StorageSource
from partwise.sources.layouts import MalformedRecordPolicy
from tests.helpers import (
    to_multiset,
    get_data_file_mtimes,
    create_delivery,
    create_df,
    local,
    names,
    collect_tuples,
)

JANUARY = "year=2024,month=1"


@pytest.fixture
def files(tmp_path):
    contents = {
        "two.csv": "1,a,1.5,2024-01-01\n\n2,b,2,2024-02-02\n",
        "bad.csv": "3,c,3,x\n4,d,four,x\n",
        "empty.csv": "",
        "folder/a.csv": "5,e,5,x\n",
        "folder/deeper/b.csv": "6,f,6,x\n7,g,7,x",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    return tmp_path


@pytest.fixture
def sales(warehouse):
    return warehouse.create_table("sales", SALES)


def ids(table):
    return sorted(collect_tuples(table.scan().select("month", "id")))


def test_append_and_overwrite_report_row_counts(warehouse, sales, files):
    def load(name, **options):
        result = load_files(warehouse, "SALES", str(files / name), JANUARY, **options)
        assert (result.status, result.partition_name) == ("loaded", "year=2024/month=1")
        return result.rows_loaded, result.rows_in_partition

    assert load("empty.csv") == (0, 0) and sales.partitions() == []
    assert (
        load("empty.csv", create_partition=True) == (0, 0)
        and len(sales.partitions()) == 1
    )
    assert load("two.csv") == (2, 2)
    assert load("two.csv") == (2, 4)
    assert load(
        "folder", source_type="hdfs", overwrite=True, max_records_per_file=1
    ) == (3, 3)
    assert (
        ids(sales) == [(1, 5), (1, 6), (1, 7)] and len(get_data_file_mtimes(sales)) == 3
    )
    assert load("empty.csv", overwrite=True) == (0, 0)
    assert (files / "two.csv").exists()
    subdirs = {path.name for path in local(sales.location).iterdir() if path.is_dir()}
    assert subdirs == {"year=2024", DEFINITION_FOLDER}


@pytest.mark.parametrize(
    "status, change",
    [
        (Status.MISSING_ARGUMENT, {"partition_spec": "", "source_type": "ftp"}),
        (Status.BAD_SOURCE_TYPE, {"source_type": "LOCAL", "table_name": "absent"}),
        (Status.NO_TABLE, {"table_name": "absent", "source_path": "absent"}),
        (Status.NO_TABLE, {"table_name": "sales; drop table sales"}),
        (Status.NO_TABLE, {"database_name": "absent"}),
        (Status.NO_SOURCE, {"source_path": "absent", "partition_spec": "year=1"}),
        (Status.NO_SOURCE, {"source_path": "folder"}),
        (Status.BAD_PARTITION, {"partition_spec": "year=1", "source_path": "bad.csv"}),
        (Status.MALFORMED, {"source_path": "bad.csv"}),
        (
            Status.MALFORMED,
            {"source_path": "bad.csv", "partition_spec": "year=1,month=1"},
        ),
    ],
)
def test_rejected_request_leaves_table_unchanged(
    warehouse, sales, files, status, change
):
    load_files(warehouse, "sales", str(files / "two.csv"), JANUARY)
    state_before = get_data_file_mtimes(sales), sales.partitions()
    request = {
        "table_name": "sales",
        "source_path": "two.csv",
        "partition_spec": JANUARY,
    } | change
    request["source_path"] = str(files / request["source_path"])
    result = load_files(warehouse, **request, overwrite=True, create_partition=True)
    assert result.status == status and result.reason and result.rows_loaded is None
    assert (get_data_file_mtimes(sales), sales.partitions()) == state_before


@pytest.mark.parametrize("path", ["hidden/_SUCCESS", "hidden/.partial.csv", "hidden"])
def test_hidden_files_are_treated_as_missing_source(warehouse, sales, files, path):
    (files / "hidden").mkdir()
    for name in ("_SUCCESS", ".partial.csv"):
        (files / "hidden" / name).write_text("1,a,1,x")
    result = load_files(
        warehouse, "sales", str(files / path), JANUARY, source_type="hdfs"
    )
    assert result.status == Status.NO_SOURCE


def test_write_fails_if_file_is_corrupted_after_validation(
    spark, warehouse, sales, files
):
    class CorruptAfterFirstReadSource(StorageSource):
        reads = 0

        def read(self, file_ids):
            self.reads += 1
            if self.reads > 1:
                (files / "two.csv").write_text("1,a,one,x\n")
            return super().read(file_ids)

    load_args = warehouse, "sales", str(files / "two.csv"), JANUARY
    load_files(*load_args)
    with pytest.raises(PySparkException, match="malformed record"):
        load_files(
            *load_args, overwrite=True, source=CorruptAfterFirstReadSource(spark)
        )
    assert ids(sales) == [(1, 1), (1, 2)]


def test_table_columns_do_not_collide_with_internal_loader_columns(warehouse, files):
    definition = define_table("file_id int, count string, x int, y string", "line int")
    table = warehouse.create_table("t", definition)
    assert (
        load_files(
            warehouse, "t", str(files / "folder/a.csv"), "line=9"
        ).rows_in_partition
        == 1
    )
    assert collect_tuples(table.scan()) == [(5, "e", 5, "x", 9)]


@pytest.fixture
def queue(files):
    def make_request(request_id, name, month, **flags):
        spec = f"year=2024,month={month}"
        path = str(files / name)
        return LoadRequest(
            "sales", path, spec, source_type="hdfs", request_id=request_id, **flags
        )

    return [
        make_request(7, "two.csv", 2),
        make_request(1, "folder", 1),
        make_request(2, "folder", "01"),
        make_request(3, "folder", 2),
        make_request(4, "bad.csv", 1, overwrite_flag=True),
        make_request(5, "two.csv", 2, overwrite_flag=True, append_flag=True),
        make_request(6, "empty.csv", 3, create_flag=True),
    ]


QUEUE_COUNTS = [3, 6, 3, None, 2, 0, 4]
QUEUE_ROWS = sorted([(1, 5), (1, 6), (1, 7), (2, 1), (2, 2)] * 2)


class SimulatedCrash(Exception):
    pass


def create_journaled_loader(warehouse):
    return Loader(
        warehouse,
        journal=LoadJournal(warehouse.spark, (warehouse.root / "journal").uri),
    )


def run_until_crash(warehouse, queue, crash_at_write):
    def on_progress(completed, total):
        if completed == crash_at_write:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        create_journaled_loader(warehouse).run(queue, on_progress)


def assert_load_completes(warehouse, sales, queue):
    assert [
        result.rows_in_partition
        for result in create_journaled_loader(warehouse).run(queue)
    ] == QUEUE_COUNTS
    assert ids(sales) == QUEUE_ROWS and len(sales.partitions()) == 3


def test_requests_for_different_partitions_are_batched_into_one_write(spark, queue):
    (steps,) = plan_loads(
        queue, lambda name: SALES, StorageSource(spark)
    ).steps.values()
    request_ids_by_step = [
        [load.request.request_id for load in step.loads] for step in steps
    ]
    assert request_ids_by_step == [[1, 3, 6], [2], [5], [7]]


def test_rejects_duplicate_request_ids(warehouse, queue):
    with pytest.raises(QueueError):
        Loader(warehouse).run(queue + queue[:1])


def test_journal_rejects_id_reused_for_different_request(warehouse, sales, queue):
    create_journaled_loader(warehouse).run(queue[:1])
    with pytest.raises(QueueError):
        create_journaled_loader(warehouse).run(
            [dataclasses.replace(queue[0], partition_spec=JANUARY)]
        )


@pytest.mark.parametrize("write", [1, 2, 3, 4])
def test_resume_after_crash_loads_each_request_exactly_once(
    warehouse, sales, queue, write
):
    run_until_crash(warehouse, queue, write)
    assert_load_completes(warehouse, sales, queue)
    mtimes_before = get_data_file_mtimes(sales)
    assert_load_completes(warehouse, sales, queue)
    assert get_data_file_mtimes(sales) == mtimes_before


@pytest.mark.parametrize("write", [1, 2])
@pytest.mark.parametrize("unpublished", [1, 2])
def test_recovers_partially_published_append(
    warehouse, sales, queue, write, unpublished
):
    run_until_crash(warehouse, queue, write)
    january_mtimes = get_data_file_mtimes(sales, "year=2024/month=1")
    for name in sorted(january_mtimes, key=january_mtimes.get)[-unpublished:]:
        (local(sales.location) / name).unlink()
    assert_load_completes(warehouse, sales, queue)


def test_published_files_in_unregistered_partitions_are_not_reloaded(
    warehouse, queue, tmp_path
):
    sales = warehouse.create_table("sales", SALES, location=str(tmp_path / "table"))
    run_until_crash(warehouse, queue, 1)
    sales.drop_partitions(sales.partitions())
    assert_load_completes(warehouse, sales, queue)


@pytest.mark.parametrize(
    "write, rows, stored", [("overwrite", 1, 1), ("overwrite", 4, 4), ("append", 1, 7)]
)
def test_recovery_fails_without_reverting_external_writes(
    sales, warehouse, queue, write, rows, stored
):
    run_until_crash(warehouse, queue, 2)
    getattr(sales, write)(
        create_df(sales.spark, SALES, [(9, "x", 1.0, "x", 2024, 1)] * rows)
    )
    with pytest.raises(VerificationError):
        create_journaled_loader(warehouse).run(queue)
    assert sales.scan(JANUARY).count() == stored


def test_journal_records_only_newly_appended_files(spark, warehouse, sales, queue):
    sales.append(
        create_df(spark, SALES, [(9, "x", 1.0, "x", 2024, 2)] * 40), file_rows=1
    )
    warehouse.sql("ANALYZE TABLE sales COMPUTE STATISTICS")
    assert create_journaled_loader(warehouse).run(queue[:1])[0].rows_in_partition == 42
    assert "statistics" not in sales.details()
    journal_text = "".join(
        path.read_text() for path in local(warehouse.root / "journal").glob("*.json")
    )
    assert len(get_data_file_mtimes(sales)) == 41 and journal_text.count("part-") == 1


def test_malformed_file_is_logged_and_skipped(spark, sales, caplog):
    delivery = create_delivery(spark, "sales", ["1,a,1,x"], ["2,b,2,x", "3,c"])
    with caplog.at_level(logging.WARNING, "partwise"):
        assert [file.path for file in load_valid_files(sales, delivery)] == ["file2"]
    assert "file2" in caplog.text
    assert ids(sales) == [(1, 1)] and names(sales.partitions()) == ["year=2024/month=1"]


def test_empty_file_creates_empty_partition(spark, warehouse):
    table = warehouse.create_table("logs", LOGS)
    load_by_period(
        table,
        create_delivery(spark, "logs", [], ["a"]),
        MalformedRecordPolicy.KEEP_WITH_NULLS,
    )
    assert len(table.partitions()) == 2
    assert collect_tuples(table.scan()) == [("a", None, None, 2024, 2, 1)]


def test_loaded_and_quarantined_counts_reconcile_with_source(
    spark, warehouse, data_dir
):
    tables = ensure_feed_tables(warehouse)
    quarantine = warehouse.create_table("bad", QUARANTINE)
    delivery = read_delivery(spark, data_dir)
    load_or_quarantine(tables, quarantine, delivery)
    source_counts = to_multiset(
        delivery.lines().where("trim(line) <> ''").select("feed")
    )
    quarantined_counts = to_multiset(quarantine.scan().select("feed"))
    for feed, table in tables.items():
        assert table.scan().count() + quarantined_counts[feed,] == source_counts[feed,]
