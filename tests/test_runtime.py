"""Tests for scratch storage, driver collect limits and shared SparkSession utilities."""

import threading
from types import SimpleNamespace

import pytest

from partwise import Warehouse
from partwise.errors import ConfigurationError, SizeLimitError
from partwise.operators.creation import TableRequest, create_requested_table
from partwise.runtime.frames import collect_control
from partwise.runtime.scratch import (
    discarding_scratch,
    materialize,
    shared_folder,
    temporary_folder,
)
from partwise.runtime.session import run_concurrently, session_settings
from partwise.shop import SALES
from tests.helpers import create_populated_table, local


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialized_df.count() == 5 and all(
        checkpoint_dir in file for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_folder_is_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "test") as temp_dir:
        temp_dir.publish_text("note", "é")
        assert (temp_dir / "note").read_text() == "é"
        raise ZeroDivisionError
    assert not temp_dir.exists() and shared_folder(spark).exists()


def test_cleanup_removes_only_scratch_data_created_in_context(spark, warehouse):
    existing_table = create_populated_table(
        warehouse, SALES, [(1, "a", 1.0, "x", 2024, 1)]
    )
    dirs_before = set(local(shared_folder(spark)).iterdir())
    with discarding_scratch():
        scratch_warehouse = Warehouse.scratch(spark)
        scratch_warehouse.create_table("t", SALES).append(
            materialize(existing_table.scan())
        )
    assert set(local(shared_folder(spark)).iterdir()) == dirs_before
    assert scratch_warehouse.databases() == [] and existing_table.scan().count() == 1


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_control(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(SizeLimitError):
        collect_control(spark.range(4), "rows", limit=3)


def test_session_settings_are_restored_on_error(spark):
    overrides = {"spark.sql.shuffle.partitions": 3, "some.other.setting": "x"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise ZeroDivisionError

    def count_after_failure():
        failure_event.wait(30)
        results.append(spark.range(2).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, fail, count_after_failure)
    assert results == [2]


@pytest.mark.parametrize(
    "location", ["../../outside", "//outside", "file:///../../outside"]
)
def test_requested_location_cannot_escape_warehouse_root(warehouse, location):
    request = TableRequest("t", "a int", "p int", table_location=location)
    table = create_requested_table(warehouse, request)
    assert local(table.location) == local(warehouse.root) / "outside"
