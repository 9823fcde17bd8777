"""Tests for reopening a warehouse from storage, as every CLI invocation does."""

import uuid

import pytest

from partwise import Warehouse
from partwise.errors import DefinitionError
from partwise.operators.migration import convert_format
from partwise.operators.retention import (
    archive_definition,
    archive_expired,
    copy_to_archive,
)
from partwise.runtime.session import with_isolated_catalog
from partwise.shop import LOGS, SALES
from tests.helpers import (
    to_multiset,
    get_data_file_mtimes,
    create_populated_table,
    create_df,
    names,
    collect_tuples,
)

OLD = ("a", "", None, 2024, 1, 1)
NEW = ("b", "x\ny", "INFO", 2024, 2, 1)
KEEP_FROM = "year=2024,month=2,day=1"


@pytest.fixture(params=["plain", "my 100% warehouse"])
def first(request, spark, tmp_path):
    return Warehouse(spark, str(tmp_path / request.param), f"s{uuid.uuid4().hex}_")


def test_table_replacement_persists_across_sessions(first):
    old_table = create_populated_table(first, LOGS, [OLD, NEW])
    table = first.reopened().create_table("t", LOGS, replace=True)
    assert (table.location.uri, get_data_file_mtimes(table)) == (
        old_table.location.uri,
        {},
    )
    first.reopened().table("t").append(create_df(first.spark, LOGS, [NEW]))
    assert collect_tuples(first.reopened().table("t").scan()) == [NEW]


def test_format_conversion_round_trip_preserves_empty_partitions(first):
    table = create_populated_table(first, LOGS, [OLD, NEW])
    table.clear(["year=2024,month=1,day=1"])
    partitions = table.partitions()
    for storage_format in ("orc", "textfile"):
        convert_format(first.reopened(), "t", storage_format)
        (converted_table,) = first.reopened().tables()
        assert (converted_table.definition, converted_table.partitions()) == (
            LOGS.stored_as(storage_format),
            partitions,
        )
        assert (
            converted_table.location.uri,
            collect_tuples(converted_table.scan()),
        ) == (table.location.uri, [NEW])


def test_archiving_resumes_in_new_session_without_restoring_dropped_rows(first):
    live_table = create_populated_table(first, LOGS, [OLD, NEW])
    copy_to_archive(
        live_table,
        first.create_table("old", archive_definition(LOGS, 2)),
        live_table.partitions()[:1],
    )
    for _ in range(2):
        reopened = first.reopened()
        archive_expired(reopened.table("t"), reopened.table("old"), KEEP_FROM)
    archive_table, live_table = first.reopened().tables()
    assert (
        collect_tuples(live_table.scan()),
        collect_tuples(archive_table.scan().select(live_table.scan().columns)),
    ) == ([NEW], [OLD])
    assert (
        names(live_table.partitions()) == ["year=2024/month=2/day=1"]
        and len(get_data_file_mtimes(live_table)) == 1
    )


def test_external_location_is_never_deleted_even_at_default_table_path(first):
    location = (first.root / "default.db/t").uri
    table = first.create_table("t", LOGS, location=location)
    table.append(create_df(first.spark, LOGS, [OLD]))
    mtimes = get_data_file_mtimes(table)
    reopened = first.reopened()
    with pytest.raises(DefinitionError):
        reopened.create_table("t", SALES, replace=True)
    reopened.create_table("t", LOGS, location=location, adopt=True)
    reopened.drop_table("t")
    assert mtimes and get_data_file_mtimes(table) == mtimes


def test_session_with_empty_catalog_discovers_and_replaces_table(spark, warehouse):
    create_populated_table(warehouse, LOGS, [OLD, NEW], "shop.logs")
    reopened = Warehouse(with_isolated_catalog(spark), warehouse.root.uri)
    assert to_multiset(reopened.spark.sql("SELECT * FROM shop.logs")) == to_multiset(
        [OLD, NEW]
    )
    assert reopened.create_table("shop.logs", SALES, replace=True).scan().isEmpty()
    assert not spark.catalog.databaseExists("shop")
