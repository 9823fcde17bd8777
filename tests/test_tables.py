"""Tests for creating, writing, scanning and altering tables."""

import datetime
import decimal
import uuid

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from partwise import Warehouse, define_table, load_partition
from partwise.catalog.partitions import before_partition, between
from partwise.errors import (
    DefinitionError,
    PartitionExistsError,
    PartitionSpecError,
    TableExistsError,
    TableNotFoundError,
)
from partwise.operators.creation import TableRequest, run_table_requests
from partwise.plans.explain import partition_filters
from partwise.shop import EVENTS, LOGS, SALES
from tests.helpers import (
    to_multiset,
    get_data_file_mtimes,
    inject_task_failure,
    create_populated_table,
    create_df,
    local,
    names,
    collect_tuples,
)

FORMATS = ["parquet", "orc", "textfile"]
JANUARY = [(1, "a", 1.5, "2024-01-01", 2024, 1)] * 2 + [
    (None, None, None, None, 2024, 1)
]
FEBRUARY = [(1, "", -2.0, "2024-02-01", 2024, 2)]
LAST_JANUARY = [(9, "z", 9.0, "", 2023, 1)]
ROWS = JANUARY + FEBRUARY + LAST_JANUARY


def test_new_table_is_empty_and_has_creation_metadata(warehouse):
    metadata = {"comment": "it's ${x}", "properties": {"k": "v"}}
    table = warehouse.create_table("Shop.Events", EVENTS, **metadata)
    assert table.location.uri == f"{warehouse.root.uri}/shop.db/events"
    assert (table.comment, table.properties["k"]) == ("it's ${x}", "v")
    assert table.properties["created_by"]
    assert datetime.datetime.fromisoformat(table.properties["created_date"])
    assert table.partitions() == [] and table.scan().isEmpty()
    assert collect_tuples(table.describe())[-1] == (5, "date", "string", True)
    assert warehouse.databases() == ["shop"]
    assert [listed_table.definition for listed_table in warehouse.tables("shop")] == [
        EVENTS
    ]


@pytest.mark.parametrize(
    "definition", [LOGS, LOGS.stored_as("orc").bucketed(2, "log_id")]
)
def test_new_session_discovers_and_drops_existing_tables(spark, tmp_path, definition):
    def open_warehouse():
        return Warehouse(
            spark, str(tmp_path / "my 100% warehouse"), f"s{uuid.uuid4().hex}_"
        )

    original_table = create_populated_table(
        open_warehouse(), definition, [("a", "b", "c", 2024, 1, 1)], "shop.logs"
    )
    original_table.add_partitions(["year=2024,month=1,day=2"])
    original_table.add_columns("host string")

    warehouse = open_warehouse()
    (table,) = warehouse.tables("shop")
    assert (table.definition, table.properties) == (
        original_table.definition,
        original_table.properties,
    )
    assert table.partitions() == original_table.partitions()
    table.append(table.scan())
    assert collect_tuples(table.scan()) == [("a", "b", "c", None, 2024, 1, 1)] * 2

    warehouse.drop_table("shop.logs")
    assert open_warehouse().tables("shop") == []
    assert get_data_file_mtimes(table) == {}


def test_valid_edge_case_table_requests_succeed(warehouse):
    requests = [
        TableRequest(
            "a", "x int", "p int", table_location="default.db/a/v1", request_id=1
        ),
        TableRequest("a", "y int", "p int", request_id=2),
        TableRequest(
            "b",
            "line string",
            "stored_line int",
            storage_format="textfile",
            request_id=3,
        ),
        TableRequest(
            "c", "wait interval day", "p int", storage_format="textfile", request_id=4
        ),
        TableRequest("d", "wait interval day", "p int", request_id=5),
    ]
    created_tables = run_table_requests(warehouse, requests)
    assert sorted(created_tables) == [2, 3, 4, 5]
    assert created_tables[2].location.uri == f"{warehouse.root.uri}/default.db/a"
    assert created_tables[3].location.uri == f"{warehouse.root.uri}/default.db/b"


def test_warehouses_are_isolated(spark, warehouse):
    warehouse.create_table("t", SALES)
    with pytest.raises(TableNotFoundError):
        Warehouse.scratch(spark).table("t")


def test_replace_requires_flag_and_removes_existing_rows(warehouse):
    create_populated_table(warehouse, SALES, ROWS)
    with pytest.raises(TableExistsError):
        warehouse.create_table("t", SALES)
    table = warehouse.create_table("t", SALES, replace=True)
    assert table.partitions() == []
    table.append(create_df(warehouse.spark, SALES, JANUARY[:1]))
    assert collect_tuples(table.scan()) == JANUARY[:1]


def test_dropping_missing_table_does_not_raise(warehouse):
    warehouse.drop_table("nowhere.t")


@pytest.mark.parametrize(
    "column", ["a dubble", "a big int", "a void", "a interval", "a decimal(99)"]
)
def test_replace_with_invalid_schema_leaves_warehouse_unchanged(warehouse, column):
    table = create_populated_table(warehouse, SALES, ROWS)
    for name in ("t", "other.t"):
        with pytest.raises(DefinitionError):
            warehouse.create_table(name, define_table(column, "p int"), replace=True)
    assert to_multiset(table.scan()) == to_multiset(ROWS)
    assert warehouse.databases() == ["default"]


def test_ensure_table_preserves_rows_and_rejects_mismatched_definition(warehouse):
    create_populated_table(warehouse, SALES, ROWS)
    assert warehouse.ensure_table("t", SALES).scan().count() == len(ROWS)
    with pytest.raises(TableExistsError):
        warehouse.ensure_table("t", EVENTS)


def test_external_location_is_never_deleted_or_implicitly_reused(warehouse, tmp_path):
    table = warehouse.create_table("t", SALES, location=str(tmp_path))
    table.append(create_df(warehouse.spark, SALES, ROWS))
    mtimes = get_data_file_mtimes(table)
    with pytest.raises(DefinitionError):
        warehouse.create_table("t", SALES, location=str(tmp_path), replace=True)
    warehouse.drop_table("t")

    adopted_table = warehouse.create_table(
        "t", SALES, location=str(tmp_path), adopt=True
    )
    assert to_multiset(adopted_table.scan()) == to_multiset(ROWS)
    assert adopted_table.recover_partitions() == []
    assert get_data_file_mtimes(adopted_table) == mtimes


def test_adopted_zero_padded_partitions_are_overwritten_in_place(
    spark, warehouse, tmp_path
):
    existing_df = create_df(spark, SALES, JANUARY).drop("year", "month")
    existing_df.write.parquet(str(tmp_path / "year=2024/month=01"))
    table = warehouse.create_table("t", SALES, location=str(tmp_path), adopt=True)
    assert names(table.partitions()) == ["year=2024/month=1"]

    table.append(create_df(spark, SALES, JANUARY))
    assert to_multiset(table.scan()) == to_multiset(JANUARY * 2)
    table.overwrite(create_df(spark, SALES, JANUARY[:1]))
    assert (
        collect_tuples(table.scan()) == JANUARY[:1] and table.recover_partitions() == []
    )

    existing_df.write.parquet(str(tmp_path / "year=2024/month=1"))
    with pytest.raises(DefinitionError):
        table.recover_partitions()


def test_table_cannot_be_replaced_by_adopting_its_own_files(warehouse):
    table = create_populated_table(warehouse, SALES, ROWS)
    with pytest.raises(DefinitionError):
        warehouse.create_table(
            "t", SALES, location=table.location.uri, replace=True, adopt=True
        )
    assert to_multiset(table.scan()) == to_multiset(ROWS)


def test_replace_can_reuse_managed_table_location(warehouse):
    old_table = create_populated_table(warehouse, SALES, ROWS)
    table = warehouse.create_table(
        "t", SALES, location=old_table.location.uri, replace=True
    )
    table.append(create_df(warehouse.spark, SALES, FEBRUARY))
    assert collect_tuples(table.scan()) == FEBRUARY


@pytest.mark.parametrize("storage_format", FORMATS)
def test_data_types_round_trip(warehouse, storage_format):
    definition = define_table(
        "a tinyint, b decimal(5,2), c date, d boolean, e binary, f array<string>, g double",
        "p date, q boolean",
        storage_format,
    )
    day = datetime.date(2024, 2, 29)
    rows = [
        (
            -1,
            decimal.Decimal("1.50"),
            day,
            True,
            b"\x00\x01\n",
            ["x\n", None],
            0.1,
            day,
            False,
        ),
        (None,) * 9,
    ]
    table = create_populated_table(warehouse, definition, rows)
    assert sorted(collect_tuples(table.scan()), key=str) == rows
    assert collect_tuples(table.scan("p=2024-02-29,q=False")) == rows[:1]


EDGE_CASE_TEXT = st.none() | st.text('\\N\x01\r\n"n: \ufeff\x00', max_size=4)


@given(
    st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=150)
)
def test_text_tables_round_trip_special_characters(spark, values):
    rows = [(*value, 2024, 1, index % 7) for index, value in enumerate(values)]
    assert to_multiset(
        create_populated_table(Warehouse.scratch(spark), LOGS, rows).scan()
    ) == to_multiset(rows)


def test_text_files_use_default_hive_layout(warehouse):
    table = create_populated_table(
        warehouse, LOGS, [("", ' say "hi", \\ ', None, 2024, 1, 15)]
    )
    (file,) = get_data_file_mtimes(table)
    assert file.startswith("year=2024/month=1/day=15/")
    assert (local(table.location) / file).read_bytes() == b'\x01 say "hi", \\ \x01\\N\n'


@pytest.mark.parametrize(
    "value", ["2024-01-15", "007", "a,b'c/d=e", "%2F +\\", "${env:HOME}", "null"]
)
def test_string_partition_values_round_trip(warehouse, value):
    table = warehouse.create_table("t", EVENTS)
    table.add_partitions([{"date": value}])
    table.append(create_df(warehouse.spark, EVENTS, [(1, "a", "b", 2, value)]))
    assert names(table.partitions()) == [f"date={value}"]
    assert collect_tuples(table.scan({"date": value})) == [(1, "a", "b", 2, value)]
    table.clear([{"date": value}])
    assert table.scan().isEmpty()
    table.drop_partitions([{"date": value}])
    assert table.partitions() == []


def test_null_and_empty_values_share_the_default_partition(warehouse):
    table = create_populated_table(
        warehouse, EVENTS, [(1, "a", "b", 2, ""), (1, "a", "b", 2, None)]
    )
    (partition,) = table.partitions()
    assert collect_tuples(table.scan(partition)) == [(1, "a", "b", 2, None)] * 2


@pytest.mark.parametrize("storage_format", FORMATS)
def test_scans_read_only_the_selected_partitions(warehouse, storage_format):
    table = create_populated_table(warehouse, SALES.stored_as(storage_format), ROWS)
    for spec, expected_rows, expected_file_count in [
        ("year=2024,month=01", JANUARY, 1),
        ({"month": 1}, JANUARY + LAST_JANUARY, 2),
        ({"year": 1999}, [], 0),
    ]:
        assert to_multiset(table.scan(spec)) == to_multiset(expected_rows)
        assert len(table.scan(spec).inputFiles()) == expected_file_count
    with pytest.raises(PartitionSpecError):
        table.scan({"product": "a"})


def test_range_and_list_filters_prune_partitions(warehouse):
    days = [(2023, 12, 31), (2024, 1, 14), (2024, 1, 15)]
    days += [(2024, 2, 1), (2024, 2, 14), (2024, 2, 15)]
    table = create_populated_table(
        warehouse, LOGS, [("a", "b", "c", *day) for day in days]
    )
    partitions = table.partitions()
    assert [partition.values for partition in partitions] == days
    assert (
        len(table.scan().where(between(partitions[2], partitions[4])).inputFiles()) == 3
    )
    assert len(table.scan().where(before_partition(partitions[2])).inputFiles()) == 2
    selected_df = table.scan_partitions(partitions[1::2])
    assert to_multiset(selected_df.select("year", "month", "day")) == to_multiset(
        days[1::2]
    )


def test_append_adds_partition_values_and_preserves_existing_files(warehouse):
    table = create_populated_table(warehouse, SALES, ROWS)
    mtimes = get_data_file_mtimes(table)
    batch_df = create_df(warehouse.spark, SALES, FEBRUARY).select(
        "sale_date", "amount", "product", "id"
    )
    for _ in range(2):
        load_partition(table, batch_df, "year=2024,month=01")
    assert to_multiset(table.scan()) == to_multiset(
        ROWS + [(1, "", -2.0, "2024-02-01", 2024, 1)] * 2
    )
    assert mtimes.items() <= get_data_file_mtimes(table).items()


@pytest.mark.parametrize("storage_format", FORMATS)
def test_overwrite_is_idempotent_and_preserves_other_partitions(
    warehouse, storage_format
):
    table = create_populated_table(warehouse, SALES.stored_as(storage_format), ROWS)
    unaffected_mtimes = get_data_file_mtimes(table, "year=2023") | get_data_file_mtimes(
        table, "year=2024/month=2"
    )
    batch_df = create_df(warehouse.spark, SALES, JANUARY[:1])
    for _ in range(2):
        load_partition(table, batch_df, "year=2024,month=1", overwrite=True)
        assert to_multiset(table.scan()) == to_multiset(
            JANUARY[:1] + FEBRUARY + LAST_JANUARY
        )

    table.overwrite(batch_df.limit(0))
    assert table.scan().count() == 3
    load_partition(table, batch_df.limit(0), "year=2024,month=1", overwrite=True)
    assert to_multiset(table.scan()) == to_multiset(FEBRUARY + LAST_JANUARY)
    assert "year=2024/month=1" in names(table.partitions())
    assert get_data_file_mtimes(table) == unaffected_mtimes


@pytest.mark.parametrize("overwrite", [False, True])
@pytest.mark.parametrize("month", [1, 7])
def test_task_failure_during_load_leaves_table_unchanged(warehouse, overwrite, month):
    table = create_populated_table(warehouse, SALES, ROWS)
    partitions = table.partitions()
    failing_df = inject_task_failure(
        create_df(warehouse.spark, SALES, ROWS), col("id") == 9
    )
    with pytest.raises(PySparkException):
        spec = {"year": 2024, "month": month}
        load_partition(
            table, failing_df, spec, overwrite=overwrite, create_partition=True
        )
    table.refresh()
    assert to_multiset(table.scan()) == to_multiset(ROWS)
    assert table.partitions() == partitions


def test_append_discards_uncommitted_files_from_killed_job(warehouse):
    table = create_populated_table(warehouse, SALES, FEBRUARY)
    root, (file,) = local(table.location), get_data_file_mtimes(table)
    orphan_file = (
        root / "_temporary/0/task_1_0000_m_000000/year=2024/month=2/part-left.parquet"
    )
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes((root / file).read_bytes())
    table.append(create_df(warehouse.spark, SALES, JANUARY))
    assert to_multiset(table.scan()) == to_multiset(JANUARY + FEBRUARY)
    assert not (root / "_temporary").exists()


def test_add_partitions_skips_or_rejects_existing_partitions(warehouse):
    table = create_populated_table(warehouse, SALES, JANUARY)
    specs = ["year=2024,month=1", "year=2024,month=04", "year=2024,month=4"]
    with pytest.raises(PartitionExistsError):
        table.add_partitions(specs, if_not_exists=False)
    assert names(table.add_partitions(specs)) == ["year=2024/month=4"]
    assert table.add_partitions(specs) == []
    assert list(table.row_counts(table.partitions()).values()) == [3, 0]


@pytest.mark.parametrize("storage_format", FORMATS)
def test_added_columns_are_null_for_existing_rows(warehouse, storage_format):
    table = create_populated_table(
        warehouse, define_table("a int", "p int", storage_format), [(1, 1)]
    )
    mtimes = get_data_file_mtimes(table)
    table.add_columns("b string")
    table.append(create_df(warehouse.spark, table.definition, [(2, "x", 1)]))
    assert to_multiset(warehouse.table("t").scan()) == to_multiset(
        [(1, None, 1), (2, "x", 1)]
    )
    assert mtimes.items() <= get_data_file_mtimes(table).items()
    with pytest.raises(DefinitionError):
        table.add_columns("p int")


def test_sql_resolves_declared_columns_and_prunes_partitions(spark, warehouse):
    create_populated_table(warehouse, SALES, ROWS, "shop.sales")
    log_rows = [("1", "a", "INFO", 2024, 1, 1), ("2", "a", "X", 2024, 2, 1)]
    create_populated_table(warehouse, LOGS, log_rows, "shop.logs")
    result_df = warehouse.sql(
        "SELECT level, sum(amount) FROM sales s JOIN logs l ON product = message "
        "WHERE s.year = 2024 AND s.month = :month AND l.month = :month GROUP BY level",
        "shop",
        month=1,
    )
    assert len(partition_filters(result_df)) == len(result_df.inputFiles()) == 2
    assert collect_tuples(result_df) == [("INFO", 3.0)]
    assert (
        spark.catalog.currentDatabase() == "default"
        and not spark.catalog.tableExists("logs")
    )


def test_sql_manages_text_table_partitions(warehouse):
    warehouse.create_table("logs", LOGS)
    warehouse.sql("alter table logs add partition (year=2024, month=01, day=2)")
    assert collect_tuples(warehouse.sql("SHOW PARTITIONS logs")) == [
        ("year=2024/month=1/day=2",)
    ]
    warehouse.sql("DROP TABLE logs")
    assert warehouse.tables() == []


def test_overwrite_of_sql_created_table_preserves_other_partitions(warehouse):
    warehouse.create_table("first", SALES)
    warehouse.sql("CREATE TABLE plain (a int, p int) USING parquet PARTITIONED BY (p)")
    table = warehouse.table("plain")
    for expected_count in (2, 4):
        warehouse.sql("INSERT INTO plain VALUES (1, 1), (2, 2)")
        assert table.scan().count() == expected_count
    table.overwrite(create_df(warehouse.spark, table.definition, [(3, 2)]))
    assert to_multiset(table.scan()) == to_multiset([(1, 1), (1, 1), (3, 2)])
