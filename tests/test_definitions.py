"""Tests for table definitions and partition specs."""

import pytest
from pyspark.sql.types import StructType

from partwise import TableName, define_table
from partwise.errors import DefinitionError, PartitionSpecError
from partwise.shop import EVENTS, LOGS, SALES


def test_names_types_and_formats_are_lowercased():
    definition = define_table(
        " Id BIGINT ,price DECIMAL(10, 2),m MAP<string,int>", "D date", "ORC"
    )
    assert definition.storage_format == "orc"
    assert definition.describe() == [
        (1, "id", "bigint", False),
        (2, "price", "decimal(10, 2)", False),
        (3, "m", "map<string,int>", False),
        (4, "d", "date", True),
    ]


def test_accepts_struct_type_schema():
    schema = StructType().add("id", "long").add("name", "string")
    assert define_table(schema, "p int") == define_table(
        "id bigint, name string", "p int"
    )


@pytest.mark.parametrize(
    "columns, partition_by, storage_format",
    [
        (None, "p int", None),
        ("a int", "", None),
        ("a", "p int", None),
        ("a int,,b int", "p int", None),
        ("a int, A string", "p int", None),
        ("a int", "a int", None),
        ("a-b int", "p int", None),
        ("a int; drop table t", "p int", None),
        ("a int", "p array<int>", None),
        ("a int", "p int", "avro"),
    ],
)
def test_rejects_invalid_definitions(columns, partition_by, storage_format):
    with pytest.raises(DefinitionError):
        define_table(columns, partition_by, storage_format)


def test_bucket_and_free_text_columns_must_be_data_columns():
    with pytest.raises(DefinitionError):
        SALES.bucketed(4, "year")
    with pytest.raises(DefinitionError):
        define_table("a string", "p string", free_text_column="p")


def test_text_tables_cannot_be_bucketed():
    with pytest.raises(DefinitionError):
        LOGS.bucketed(4, "log_id")


def test_table_name_parsing():
    assert TableName.parse("Sales") == TableName.of("", "sales") == ("default", "sales")
    assert str(TableName.parse("A.B")) == "a.b"
    for invalid_name in ("", "a.b.c", "a b", "a`b", "é"):
        with pytest.raises(DefinitionError):
            TableName.parse(invalid_name)


@pytest.mark.parametrize(
    "spec",
    ["year=2024,month=1", " MONTH = '01' , Year=2024", {"month": "001", "year": 2024}],
)
def test_equivalent_specs_resolve_to_same_partition(spec):
    partition = SALES.partition(spec)
    assert (partition.name, partition.values) == ("year=2024/month=1", (2024, 1))
    assert SALES.partition(partition) == partition


def test_string_partition_values_are_preserved():
    assert EVENTS.partition("date=''a=b''").values == ("'a=b'",)
    assert EVENTS.partition({"date": " x,y "}).name == "date= x,y "


@pytest.mark.parametrize(
    "spec",
    [
        "year=2024",
        "2024/01",
        "year=2024,month=",
        "year=2024,month=''",
        "year=2024,month=jan",
        "year=2024,month=+1",
        "year=2024,month=١",
        "year=2024,month=1234567890",
        "year=2024,month=1,day=2",
        "year=2024,month=1,MONTH=1",
        {"year": 2024, "month": None},
        {"year": 2024, "month": True},
        {"year": 2024, "month": 1.5},
    ],
)
def test_rejects_invalid_partition_specs(spec):
    with pytest.raises(PartitionSpecError):
        SALES.partition(spec)


def test_partial_specs_allow_missing_keys_but_reject_unknown_keys():
    assert LOGS.partition("day=3,year=2024", partial=True).name == "year=2024/day=3"
    with pytest.raises(PartitionSpecError):
        LOGS.partition({"level": "INFO"}, partial=True)


def test_date_and_boolean_partition_values_are_validated(spark):
    definition = define_table("a int", "d date, b boolean")
    assert definition.partition("d=2024-02-29,b=TRUE").values == ("2024-02-29", "true")
    for spec in (
        "d=2023-02-29,b=true",
        "d=20240101,b=true",
        "d=2024-01-01,b=1",
        "d=2024,b=true",
    ):
        with pytest.raises(PartitionSpecError):
            definition.partition(spec)
