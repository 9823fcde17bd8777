"""Tests for reading and exporting delimited files. The malformed records are synthetic."""

import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from partwise import read_delimited
from partwise.errors import SourceNotFoundError
from partwise.jobs.inputs import read_delivery
from partwise.runtime.frames import control_frame
from partwise.runtime.scratch import shared_folder
from partwise.shop import EVENTS, FEED_DEFINITIONS, SALES
from partwise.sources.export import export_text_partitions
from partwise.sources.layouts import RecordLayout, MalformedRecordPolicy
from tests.helpers import to_multiset, create_df, local, collect_tuples

FIELD_VALUES = [
    "",
    " ",
    "1",
    "-07",
    "2.50",
    "1.",
    " 1",
    "1e3",
    "x",
    '"a',
    "é",
    "9" * 18,
    "9" * 19,
]
NUMBER_PARSERS = {
    "bigint": (r"-?[0-9]{1,18}", int),
    "double": (r"-?[0-9]{1,18}(\.[0-9]+)?", float),
}


def reference_parse_line(line, definition):
    fields = line.split(",")
    column_count = len(definition.columns)
    if definition.free_text_column and len(fields) > column_count:
        start = definition.column_names.index(definition.free_text_column)
        end = start + len(fields) - column_count + 1
        fields[start:end] = [",".join(fields[start:end])]
    parse_error = {-1: "too_few_fields", 1: "too_many_fields"}.get(
        (len(fields) > column_count) - (len(fields) < column_count)
    )
    values = []
    for column, text in zip(definition.columns, fields + [""] * column_count):
        pattern, convert = NUMBER_PARSERS.get(column.type, (".+", str))
        values.append(convert(text) if re.fullmatch(pattern, text) else None)
        if text and values[-1] is None:
            parse_error = parse_error or "bad_number"
    return (*values, parse_error)


@pytest.mark.parametrize("feed", FEED_DEFINITIONS)
@given(
    st.lists(
        st.lists(st.sampled_from(FIELD_VALUES), max_size=6).map(",".join), min_size=200
    )
)
def test_record_layouts_match_reference_parser(spark, feed, lines):
    definition = FEED_DEFINITIONS[feed]
    layout = RecordLayout.of(definition)
    df = control_frame(spark, zip(lines), "line string")
    df = df.withColumn("fault", layout.fault(col("line")))
    expected = [
        reference_parse_line(line, definition) for line in lines if line.strip(" ")
    ]
    assert (
        collect_tuples(layout.parse(df, MalformedRecordPolicy.KEEP_WITH_NULLS))
        == expected
    )
    assert collect_tuples(layout.parse(df, MalformedRecordPolicy.SKIP)) == [
        row for row in expected if not row[-1]
    ]


def test_reads_files_directories_and_globs(spark, tmp_path):
    (tmp_path / "year=1").mkdir()
    (tmp_path / "a [1].csv").write_bytes("\ufeff1;x\r\n\r\n2;y".encode())
    (tmp_path / "year=1" / "b.txt").write_text("3;z\n")

    def read_rows(path):
        return sorted(
            collect_tuples(
                read_delimited(spark, str(path), "n int, s string", separator=";")
            )
        )

    assert (
        read_rows(tmp_path / "a [1].csv")
        == read_rows(tmp_path / "*.csv")
        == [(1, "x"), (2, "y")]
    )
    assert read_rows(tmp_path) == [(1, "x"), (2, "y"), (3, "z")]
    with pytest.raises(SourceNotFoundError):
        read_rows(tmp_path / "absent")


@pytest.mark.parametrize(
    "line, kept",
    [
        ("x,2024-01-01", (None, "2024-01-01")),
        ("3000000000,", (None, None)),
        ("1,someday", (1, None)),
        ("1", (1, None)),
        ("1,,extra", (1, None)),
    ],
)
def test_malformed_records_raise_on_count_unless_kept_with_nulls(
    spark, tmp_path, line, kept
):
    (tmp_path / "f").write_text(line)
    with pytest.raises(PySparkException, match="malformed record"):
        read_delimited(spark, str(tmp_path), "n int, d date").count()
    df = read_delimited(spark, str(tmp_path), "n int, d date", on_malformed="null")
    assert collect_tuples(df.select("n", col("d").cast("string"))) == [kept]


@pytest.mark.parametrize(
    "free, expected",
    [
        ("a", ("1|2|3", "4", "5")),
        ("line", ("1", "2|3|4", "5")),
        ("c", ("1", "2", "3|4|5")),
    ],
)
def test_free_text_column_keeps_extra_separators_in_any_position(
    spark, tmp_path, free, expected
):
    (tmp_path / "f").write_text("1|2|3|4|5")
    schema = "a string, line string, c string"
    df = read_delimited(
        spark, str(tmp_path), schema, separator="|", free_text_column=free
    )
    assert collect_tuples(df) == [expected]


def test_staged_text_files_match_source_and_are_cleaned_up(spark, data_dir):
    delivery = read_delivery(spark, data_dir)
    shared_dir = local(shared_folder(spark))
    initial_entries = set(shared_dir.iterdir())
    with delivery.as_text_files() as files:
        assert to_multiset(files.lines().where("line <> ''")) == to_multiset(
            delivery.lines().where("line <> ''")
        )
    assert set(shared_dir.iterdir()) == initial_entries


def test_export_round_trips_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    valid_rows = [(1, "view", '{"a":1,"b":2}', 5, "d1"), (None, None, None, None, "d1")]
    invalid_rows = [
        (1, "a,b", "x", 1, "d1"),
        (1, "a", "x\ny", 1, "d1"),
        (1, "a", "x", 1, ""),
    ]
    export_args = (
        create_df(spark, EVENTS, valid_rows + invalid_rows),
        EVENTS,
        f"{tmp_path}/out",
        f"{tmp_path}/refused",
    )
    export_text_partitions(*export_args)

    schema = "user_id bigint, event_type string, event_data string, timestamp bigint"
    reloaded_df = read_delimited(
        spark, f"{tmp_path}/out/date=d1", schema, free_text_column="event_data"
    )
    assert to_multiset(reloaded_df) == to_multiset([row[:4] for row in valid_rows])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/refused")) == to_multiset(
        invalid_rows
    )
    with pytest.raises(FileExistsError):
        export_text_partitions(*export_args)


def test_exported_amounts_do_not_use_scientific_notation(spark, tmp_path):
    amounts = [None, 0.1, 1e9, -1.25e-5, 1e30, 1e-30, math.inf]
    sales_df = create_df(
        spark, SALES, [(None, None, amount, None, 2024, 1) for amount in amounts]
    )
    lines_df = export_text_partitions(
        sales_df, SALES, f"{tmp_path}/out", f"{tmp_path}/refused"
    )
    exported_amounts = {row.line.strip(",") for row in lines_df.collect()}
    assert exported_amounts == {"", "0.1", "1000000000", "-0.0000125"}
    assert spark.read.parquet(f"{tmp_path}/refused").count() == 3
