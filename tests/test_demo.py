"""Tests for the tables and reports that the demo writes."""

import pyarrow.parquet as pq

from partwise.demo import run_demo
from partwise.jobs.inputs import read_delivery
from partwise.runtime.scratch import shared_folder
from tests.helpers import assert_same_rows, local, collect_tuples


def column(folder, column_name):
    """Read a column's values from a report's Parquet part files, in file name order."""
    files = sorted(folder.glob("part-*"))
    return [
        value
        for file in files
        for value in pq.read_table(file)[column_name].to_pylist()
    ]


def test_demo_writes_sorted_reports_and_can_be_rerun(
    spark, warehouse, data_root, tmp_path
):
    input_data = read_delivery(spark, data_root / "sf0.001")
    initial_scratch_dirs = set(local(shared_folder(spark)).iterdir())
    first_run_rows = collect_tuples(
        run_demo(warehouse, input_data, str(tmp_path), 2024, 1)
    )
    second_run_rows = collect_tuples(
        run_demo(warehouse, input_data, str(tmp_path), 2024, 1)
    )
    assert_same_rows(first_run_rows, second_run_rows)
    assert set(local(shared_folder(spark)).iterdir()) == initial_scratch_dirs
    reports_dir = tmp_path / "run-2"

    formats = [table.definition.storage_format for table in warehouse.tables("demo_db")]
    assert formats == ["parquet", "orc"]
    assert column(reports_dir / "sales_columns", "column_name")[-2:] == [
        "year",
        "month",
    ]

    months = list(
        zip(
            *(column(reports_dir / "monthly_sales", name) for name in ("year", "month"))
        )
    )
    assert months == sorted(months)
    for report, sort_column, descending in [
        ("product_summary", "total_amount", True),
        ("sales_detail", "id", False),
        ("event_timeline", "event_time", False),
    ]:
        values = [
            value
            for value in column(reports_dir / report, sort_column)
            if value is not None
        ]
        assert values and values == sorted(values, reverse=descending)
