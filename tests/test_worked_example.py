"""End-to-end tests from file ingestion to sorted reports, on data small enough to check by hand."""

import pytest

from partwise import load_files
from partwise.operators.statistics import count_rows
from partwise.reports import events, sales
from partwise.shop import EVENTS, SALES
from tests.helpers import to_multiset, collect_tuples

# The three 2024 sales files from the example in FIXTURES.md, section 2, keyed by month.
SALES_FILES = {
    1: [
        "1,Product A,100.50,2024-01-15",
        "2,Product B,250.75,2024-01-16",
        "3,Product C,75.25,2024-01-17",
        "4,Product A,120.00,2024-01-18",
        "5,Product B,300.00,2024-01-19",
    ],
    2: [
        "6,Product C,85.50,2024-02-01",
        "7,Product A,110.25,2024-02-02",
        "8,Product B,275.00,2024-02-03",
        "9,Product C,90.75,2024-02-04",
        "10,Product A,135.50,2024-02-05",
    ],
    3: [
        "11,Product B,320.00,2024-03-01",
        "12,Product C,95.25,2024-03-02",
        "13,Product A,125.75,2024-03-03",
        "14,Product B,280.50,2024-03-04",
        "15,Product C,88.00,2024-03-05",
    ],
}

# The two event files from the same example, keyed by date. Events are a minute apart from 08:00 UTC.
EVENT_FILES = {
    "2024-01-15": [
        (1, "login", '{"ip":"192.168.1.100"}', 1705305600),
        (2, "click", '{"page":"home","element":"button"}', 1705305660),
        (3, "view", '{"page":"product","id":"123"}', 1705305720),
        (4, "logout", '{"session":"abc123"}', 1705305780),
    ],
    "2024-01-16": [
        (5, "login", '{"ip":"192.168.1.101"}', 1705392000),
        (6, "purchase", '{"product":"Product A","amount":100.50}', 1705392060),
        (7, "view", '{"page":"checkout"}', 1705392120),
        (8, "logout", '{"session":"def456"}', 1705392180),
    ],
}


def test_sales_reports_from_csv_files(warehouse, tmp_path):
    table = warehouse.create_table("sales", SALES)
    for month, lines in SALES_FILES.items():
        (tmp_path / "month.csv").write_text("\n".join(lines))
        load_files(
            warehouse,
            "sales",
            str(tmp_path / "month.csv"),
            f"year=2024,month={month:02d}",
        )

    assert collect_tuples(sales.monthly_sales(table.scan())) == [
        (2024, 1, 5, 846.50),
        (2024, 2, 5, 697.00),
        (2024, 3, 5, 909.50),
    ]
    assert collect_tuples(sales.product_summary(table.scan())) == [
        ("Product B", 5, 1426.25, 285.25),
        ("Product A", 5, 592.00, pytest.approx(118.40)),
        ("Product C", 5, 434.75, pytest.approx(86.95)),
    ]
    assert to_multiset(
        sales.product_sales_in_month(table.scan(), 2024, 1)
    ) == to_multiset(
        [("Product A", 220.50), ("Product B", 550.75), ("Product C", 75.25)]
    )
    detail_rows = collect_tuples(sales.sales_detail(table.scan(), 2024, 1))
    assert [row[0] for row in detail_rows] == [1, 2, 3, 4, 5]
    assert detail_rows[-1] == (5, "Product B", 300.0, "2024-01-19")
    assert collect_tuples(count_rows(table, "year=2024,month=1")) == [(5,)]


def test_event_timeline_from_csv_files(warehouse, tmp_path):
    table = warehouse.create_table("events", EVENTS)
    for date, rows in EVENT_FILES.items():
        (tmp_path / "day.csv").write_text(
            "\n".join(",".join(map(str, row)) for row in reversed(rows))
        )
        load_files(warehouse, "events", str(tmp_path / "day.csv"), f"date='{date}'")

    assert collect_tuples(events.event_timeline(table.scan())) == [
        (*row[:3], f"{date} 08:0{minute}:00", date)
        for date, rows in EVENT_FILES.items()
        for minute, row in enumerate(rows)
    ]
