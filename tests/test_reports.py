"""Tests for report sort order and edge cases, using inputs small enough to verify by hand."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from partwise.reports import audits, deliveries, events, logs, networks, sales
from partwise.runtime.frames import control_frame
from partwise.shop import EVENTS, LOGS, SALES
from tests.helpers import to_multiset, create_delivery, create_df, collect_tuples

SALES_ROWS = [
    (4, "Kettle", 30.0, "2024-02-01", 2024, 2),
    (2, "Lamp", 12.25, "2024-01-16", 2024, 1),
    (None, "Lamp", None, "2024-02-17", 2024, 1),
    (1, "Mug", 4.5, "2024-01-15", 2024, 1),
    (3, "Lamp", 17.75, "2023-12-31", 2023, 12),
    (5, None, None, None, 2024, 10),
]


def test_monthly_sales_are_sorted_chronologically(spark):
    assert collect_tuples(sales.monthly_sales(create_df(spark, SALES, SALES_ROWS))) == [
        (2023, 12, 1, 17.75),
        (2024, 1, 3, 16.75),
        (2024, 2, 1, 30.0),
        (2024, 10, 1, None),
    ]


def test_product_summary_is_sorted_by_total_then_name_with_nulls_last(spark):
    assert collect_tuples(
        sales.product_summary(create_df(spark, SALES, SALES_ROWS))
    ) == [
        ("Kettle", 1, 30.0, 30.0),
        ("Lamp", 3, 30.0, 15.0),
        ("Mug", 1, 4.5, 4.5),
        (None, 1, None, None),
    ]


def test_sales_detail_is_sorted_by_id(spark):
    detail_df = sales.sales_detail(create_df(spark, SALES, SALES_ROWS), 2024, 1)
    assert [row.id for row in detail_df.collect()] == [None, 1, 2]


def test_event_timeline_is_sorted_by_raw_timestamp(spark):
    timestamps = [1705305600000, 1705305660, None, -1]
    rows = [
        (user, None, None, timestamp, "d") for user, timestamp in enumerate(timestamps)
    ]
    timeline = events.event_timeline(create_df(spark, EVENTS, rows)).collect()
    assert [(row.user_id, row.event_time) for row in timeline] == [
        (2, None),
        (3, "1969-12-31 23:59:59"),
        (1, "2024-01-15 08:01:00"),
        (0, None),
    ]


def test_product_ranking_treats_totals_equal_to_the_cent_as_ties(spark):
    amounts = [("b", 0.1), ("b", 0.2), ("a", 0.3), (None, 9.0), ("c", 0.01)]
    sales_df = create_df(spark, SALES, [(1, *sale, None, 2024, 1) for sale in amounts])
    top_products_df = sales.top_products_per_month(sales_df, top=2).select(
        "position", "product"
    )
    assert to_multiset(top_products_df) == to_multiset([(1, "a"), (2, "b")])


def test_ratios_are_null_when_denominator_is_below_half_a_cent(spark):
    amounts = {1: 0.004, 2: 0.005, 3: 0.01}
    sales_df = create_df(
        spark, SALES, [(1, "a", amounts[month], None, 2024, month) for month in amounts]
    )
    assert dict(
        collect_tuples(sales.product_growth(sales_df).select("month", "month_ratio"))
    ) == {
        1: None,
        2: None,
        3: 2.0,
    }
    shares_df = sales.top_products_per_month(sales_df).select("month", "month_share")
    assert dict(collect_tuples(shares_df)) == {1: None, 2: 1.0, 3: 1.0}


def test_accounts_are_linked_only_by_shared_non_empty_ips(spark):
    user_ips = [(1, ""), (2, ""), (3, "4"), (4, "x"), (5, "x"), (5, "y"), (-6, "y")]
    logins = [(user, "login", f'{{"ip":"{ip}"}}', None, "d") for user, ip in user_ips]
    assert to_multiset(
        networks.linked_accounts(create_df(spark, EVENTS, logins))
    ) == to_multiset([(3, 3, 1), (4, -6, 3), (5, -6, 3), (-6, -6, 3)])


def test_funnel_requires_strictly_increasing_same_day_timestamps(spark):
    timestamps_by_user = {
        1: [1, 2, 3, 4],
        2: [1, 2, 2, 4],
        3: [5, 2, 6, 7],
        4: range(86_397, 86_401),
    }
    rows = [
        (user, stage, None, timestamp, "d")
        for user, timestamps in timestamps_by_user.items()
        for stage, timestamp in zip(events.FUNNEL_STAGES, timestamps, strict=True)
    ]
    assert collect_tuples(events.funnel(create_df(spark, EVENTS, rows * 2))) == [
        ("1970-01-01", 4, 3, 2, 1)
    ]


def test_error_rate_of_exactly_twice_baseline_is_not_a_spike(spark):
    def get_spike_days(day_8_error_count):
        counts_by_day = {1: (1, 10), 8: (day_8_error_count, 15), 16: (1, 1)}
        rows = [
            (None, None, "ERROR" if i < error_count else "INFO", 2024, 1, day)
            for day, (error_count, record_count) in counts_by_day.items()
            for i in range(record_count)
        ]
        report_df = logs.error_spikes(create_df(spark, LOGS, rows))
        return [row.day for row in report_df.collect() if row.is_spike]

    assert (get_spike_days(3), get_spike_days(4)) == ([], [8])


def test_row_count_of_exactly_half_median_is_not_low_volume(spark):
    days = [datetime.date(2024, 1, day) for day in range(1, 9)]
    counts_df = control_frame(
        spark, zip(days[1:], [4, 5, 9, 11, 50, 60, 1]), "day date, count long"
    )
    report_rows = sorted(
        collect_tuples(audits.partition_gaps({"t": counts_df}, days[0], days[6]))
    )
    assert [row[-1] for row in report_rows] == [
        "missing",
        "thin",
        "ok",
        "ok",
        "ok",
        "ok",
        "ok",
    ]


def test_checksum_collision_does_not_mark_files_as_duplicates(spark, monkeypatch):
    original_checksum = deliveries.multiset_checksum
    monkeypatch.setattr(
        deliveries,
        "multiset_checksum",
        lambda columns, seed: (
            original_checksum(columns, seed) if seed else F.max(lit(0))
        ),
    )
    delivery = create_delivery(
        spark, "logs", ["a", "a", "b"], ["a", "b", "b"], ["b", " ", "a", "a"]
    )
    report_df = deliveries.duplicate_files(delivery).select(
        "file_id", "original_file_id"
    )
    assert to_multiset(report_df) == to_multiset([(1, 1), (2, 2), (3, 1)])
