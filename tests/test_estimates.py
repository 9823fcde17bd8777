"""Compare approximate aggregations with exact results."""

import math

import pytest
from pyspark.sql.functions import expr

from partwise.jobs import estimates, estimates_sql
from partwise.operators.sketches import estimated_quantiles, frequent_values
from partwise.operators.statistics import estimated_column_statistics
from partwise.runtime.frames import control_frame
from tests.helpers import assert_same_rows, run_duckdb_query, collect_tuples


def test_partition_statistics(spark, data_dir):
    exact = run_duckdb_query(
        data_dir, estimates_sql.EXACT_PARTITION_STATISTICS
    ).fetchall()
    estimated = sorted(
        collect_tuples(estimates.partition_stats_approx(spark, data_dir))
    )
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:5] == expected[:5]
        assert actual[5:] == pytest.approx(expected[5:], rel=0.04, abs=1)


def test_approx_distinct_handles_high_cardinality_nulls_and_empty_strings(spark):
    df = spark.range(400_000).selectExpr(
        "1 AS g", "id", "string(NULL) AS nothing", "'' AS blank"
    )
    stats = estimated_column_statistics(df, ["g"], ["id", "nothing", "blank"]).first()
    assert stats.id_distinct == pytest.approx(400_000, rel=0.04)
    assert (stats.nothing_distinct, stats.blank_distinct) == (0, 1)


def test_active_users(spark, data_dir):
    exact = run_duckdb_query(data_dir, estimates_sql.EXACT_ACTIVE_USERS).fetchall()
    estimated = sorted(collect_tuples(estimates.active_users_approx(spark, data_dir)))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[0] == expected[0]
        assert actual[1:] == pytest.approx(expected[1:], rel=0.04, abs=1)


def test_amount_quantiles(spark, data_dir):
    def nan_to_inf(value):
        return math.inf if math.isnan(value) else value

    monthly_amounts = run_duckdb_query(
        data_dir, estimates_sql.MONTHLY_AMOUNTS
    ).fetchall()
    estimated = sorted(
        collect_tuples(estimates.amount_quantiles_approx(spark, data_dir))
    )
    for actual, (*month, amounts) in zip(estimated, monthly_amounts, strict=True):
        values = sorted(nan_to_inf(amount) for amount in amounts if amount is not None)
        assert list(actual[:3]) == [*month, len(values)]
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            rank = math.ceil(quantile * len(values)) - 1
            assert (
                nan_to_inf(estimate) in values[max(rank - 1, 0) : rank + 2]
                if values
                else estimate is None
            )


def test_quantiles_rank_nan_above_infinity(spark):
    values = [math.nan] * 3 + [1.0] * 4 + [math.inf] * 3
    df = control_frame(spark, [(1, value) for value in values], "g int, v double")
    result_df = estimated_quantiles(df, ["g"], "v", {"a": 0.2, "b": 0.6, "c": 0.9})
    assert_same_rows(result_df.collect(), [(1, 10, 1.0, math.inf, math.nan)])


def test_hot_keys(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_duckdb_query(data_dir, estimates_sql.EXACT_KEY_COUNTS).fetchall()
    }
    estimated = collect_tuples(estimates.hot_keys_approx(spark, data_dir))
    keys = {row[:2] for row in estimated}
    assert len(keys) == len(estimated)
    assert keys >= {
        key for key, (count, total) in exact.items() if count >= total / 100
    }
    for *key, estimated_rows, total_rows in estimated:
        count, total = exact[tuple(key)]
        assert total_rows == total and count >= 0.008 * total
        assert abs(estimated_rows - count) <= 0.001 * total


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = expr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id >= 400000 THEN -2 ELSE id END"
    )
    df = spark.range(600_000, numPartitions=12).select(value_expr.alias("v"))
    actual = {
        row.value: row.estimated_rows
        for row in frequent_values(df, "v", 0.01).collect()
    }
    assert actual == pytest.approx({-1: 6000, -2: 198_000}, abs=600)
