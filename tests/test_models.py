"""Tests for model holdout performance, data leakage and output validity, including edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from partwise.jobs import predictions, predictions_sql
from partwise.models.forecast import forecast_daily_sales
from partwise.models.propensity import purchase_propensity
from partwise.models.segments import user_segments
from partwise.models.severity import SeverityModel
from partwise.runtime.frames import control_frame
from partwise.shop import EVENTS, SALES
from partwise.sources.datasets import read_dataset
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_tuples,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def compute_auc(scores_pdf):
    num_positives = scores_pdf.purchased.sum()
    num_negatives = (~scores_pdf.purchased).sum()
    rank_sum = scores_pdf.score.rank()[scores_pdf.purchased].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_forecast_rows_match_reference_sql(spark, data_dir):
    forecast_df = predictions.daily_sales_forecast(spark, data_dir)
    valid_df = forecast_df.where(col("forecast_count").between(0, 1e6))
    assert_matches_sql(
        valid_df.drop("forecast_count"), data_dir, predictions_sql.FORECAST_DAYS
    )


def test_forecast_outperforms_previous_month_mean(spark, large_dir):
    forecast_pdf = predictions.daily_sales_forecast(spark, large_dir).toPandas()
    squared_errors = (
        forecast_pdf[["forecast_count", "baseline_count"]].sub(
            forecast_pdf.actual_count, axis=0
        )
        ** 2
    )
    assert (
        squared_errors.forecast_count.sum() < 0.7 * squared_errors.baseline_count.sum()
    )


@pytest.mark.parametrize(
    "missing",
    [
        "sale_date BETWEEN '2023-11-01' AND '2023-12-29'",
        "sale_date BETWEEN '2023-11-01' AND '2023-12-31'",
        "sale_date BETWEEN '2023-12-01' AND '2024-01-31'",
        "year * 100 + month IN (202312, 202401)",
        "year = 2024 AND month = 2",
        "sale_date < '2024-01-01' AND id % 3 > 0",
        "sale_date >= '2024-01-01' AND id % 3 > 0",
    ],
)
def test_forecast_is_robust_to_data_gaps_and_level_shifts(spark, large_dir, missing):
    sales_df = read_dataset(spark, large_dir, "sales_data").where(f"NOT ({missing})")
    forecast_pdf = forecast_daily_sales(sales_df, 2024, 3).toPandas()
    squared_errors = (
        forecast_pdf[["forecast_count", "baseline_count"]].sub(
            forecast_pdf.actual_count, axis=0
        )
        ** 2
    )
    assert (
        squared_errors.forecast_count.sum() < 0.8 * squared_errors.baseline_count.sum()
    )


def test_forecast_has_no_leakage_from_holdout_month(spark, data_root):
    sales_df = read_dataset(spark, data_root / "sf0.01", "sales_data")
    with_holdout, without_holdout = (
        collect_tuples(forecast_daily_sales(df, 2024, 3).drop("actual_count"))
        for df in (sales_df, sales_df.where("sale_date < '2024-03-01'"))
    )
    assert_same_rows(with_holdout, without_holdout)


def test_forecast_is_zero_after_long_inactivity(spark):
    sales_df = create_df(spark, SALES, [(1, "p", 1.0, "0001-01-01", 1, 1)] * 30)
    counts = [
        row.forecast_count for row in forecast_daily_sales(sales_df, 2023, 2).collect()
    ]
    assert counts == pytest.approx([0] * 28, abs=1e-6)


def test_forecast_accounts_for_zero_sales_days(spark):
    sale_dates = [
        f"2023-{month:02d}-{day}"
        for month in range(1, 13)
        for day in ("05", "15", "25")
    ]
    sales_df = create_df(
        spark, SALES, [(1, "p", 1.0, date, 2023, 1) for date in sale_dates]
    )
    total = sum(
        row.forecast_count for row in forecast_daily_sales(sales_df, 2024, 1).collect()
    )
    assert total == pytest.approx(3, rel=0.25)


def test_forecast_is_robust_to_single_day_outlier(spark):
    baseline_rows = [
        (1, "p", 1.0, f"2024-01-{day:02d}", 2024, 1) for day in range(1, 32)
    ] * 2
    sales_df = create_df(
        spark, SALES, baseline_rows + [(1, "p", 1.0, "2024-01-20", 2024, 1)] * 5000
    )
    total = sum(
        row.forecast_count for row in forecast_daily_sales(sales_df, 2024, 2).collect()
    )
    assert total == pytest.approx(2 * 29, rel=0.3)


def test_propensity_rows_match_reference_sql(spark, data_dir):
    scored_df = predictions.purchase_propensity(spark, data_dir).where(
        col("score").between(0, 1)
    )
    assert_matches_sql(scored_df.drop("score"), data_dir, predictions_sql.SCORED_USERS)


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    scores_pdf = predictions.purchase_propensity(spark, large_dir).toPandas()
    assert compute_auc(scores_pdf) > 0.72
    assert scores_pdf.score.mean() == pytest.approx(
        scores_pdf.purchased.mean(), rel=0.25
    )


def test_propensity_fits_with_one_month_of_history(spark, large_dir):
    events_df = read_dataset(spark, large_dir, "user_events").where(
        "date >= '2024-02-01'"
    )
    scores_pdf = purchase_propensity(events_df, 2024, 3).toPandas()
    assert compute_auc(scores_pdf) > 0.72 and scores_pdf.score.min() > 0


def test_propensity_is_robust_to_old_outlier_event(spark, data_root):
    events_df = read_dataset(spark, data_root / "sf0.01", "user_events")
    outlier_df = create_df(
        spark,
        EVENTS,
        [(events_df.dropna().first().user_id, "view", None, None, "2020-01-01")],
    )
    baseline_mean, mean_with_outlier = (
        purchase_propensity(df, 2024, 3).agg(avg("score")).first()[0]
        for df in (events_df, events_df.union(outlier_df))
    )
    assert mean_with_outlier == pytest.approx(baseline_mean, rel=0.02)


def test_propensity_has_no_leakage_from_holdout_month(spark, data_root):
    events_df = read_dataset(spark, data_root / "sf0.01", "user_events")
    with_holdout, without_holdout = (
        collect_tuples(purchase_propensity(df, 2024, 3).drop("purchased"))
        for df in (events_df, events_df.where("date < '2024-03-01'"))
    )
    assert_same_rows(with_holdout, without_holdout)


def test_segment_features_and_cluster_quality(spark, data_dir):
    segments_df = predictions.user_segments(spark, data_dir)
    assert_matches_sql(
        segments_df.drop("segment"), data_dir, predictions_sql.USER_BEHAVIOUR
    )

    users_pdf = segments_df.toPandas()
    if len(users_pdf):
        features = np.column_stack(
            [np.log(users_pdf.event_count), users_pdf.filter(like="_share")]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(users_pdf.segment) == {0, 1, 2, 3}
        centroids = np.array(
            [
                features[users_pdf.segment == segment].mean(axis=0)
                for segment in range(4)
            ]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert ((features - centroids[users_pdf.segment]) ** 2).sum() < 0.5 * (
            features**2
        ).sum()
        assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() > 0.95


@pytest.mark.parametrize("types, used", [(["view"], 1), (["view", "click"], 2)])
def test_users_with_identical_features_share_a_segment(spark, types, used):
    events = [(user, types[user % len(types)], None, None, "d") for user in range(10)]
    assert (
        user_segments(create_df(spark, EVENTS, events))
        .select("segment")
        .distinct()
        .count()
        == used
    )


def test_fewer_users_than_segments(spark):
    user_event_types = [(1, "view"), (1, "click"), (1, "purchase"), (2, None)]
    events_df = create_df(
        spark, EVENTS, [(*event, None, None, "d") for event in user_event_types]
    )
    assert sorted(row.segment for row in user_segments(events_df).collect()) == [0, 1]


def test_severity_predictions_are_valid_and_consistent_per_message(spark, data_dir):
    predictions_df = predictions.log_level_classifier(spark, data_dir)
    valid_df = predictions_df.where(
        col("predicted_level").isin("DEBUG", "INFO", "WARN", "ERROR")
    )
    assert_matches_sql(
        valid_df.drop("predicted_level"), data_dir, predictions_sql.CLASSIFIED_LOGS
    )
    message_level_pairs = set(
        collect_tuples(predictions_df.select("message", "predicted_level"))
    )
    assert len(message_level_pairs) == len(dict(message_level_pairs))


def test_severity_is_accurate_on_holdout_month(spark, data_root):
    predictions_df = predictions.log_level_classifier(spark, data_root / "sf0.01")
    is_correct = (col("predicted_level") == col("known_level")).cast("double")
    accuracy = predictions_df.agg(avg(is_correct)).first()[0]
    assert accuracy > 0.85


@pytest.mark.parametrize(
    "training, expected",
    [
        ([], ["INFO", "INFO"]),
        ([("disk 1 failed", "WARN")], ["WARN", "WARN"]),
        ([("disk 1 failed", "ERROR"), ("cache 2 warm", "DEBUG")], ["ERROR", "DEBUG"]),
    ],
)
def test_severity_with_few_levels_and_long_messages(spark, training, expected):
    training_df = control_frame(spark, training, "message string, level string")
    model = SeverityModel.fit(training_df, "level")
    logs_df = control_frame(
        spark, [("0 " * 50_000 + "\nDisk failed",), ("warm",)], "message string"
    )
    assert [row.predicted_level for row in model.predict(logs_df).collect()] == expected
