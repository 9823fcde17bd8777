"""Model training jobs. Prediction jobs hold out the latest month for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from partwise import shop
from partwise.catalog.partitions import before_partition
from partwise.functions.text import log_level
from partwise.models import forecast, propensity, segments
from partwise.models.severity import SeverityModel
from partwise.sources.datasets import read_dataset

HOLDOUT_MONTH = {"year": 2024, "month": 3}


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales counts in the holdout month for products with enough history."""
    sales = read_dataset(spark, data_dir, "sales_data")
    return forecast.forecast_daily_sales(sales, **HOLDOUT_MONTH)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each existing user's purchase propensity for the holdout month."""
    events = read_dataset(spark, data_dir, "user_events")
    return propensity.purchase_propensity(events, **HOLDOUT_MONTH)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four behavioural segments."""
    return segments.user_segments(read_dataset(spark, data_dir, "user_events"))


def log_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older labelled messages and predict log levels for holdout and unlabelled ones."""
    logs = (
        read_dataset(spark, data_dir, "app_logs")
        .where(col("message").isNotNull())
        .withColumn("known_level", log_level(col("level")))
        .drop("level")
    )
    is_before_holdout = before_partition(
        shop.LOGS.partition(HOLDOUT_MONTH, partial=True)
    )
    is_training_row = is_before_holdout & col("known_level").isNotNull()
    model = SeverityModel.fit(logs.where(is_training_row), "known_level")
    return model.predict(logs.where(~is_training_row))
