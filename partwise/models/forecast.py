"""Forecast daily sales counts per product.

Most products have sales too sparse to model individually. Weekly seasonality and trend are fitted
once on shop-wide totals, and that curve is allocated top-down by each product's recent sales share.

The full history is used, with a reliability weight per day that decreases smoothly for outages,
days with mostly missing data, and spikes.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    exp,
    greatest,
    lit,
    log,
    posexplode,
    when,
)

from partwise.functions.times import parse_iso_date
from partwise.runtime.frames import collect_control, control_frame
from partwise.runtime.scratch import materialize

_REWEIGHTING_ITERATIONS = 5


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast hyperparameters. Half-lives, in days, set the exponential decay of past data.

    The slope is halved if the weighted standard deviation of the history's dates is ``trend_days``,
    or if daily growth relative to the level is ``steep_growth``. Counts beyond
    ``outlier_deviations`` are heavily down-weighted, with ``shop_noise`` and ``product_noise`` as
    the natural variation in demand. ``outage_chance`` is the prior probability of a run of
    unrecorded days, and a day with ``trickle_share`` of typical sales gets half weight as a partial
    outage. ``idle_days`` is a prior of zero-sales days for each product, which takes effect once
    the weight of its history has decayed.
    """

    level_half_life: float = 14
    share_half_life: float = 90
    trend_half_life: float = 180
    trend_days: float = 20
    outlier_deviations: float = 3
    steep_growth: float = 0.003
    shop_noise: float = 0.25
    product_noise: float = 0.5
    outage_chance: float = 1e-3
    trickle_share: float = 0.1
    idle_days: float = 0.01


@dataclass(frozen=True)
class DemandCurve:
    """Expected shop-wide daily sales, by day offset from the start of the forecast."""

    weekday_factors: np.ndarray
    level: float
    slope: float

    @classmethod
    def fit(
        cls,
        days: np.ndarray,
        sales: np.ndarray,
        reliability: np.ndarray,
        settings: ForecastSettings,
    ) -> DemandCurve:
        """Fit weekday factors, then a long-term linear trend anchored at the recent level."""
        # Compare each day with its centered 7-day mean. One pseudo-day keeps rare weekdays near 1.
        rolling_weight, rolling_sales = (
            np.convolve(series, np.ones(7))[3:-3]
            for series in (reliability, reliability * sales)
        )
        weights = reliability * (rolling_weight / 7) ** 4
        pseudocount = np.average(sales, weights=reliability)
        observed, expected = (
            np.bincount(days % 7, weights * series, 7)
            for series in (sales, rolling_sales / rolling_weight)
        )
        factors = (observed + pseudocount) / (expected + pseudocount)
        deseasonalized = sales / factors[days % 7]

        def ewma(values: np.ndarray, half_life: float) -> float:
            log_weights = np.log2(reliability) + days / half_life
            return np.average(values, weights=2 ** (log_weights - log_weights.max()))

        centered_days = days - ewma(days, settings.trend_half_life)
        regularized_variance = (
            ewma(centered_days**2, settings.trend_half_life) + settings.trend_days**2
        )
        slope = (
            ewma(centered_days * deseasonalized, settings.trend_half_life)
            / regularized_variance
        )
        anchor_day, level = (
            ewma(values, settings.level_half_life) for values in (days, deseasonalized)
        )
        # Dampen very steep slopes, which are more likely a past level shift than an ongoing trend.
        slope *= level**2 / (level**2 + (slope / settings.steep_growth) ** 2 or 1)
        return cls(factors, level - slope * anchor_day, slope)

    def at(self, days: np.ndarray) -> np.ndarray:
        return (
            np.maximum(self.level + self.slope * days, 0)
            * self.weekday_factors[days % 7]
        )


def forecast_daily_sales(
    sales: DataFrame,
    year: int,
    month: int,
    min_history: int = 30,
    settings: ForecastSettings | None = None,
) -> DataFrame:
    """Forecast each day of a month for products with at least ``min_history`` prior sales.

    Only sales dated before the month are used for training. The output includes ``actual_count``
    and ``baseline_count`` (the previous month's daily mean) for comparison with ``forecast_count``.
    """
    settings = settings or ForecastSettings()
    start = datetime.date(year, month, 1)
    horizon = np.arange(((start + datetime.timedelta(31)).replace(day=1) - start).days)
    baseline_days = (start - datetime.timedelta(1)).day
    day, sales_count = col("day"), col("count")

    daily_df = materialize(
        sales.where(col("product").isNotNull())
        .groupBy(
            "product",
            datediff(parse_iso_date(col("sale_date")), lit(start)).alias("day"),
        )
        .count()
    )
    history_df = daily_df.where(day < 0)
    curve, day_weights = _fit_shop_demand(
        dict(collect_control(history_df.groupBy("day").sum("count"), "days")), settings
    )
    weights_df = control_frame(
        sales.sparkSession, day_weights.items(), "day int, weight double"
    )
    products_df = (
        history_df.join(broadcast(weights_df), "day")
        .withColumn("usual", _dampen_outliers(settings))
        .groupBy("product")
        .agg(
            F.sum(sales_count).alias("history"),
            F.sum(col("usual") * col("weight")).alias("share"),
            (
                F.sum(when(day >= -baseline_days, sales_count).otherwise(0))
                / baseline_days
            ).alias("mean"),
        )
        .where(col("history") >= min_history)
    )
    return (
        products_df.select(
            "*", posexplode(lit(curve.at(horizon).tolist())).alias("day", "demand")
        )
        .join(
            daily_df.where(day.between(0, len(horizon) - 1)), ["product", "day"], "left"
        )
        .select(
            "product",
            date_add(lit(start), day).cast("string").alias("sale_date"),
            (col("share") * col("demand")).alias("forecast_count"),
            coalesce(sales_count, lit(0)).alias("actual_count"),
            col("mean").alias("baseline_count"),
        )
    )


def _fit_shop_demand(
    daily_totals: dict[int, int], settings: ForecastSettings
) -> tuple[DemandCurve, dict[int, float]]:
    """Return the shop-wide demand curve and the per-day weights used to compute product shares.

    A share is the product's weighted sales divided by the shop's, using the same weights in both
    sums. The input has one entry per calendar day, so its size is bounded.
    """
    if not daily_totals:
        return DemandCurve(np.ones(7), 0.0, 0.0), {}
    sale_days, counts = np.array(sorted(daily_totals.items())).T
    days = np.arange(sale_days[0], 0)
    sale_indices = sale_days - sale_days[0]
    sales = np.bincount(sale_indices, counts, len(days))

    # A gap is zero demand or an outage. The longer it is for the usual rate, the likelier an outage.
    gaps = np.diff(sale_days, append=0)
    rates = counts / np.diff(sale_days, prepend=sale_days[0] - 1)
    median_rate = np.median(rates)
    zero_sales_prob = np.repeat(np.exp(-median_rate * (gaps - 1)), gaps)
    recorded_prob = zero_sales_prob / (zero_sales_prob + settings.outage_chance)
    recorded_prob[sale_indices] = 1 / (
        1 + (settings.trickle_share * median_rate / counts) ** 4
    )

    # Initialize at the latest level so a level shift down-weights the days before it, not after.
    recency_weights = recorded_prob[sale_indices] * 2 ** (
        (sale_days - sale_days[-1]) / settings.level_half_life
    )
    expected = np.full(
        len(days),
        np.quantile(rates, 0.5, weights=recency_weights, method="inverted_cdf"),
    )
    for _ in range(_REWEIGHTING_ITERATIONS):
        variance = 1 / (expected + 1) + settings.shop_noise**2
        squared_z_scores = np.log((sales + 1) / (expected + 1)) ** 2 / variance
        reliability = (
            recorded_prob * _robust_weight(squared_z_scores, settings)
            + np.finfo(float).tiny ** 0.5
        )
        curve = DemandCurve.fit(days, sales, reliability, settings)
        expected = curve.at(days)

    weights = reliability * 2 ** (days / settings.share_half_life)
    weights /= weights @ sales + settings.idle_days * median_rate
    return curve, dict(
        zip(sale_days.tolist(), weights[sale_indices].tolist(), strict=True)
    )


def _dampen_outliers(settings: ForecastSettings) -> Column:
    """Shrink spikes in daily counts toward the product's weighted geometric mean.

    Each window partition has one row per day for a product, regardless of its sales volume.
    """
    sales_count = col("count")
    product_window = Window.partitionBy("product")
    weight = col("weight") + 1e-12
    geo_mean = exp(
        F.sum(weight * log(sales_count)).over(product_window)
        / F.sum(weight).over(product_window)
    )
    variance = 1 / geo_mean + settings.product_noise**2
    squared_z_scores = log(greatest(sales_count / geo_mean, lit(1))) ** 2 / variance
    return geo_mean + (sales_count - geo_mean) * _robust_weight(
        squared_z_scores, settings
    )


def _robust_weight(squared_z_scores: Column | np.ndarray, settings: ForecastSettings):
    """Return a weight that falls smoothly from about 1 for inliers to about 0 for outliers."""
    return 0.5 ** ((squared_z_scores / settings.outlier_deviations**2) ** 2)
