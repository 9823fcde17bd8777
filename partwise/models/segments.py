"""Behavioural user segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from partwise.reports.events import is_type
from partwise.runtime.scratch import materialize
from partwise.runtime.session import map_concurrently

SHARE_TYPES = ("view", "click", "purchase")

# k-means can converge on an outlier, so it runs once per seed and the lowest-cost model is used.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 20
TOLERANCE = 0.02

# A standard deviation below this is treated as rounding error in a constant feature.
MIN_DEVIATION = 1e-12


def user_segments(events: DataFrame, segments: int = 4) -> DataFrame:
    """Return each user's event count, event type shares and zero-based ``segment``.

    The features are the log event count and the event type shares, each standardised.
    """
    users_df = materialize(
        events.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            *(
                (count_if(is_type(name)) / count("*")).alias(f"{name}_share")
                for name in SHARE_TYPES
            ),
        )
    )
    features = [log("event_count"), *(col(f"{name}_share") for name in SHARE_TYPES)]
    stats = users_df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev and stddev > MIN_DEVIATION
    ]
    if not scaled_features:
        return users_df.withColumn("segment", lit(0))
    features_df = users_df.withColumn(
        "features", array_to_vector(array(scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than segments.
        estimator = KMeans(
            k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
        )
        return estimator.setPredictionCol("segment").fit(features_df)

    models = map_concurrently(events.sparkSession, fit, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
