"""Predict a log record's level from its message, using naive Bayes on hashed word features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
)

from partwise.runtime.scratch import materialize, temporary_folder

# Words are hashed into this many features, so the model's size doesn't depend on the vocabulary.
FEATURE_COUNT = 2**15
SMOOTHING = 0.01

# Fallback prediction when there is no training data.
DEFAULT_LEVEL = "INFO"


@dataclass(frozen=True)
class SeverityModel:
    """A log level model. ``levels`` is in label order; with one level, ``classifier`` is None."""

    levels: Sequence[str]
    classifier: NaiveBayesModel | None

    @classmethod
    def fit(cls, logs_df: DataFrame, level_column: str) -> SeverityModel:
        """Train on the records that have both a ``message`` and a level.

        Records that differ only in their numbers are aggregated into one weighted example.
        """
        train_df = (
            logs_df.dropna(subset=["message", level_column])
            .groupBy(_wording().alias("_wording"), col(level_column).alias("level"))
            .count()
        )
        with temporary_folder(logs_df.sparkSession, "severity") as temp_dir:
            train_df = materialize(train_df, temp_dir)
            levels = sorted(
                row.level for row in train_df.select("level").distinct().collect()
            )
            if len(levels) < 2:
                return cls(levels or [DEFAULT_LEVEL], None)
            label = array_position(lit(levels), col("level")) - 1
            estimator = NaiveBayes(
                featuresCol="_features",
                weightCol="count",
                smoothing=SMOOTHING,
                predictionCol="_label",
                probabilityCol="",
                rawPredictionCol="",
            )
            return cls(
                levels,
                estimator.fit(_with_features(train_df).withColumn("label", label)),
            )

    def predict(self, logs_df: DataFrame) -> DataFrame:
        """Add ``predicted_level`` to records that have a ``message``. Requires no shuffle."""
        if self.classifier is None:
            return logs_df.withColumn("predicted_level", lit(self.levels[0]))
        scored_df = self.classifier.transform(
            _with_features(logs_df.withColumn("_wording", _wording()))
        )
        level = get(lit(list(self.levels)), col("_label").cast("int"))
        return scored_df.select(*logs_df.columns, level.alias("predicted_level"))


def _wording() -> Column:
    """Normalize the full message to lowercase words separated by single spaces."""
    return trim(regexp_replace(lower("message"), r"\P{L}+", " "))


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="_features", numFeatures=FEATURE_COUNT, binary=True
    )
    return hashing_tf.transform(df.withColumn("_words", split("_wording", " ")))
