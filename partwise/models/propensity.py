"""How likely each user is to buy in a coming month.

The last part of the history supplies the labels: a logistic regression learns who bought then from
what was known before. The same features, taken over the whole history, are then scored. Features
are rates and shares, so they mean the same over a shorter and a longer history.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    struct,
    when,
)

from partwise.functions.times import parse_iso_date
from partwise.reports.events import is_type
from partwise.runtime.frames import collect_control, control_frame
from partwise.runtime.scratch import materialize

REGULARISATION = 0.01
MAX_ITERATIONS = 15

# Two imagined users join every training set, so that even one without buyers fits a model: one
# who bought before and buys again, and one who does neither.
_PRIOR_SCHEMA = (
    "events long, clicks long, purchases long, active_days long, days_idle int, days_known int, "
    "label boolean"
)
_PRIOR_USERS = [(4, 1, 1, 1, 1, 1, True), (4, 1, 0, 1, 1, 1, False)]


class _HistoryPeriod(NamedTuple):
    """All history before ``end``, and how many full days of events it amounts to."""

    end: datetime.date
    days: float


def purchase_propensity(events: DataFrame, year: int, month: int) -> DataFrame:
    """A ``score`` from 0 to 1 for every user with events in partitions before the month.

    ``purchased`` says what happened in that month, for comparison; it never affects a score.
    """
    start = datetime.date(year, month, 1)
    last_day = (start + datetime.timedelta(31)).replace(day=1) - datetime.timedelta(1)
    date = col("date")
    bought = col("purchases") > 0
    events = events.where(col("user_id").isNotNull() & (date <= str(last_day)))

    per_date = events.where(date < str(start)).groupBy("date").count()
    volumes = dict(
        collect_control(per_date.select(parse_iso_date(date), "count").dropna(), "days")
    )
    then, now = _split_history(volumes, start, last_day.day)
    user_days = (
        events.groupBy("user_id", "date")
        .agg(
            count("*").alias("events"),
            count_if(is_type("click")).alias("clicks"),
            count_if(is_type("purchase")).alias("purchases"),
        )
        .withColumn("day", parse_iso_date(date))
    )
    users = materialize(
        user_days.groupBy("user_id")
        .agg(
            _aggregate_user_history(date < str(then.end), then.end).alias("then"),
            _aggregate_user_history(date < str(start), now.end).alias("now"),
            bool_or(bought & (date >= str(then.end)) & (date < str(start))).alias(
                "label"
            ),
            bool_or(bought & (date >= str(start))).alias("purchased"),
        )
        .where(col("now.events") > 0)
    )
    odds = _fit_scoring_expression(users, then, now)
    # The odds are those of buying within a label period, of which the month may hold several.
    score = 1 - F.pow(1 + odds, -last_day.day / max(now.days - then.days, 1))
    return users.select(
        "user_id",
        col("now.events").alias("history_events"),
        score.alias("score"),
        "purchased",
    )


def _split_history(
    volumes: Mapping[datetime.date, int], start: datetime.date, month_days: int
) -> tuple[_HistoryPeriod, _HistoryPeriod]:
    """The history before the labels, and all of it. Labels take a month, or the later half.

    A day counts by its share of the events of a typical day, so gaps and stray dates add no length.
    """
    if not volumes:
        return _HistoryPeriod(start, 1), _HistoryPeriod(start, 1)
    dates = sorted(volumes)
    counts = np.array([volumes[date] for date in dates])
    by_size = np.sort(counts)
    typical = by_size[
        np.searchsorted(np.sqrt(by_size).cumsum(), np.sqrt(by_size).sum() / 2)
    ]
    elapsed = np.minimum(2 * counts / typical, 1).cumsum()
    last_known = np.abs(
        elapsed - max(elapsed[-1] - month_days, elapsed[-1] / 2)
    ).argmin()
    then, now = (
        _HistoryPeriod(dates[n] + datetime.timedelta(1), float(elapsed[n]))
        for n in (last_known, -1)
    )
    return then, now


def _aggregate_user_history(earlier: Column, day: datetime.date) -> Column:
    """An aggregate: what a user's ``earlier`` partitions add up to, with ages as of ``day``."""
    age = when(earlier, datediff(lit(str(day)).cast("date"), "day"))
    counts = ("events", "clicks", "purchases")
    return struct(
        *(F.sum(when(earlier, col(name)).otherwise(0)).alias(name) for name in counts),
        count_if(earlier).alias("active_days"),
        coalesce(F.min(age), lit(1)).alias("days_idle"),
        coalesce(F.max(age), lit(1)).alias("days_known"),
    )


def _features(known: Column, history_days: float) -> list[Column]:
    return [
        log(known["events"] / history_days),
        log((known["purchases"] + 0.5) / history_days),
        log(known["active_days"] / history_days),
        (known["clicks"] + 1) / (known["events"] + 5),
        log1p(known["days_idle"] / history_days),
        log1p(known["days_known"] / history_days),
    ]


def _fit_scoring_expression(
    users: DataFrame, then: _HistoryPeriod, now: _HistoryPeriod
) -> Column:
    """The fitted model as a column expression, so that scoring is plain generated code."""
    prior = control_frame(users.sparkSession, _PRIOR_USERS, _PRIOR_SCHEMA)
    examples = (
        users.where(col("then.events") > 0).select("then.*", "label").unionByName(prior)
    )
    training = examples.select(
        array_to_vector(array(_features(struct(*prior.columns), then.days))).alias(
            "features"
        ),
        col("label").cast("double"),
    )
    model = LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS).fit(
        training
    )
    current = _features(col("now"), now.days)
    terms = (
        value * float(weight) for value, weight in zip(current, model.coefficients)
    )
    return exp(sum(terms, lit(model.intercept)))
