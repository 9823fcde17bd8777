"""Add group-level aggregates to every row, including for heavily skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from partwise.runtime.scratch import materialize


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Join each row to its group's aggregates, dropping rows with null keys.

    Unlike a window aggregate, this does not require a group to fit in one task. ``df`` is read
    twice, so it should be file-backed. The aggregates are materialized before the join because
    Spark splits a skewed join partition only against a plain shuffle, not against the output of an
    aggregate on the same key.
    """
    return df.join(
        materialize(df.groupBy(*group_cols).agg(*agg_exprs)), list(group_cols)
    )
