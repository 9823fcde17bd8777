"""Prevent an expensive expression from being evaluated multiple times per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row. Use as a top-level column in a ``select``.

    Predicate pushdown inlines a projected expression everywhere the filter references it.
    Wrapping the expression in a single-row generator prevents this, while filters on other
    columns can still be pushed down.
    """
    return explode(array(expr))
