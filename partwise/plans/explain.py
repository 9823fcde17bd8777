"""Inspect what a query will read without executing it."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain(mode)`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def partition_filters(df: DataFrame) -> list[str]:
    """Return the partition filter of each scan that uses partition pruning."""
    return re.findall(r"^PartitionFilters: \[(.+)\]$", plan_text(df), re.MULTILINE)
