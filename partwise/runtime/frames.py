"""Helpers to move control data (requests, file lists, partition lists) between Python and Spark.

Control data is job metadata and doesn't grow with the row count. Its size is checked in both
directions, so misuse raises an error instead of exhausting memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partwise.errors import SizeLimitError

MAX_CONTROL_ROWS = 1_000_000


def collect_control(
    df: DataFrame, description: str, limit: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect control data to the driver, raising rather than truncating above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    _check_size(rows, description, limit)
    return rows


def control_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from Python tuples, checking that it is small enough to broadcast."""
    rows = list(rows)
    _check_size(rows, "control rows", MAX_CONTROL_ROWS)
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Iterable[str]
) -> list[Column]:
    """Build a null-safe equality condition on the join keys."""
    return [left[key].eqNullSafe(right[key]) for key in join_keys]


def sorted_by(df: DataFrame, *columns: str) -> DataFrame:
    """Sort globally, nulls first, without sending all rows of a skewed key to one task.

    The input partition id is the tiebreaker, so range partition boundaries can fall between rows
    with equal keys.
    """
    with_partition_id = df.withColumn("input split", spark_partition_id())
    return with_partition_id.orderBy(*columns, "input split").drop("input split")


def _check_size(rows: Sequence, description: str, limit: int) -> None:
    if len(rows) > limit:
        raise SizeLimitError(
            f"more than {limit:,} {description}; split the work into several runs"
        )
