"""Column expressions and DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from partwise.catalog.names import sql_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(sql_name(name))


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with helper columns."""
    return struct("*").alias("row")


def row_key(identifier: Column, *content: Column) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        identifier.isNull().alias("anonymous"),
        identifier.alias("id"),
        xxhash64(*content).alias("content"),
    )


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices needed to spread one group evenly across shuffle partitions."""
    return max(256, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def slice_offsets(df: DataFrame, amount: Column, group_by: Sequence[str]) -> DataFrame:
    """Compute ``slice_total`` and ``slice_offset`` (sum of prior slices) per group and slice."""
    totals_df = df.groupBy(*group_by, "slice").agg(F.sum(amount).alias("slice_total"))
    running_total = F.sum("slice_total").over(
        Window.partitionBy(*group_by).orderBy("slice")
    )
    return totals_df.withColumn("slice_offset", running_total - col("slice_total"))


def with_running_total(
    df: DataFrame,
    offsets: DataFrame,
    amount: Column,
    group_by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``amount`` within each group.

    Rows are ordered by ``slice``, then ``order``. ``offsets`` must be the ``slice_offsets`` of the
    same rows. Each slice is summed independently, so no task processes a whole group.
    """
    keys = [*group_by, "slice"]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(offsets.select(*keys, "slice_offset"), keys)
        .withColumn("running_total", col("slice_offset") + F.sum(amount).over(window))
        .drop("slice_offset")
    )
