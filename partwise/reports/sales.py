"""Reports on sales. A sale's month comes from its partition columns, never from ``sale_date``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    try_divide,
    when,
)

from partwise.functions.payloads import with_payload_fields
from partwise.functions.times import is_valid_event_time, parse_iso_date, utc_date
from partwise.operators.trailing import on_the_day, rolling_aggregate
from partwise.runtime.frames import sorted_by, union_by_name

# A total below half a cent is rounding noise or a net refund, so it isn't a meaningful divisor.
MIN_DIVISOR = 0.005


def sales_detail(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Return one month's sales sorted by id, nulls first."""
    month_sales = _filter_month(sales, year, month).select(
        "id", "product", "amount", "sale_date"
    )
    return sorted_by(month_sales, "id")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return the sales count and total per month, in chronological order."""
    return (
        sales.groupBy("year", "month")
        .agg(count("*").alias("record_count"), _total_sales())
        .orderBy("year", "month")
    )


def product_summary(sales: DataFrame) -> DataFrame:
    """Return the sales count, total and average per product, largest total first."""
    return (
        sales.groupBy("product")
        .agg(*_sales_aggregates())
        .orderBy(desc("total_amount"), "product")
    )


def product_sales_in_month(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Return total sales per product for one month."""
    return _filter_month(sales, year, month).groupBy("product").agg(_total_sales())


def monthly_product_summary(sales: DataFrame) -> DataFrame:
    """Return the sales count, total and average per month and product."""
    return sales.groupBy("year", "month", "product").agg(*_sales_aggregates())


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales with subtotals. ``grain`` distinguishes subtotals from null-product groups."""
    grain = (
        when(grouping("product") == 0, "product")
        .when(grouping("month") == 0, "month")
        .when(grouping("year") == 0, "year")
        .otherwise("all")
    )
    # Pre-aggregate so that the rollup expands each group, rather than each sale, into four rows.
    pre_aggregated = sales.groupBy("year", "month", "product").agg(
        count("*").alias("rows"), count("amount").alias("amounts"), _total_sales()
    )
    rollup = pre_aggregated.rollup("year", "month", "product").agg(
        grain.alias("grain"),
        F.sum("rows").alias("sales_count"),
        F.sum("total_sales").alias("total_amount"),
        try_divide(F.sum("total_sales"), F.sum("amounts")).alias("avg_amount"),
    )
    return rollup.select("grain", *rollup.drop("grain").columns)


def top_products_per_month(sales: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's top products by total sales, with their share of the monthly total.

    Totals are rounded to the cent for ranking, so floating-point summation order can't break a
    tie. Ties are broken by product name.
    """
    product_totals = (
        sales.where(col("amount").isNotNull())
        .groupBy("year", "month", "product")
        .agg(_total_sales())
    )
    month_totals = product_totals.groupBy("year", "month").agg(
        F.sum("total_sales").alias("month_total")
    )
    # Rank the null product last instead of filtering it out first, so both branches share one scan.
    # Spark keeps only the top rows of each task before it shuffles for the window.
    rank_window = Window.partitionBy("year", "month").orderBy(
        col("product").isNull(), F.round("total_sales", 2).desc(), "product"
    )
    share = _safe_divide(col("total_sales"), col("month_total"))
    return (
        product_totals.withColumn("position", row_number().over(rank_window))
        .where((col("position") <= top) & col("product").isNotNull())
        .join(month_totals, ["year", "month"])
        .select(
            "year",
            "month",
            "position",
            "product",
            "total_sales",
            share.alias("month_share"),
        )
    )


def product_growth(sales: DataFrame) -> DataFrame:
    """Return monthly totals per product, with month-over-month and year-over-year ratios."""
    product_totals = (
        sales.where(col("product").isNotNull() & col("month").between(1, 12))
        .groupBy("year", "month", "product")
        .agg(_total_sales())
    )
    month_number = col("year").cast("bigint") * 12 + col("month")
    product_window = Window.partitionBy("product").orderBy("month_number")
    prior_sales = {
        "prior_month_sales": F.max("total_sales").over(
            product_window.rangeBetween(-1, -1)
        ),
        "prior_year_sales": F.max("total_sales").over(
            product_window.rangeBetween(-12, -12)
        ),
    }
    ratios = {
        "month_ratio": _safe_divide(col("total_sales"), col("prior_month_sales")),
        "year_ratio": _safe_divide(col("total_sales"), col("prior_year_sales")),
    }
    return (
        product_totals.withColumn("month_number", month_number)
        .withColumns(prior_sales)
        .withColumns(ratios)
        .drop("month_number")
    )


def daily_sales_trend(sales: DataFrame) -> DataFrame:
    """Aggregate sales by ``sale_date``, with rolling seven-day and year-to-date totals.

    Null amounts are treated as 0.
    """
    daily_totals = (
        sales.groupBy("sale_date")
        .agg(
            count("*").alias("sales_count"),
            coalesce(F.sum("amount"), lit(0.0)).alias("total_sales"),
        )
        .withColumn("day", parse_iso_date(col("sale_date")))
    )
    rolling_totals = rolling_aggregate(
        daily_totals,
        "day",
        7,
        on_the_day("sales_count"),
        on_the_day("total_sales"),
        F.sum("total_sales").alias("week_total"),
    )
    ytd_window = Window.partitionBy(F.year("day")).orderBy("day")
    return rolling_totals.select(
        col("day").cast("string").alias("sale_date"),
        "sales_count",
        "total_sales",
        "week_total",
        F.sum("total_sales").over(ytd_window).alias("year_to_date"),
    )


def web_purchases_vs_sales(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile web purchases with booked sales, per month and product.

    Both inputs are unioned and aggregated once, which avoids a full outer join.
    """
    purchases = events.where(
        (col("event_type") == "purchase") & is_valid_event_time(col("timestamp"))
    )
    day = utc_date(col("timestamp"))
    is_web = col("on_web")
    web = with_payload_fields(purchases, ["product", "amount"]).select(
        F.year(day).alias("year"), F.month(day).alias("month"), "product", "amount"
    )
    booked = sales.select(web.columns)
    combined = union_by_name(
        [web.withColumn("on_web", lit(True)), booked.withColumn("on_web", lit(False))]
    )
    found_in = (
        when(col("booked_count") == 0, "web_only")
        .when(col("web_count") == 0, "booked_only")
        .otherwise("both")
    )
    return (
        combined.where(col("product").isNotNull())
        .groupBy("year", "month", "product")
        .agg(
            count_if(is_web).alias("web_count"),
            F.sum(when(is_web, col("amount"))).alias("web_amount"),
            count_if(~is_web).alias("booked_count"),
            F.sum(when(~is_web, col("amount"))).alias("booked_amount"),
        )
        .withColumn("found_in", found_in)
    )


def _filter_month(sales: DataFrame, year: int, month: int) -> DataFrame:
    return sales.where((col("year") == year) & (col("month") == month))


def _total_sales() -> Column:
    return F.sum("amount").alias("total_sales")


def _sales_aggregates() -> list[Column]:
    return [
        count("*").alias("sales_count"),
        F.sum("amount").alias("total_amount"),
        avg("amount").alias("avg_amount"),
    ]


def _safe_divide(total: Column, divisor: Column) -> Column:
    return when(divisor >= MIN_DIVISOR, total / divisor)
