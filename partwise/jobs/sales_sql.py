"""DuckDB reference queries for the sales reports."""

from partwise.jobs.shared_sql import (
    EVENT_DAY,
    PAYLOAD_AMOUNT,
    SALE_DAY,
    IS_VALID_EVENT_TIME,
    payload_field,
)

MONTHLY_SALES = """
    SELECT year, month, count(*) AS record_count, sum(amount) AS total_sales
    FROM sales_data
    GROUP BY ALL
    ORDER BY year, month
"""

PRODUCT_SUMMARY = """
    SELECT product, count(*) AS sales_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
    FROM sales_data
    GROUP BY ALL
    ORDER BY total_amount DESC NULLS LAST, product NULLS FIRST
"""

SALES_DETAIL = """
    SELECT * EXCLUDE (year, month) FROM sales_data
    WHERE year = 2024 AND month = 1
    ORDER BY id NULLS FIRST
"""

PRODUCT_SALES_IN_MONTH = f"""
    SELECT product, sum(amount) AS total_sales FROM ({SALES_DETAIL}) GROUP BY ALL
"""

SALES_ROLLUP = """
    SELECT CASE grouping(year, month, product)
               WHEN 0 THEN 'product' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
           year, month, product, count(*) AS sales_count, sum(amount) AS total_amount,
           avg(amount) AS avg_amount
    FROM sales_data
    GROUP BY ROLLUP (year, month, product)
    HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_MONTH = """
    WITH totals AS (
        SELECT year, month, product, sum(amount) AS total_sales,
               sum(sum(amount)) OVER (PARTITION BY year, month) AS month_total
        FROM sales_data
        GROUP BY year, month, product
    )
    SELECT year, month,
           row_number() OVER (PARTITION BY year, month ORDER BY round(total_sales, 2) DESC, product)
               ::INT AS position,
           product, total_sales,
           CASE WHEN month_total >= 0.005 THEN total_sales / month_total END AS month_share
    FROM totals
    WHERE product IS NOT NULL AND total_sales IS NOT NULL
    QUALIFY position <= 10
"""

PRODUCT_GROWTH = """
    WITH totals AS (
        SELECT year, month, product, sum(amount) AS total, year::BIGINT * 12 + month AS serial
        FROM sales_data
        WHERE product IS NOT NULL AND month BETWEEN 1 AND 12
        GROUP BY ALL
    )
    SELECT t.year, t.month, t.product, t.total AS total_sales, m.total AS prior_month_sales,
           y.total AS prior_year_sales,
           CASE WHEN m.total >= 0.005 THEN t.total / m.total END AS month_ratio,
           CASE WHEN y.total >= 0.005 THEN t.total / y.total END AS year_ratio
    FROM totals t
    LEFT JOIN totals m ON m.product = t.product AND m.serial = t.serial - 1
    LEFT JOIN totals y ON y.product = t.product AND y.serial = t.serial - 12
"""

DAILY_SALES_TREND = f"""
    SELECT sale_date, sales_count, total_sales,
           sum(total_sales) OVER (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS week_total,
           sum(total_sales) OVER (PARTITION BY year(day) ORDER BY day) AS year_to_date
    FROM (
        SELECT sale_date, {SALE_DAY} AS day, count(*) AS sales_count,
               coalesce(sum(amount), 0) AS total_sales
        FROM sales_data
        GROUP BY sale_date
    )
    WHERE day IS NOT NULL
"""

WEB_PURCHASES_VS_SALES = f"""
    WITH web AS (
        SELECT year({EVENT_DAY})::INT AS year, month({EVENT_DAY})::INT AS month,
               {payload_field("product")} AS product, count(*) AS n, sum({PAYLOAD_AMOUNT}) AS amount
        FROM user_events
        WHERE event_type = 'purchase' AND {IS_VALID_EVENT_TIME}
        GROUP BY ALL
    ), booked AS (
        SELECT year, month, product, count(*) AS n, sum(amount) AS amount
        FROM sales_data
        GROUP BY ALL
    )
    SELECT year, month, product, coalesce(web.n, 0) AS web_count, web.amount AS web_amount,
           coalesce(booked.n, 0) AS booked_count, booked.amount AS booked_amount,
           CASE WHEN booked.n IS NULL THEN 'web_only' WHEN web.n IS NULL THEN 'booked_only'
                ELSE 'both' END AS found_in
    FROM web FULL JOIN booked USING (year, month, product)
    WHERE product IS NOT NULL
"""
