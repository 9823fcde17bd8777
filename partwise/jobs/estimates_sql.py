"""DuckDB reference queries that compute exact results for the approximate aggregation jobs."""

from partwise.jobs.shared_sql import parse_iso_date

EXACT_PARTITION_STATISTICS = """
    SELECT date, count(*), count(*) - count(user_id), count(*) - count(event_data),
           count(*) - count(timestamp), count(DISTINCT user_id), count(DISTINCT event_data),
           count(DISTINCT timestamp)
    FROM user_events
    GROUP BY date
    ORDER BY date
"""

EXACT_ACTIVE_USERS = f"""
    WITH visits AS (
        SELECT DISTINCT {parse_iso_date("date")} AS day, user_id
        FROM user_events
        WHERE user_id IS NOT NULL
    )
    SELECT last::VARCHAR, count(DISTINCT user_id) FILTER (day = last),
           count(DISTINCT user_id) FILTER (day > last - 7), count(DISTINCT user_id)
    FROM (SELECT DISTINCT day AS last FROM visits) JOIN visits ON day BETWEEN last - 29 AND last
    GROUP BY last
    ORDER BY last
"""

MONTHLY_AMOUNTS = """
    SELECT year, month, list(amount) FROM sales_data GROUP BY ALL ORDER BY year, month
"""

EXACT_KEY_COUNTS = """
    SELECT key_column, key_value, count(*) AS row_count,
           sum(count(*)) OVER (PARTITION BY key_column) AS total_rows
    FROM (
        SELECT 'user_events.user_id' AS key_column, user_id::VARCHAR AS key_value FROM user_events
        UNION ALL
        SELECT 'sales_data.product', product FROM sales_data
    )
    WHERE key_value IS NOT NULL
    GROUP BY key_column, key_value
"""
