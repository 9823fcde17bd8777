"""DuckDB reference queries for the prediction jobs, excluding the model output columns."""

from partwise.jobs.shared_sql import NORMALIZED_LEVEL, SALE_DAY

FORECAST_DAYS = f"""
    WITH sales AS (
        SELECT product, {SALE_DAY} AS day FROM sales_data WHERE product IS NOT NULL
    ), grid AS (
        SELECT product, DATE '2024-03-01' + unnest(range(31))::INT AS day,
               count(*) FILTER (sales.day >= '2024-02-01') / 29 AS baseline_count
        FROM sales
        WHERE sales.day < '2024-03-01'
        GROUP BY product
        HAVING count(*) >= 30
    )
    SELECT product, day::VARCHAR AS sale_date, count(sales.day) AS actual_count, baseline_count
    FROM grid LEFT JOIN sales USING (product, day)
    GROUP BY ALL
"""

SCORED_USERS = """
    SELECT user_id, count(*) FILTER (date < '2024-03-01') AS history_events,
           count(*) FILTER (event_type = 'purchase' AND date BETWEEN '2024-03-01' AND '2024-03-31')
               > 0 AS purchased
    FROM user_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING history_events > 0
"""

USER_BEHAVIOUR = """
    SELECT user_id, count(*) AS event_count,
           count(*) FILTER (event_type = 'view') / count(*) AS view_share,
           count(*) FILTER (event_type = 'click') / count(*) AS click_share,
           count(*) FILTER (event_type = 'purchase') / count(*) AS purchase_share
    FROM user_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
"""

CLASSIFIED_LOGS = f"""
    SELECT log_id, message, year, month, day,
           CASE WHEN bare IN ('DEBUG', 'INFO', 'WARN', 'ERROR') THEN bare END AS known_level
    FROM (SELECT *, {NORMALIZED_LEVEL} AS bare FROM app_logs)
    WHERE message IS NOT NULL AND (known_level IS NULL OR [year, month] >= [2024, 3])
"""
