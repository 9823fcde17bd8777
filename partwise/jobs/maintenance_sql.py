"""DuckDB reference queries for the maintenance jobs."""

from partwise.jobs.shared_sql import EVENT_DAY, SALE_COLUMNS, SALE_DAY, STORED_EVENTS

COMPACTED_CONTENTS = """
    SELECT nullif(date, '') AS date, date BETWEEN '2024-01-01' AND '2024-01-31' AS compacted,
           count(*) AS row_count, count(DISTINCT user_id) AS user_count,
           coalesce(sum(length(event_data)), 0)::BIGINT AS payload_chars
    FROM user_events
    GROUP BY user_events.date
"""

PARTITION_DEDUPE = f"""
    SELECT date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
           max(copies) > 1 AS rewritten
    FROM (SELECT *, count(*) AS copies FROM ({STORED_EVENTS}) GROUP BY ALL)
    GROUP BY date
"""

LATE_EVENTS_REFILE = f"""
    SELECT * REPLACE (coalesce({EVENT_DAY}::VARCHAR, date) AS date) FROM ({STORED_EVENTS})
"""

DORMANT_USER_ERASURE = f"""
    SELECT * FROM ({STORED_EVENTS})
    WHERE user_id IS NULL
       OR user_id IN (SELECT user_id FROM user_events WHERE date >= '2024-03-01')
"""

TABLE_BACKUP_RESTORE = f"""
    SELECT 1 AS backup_no, {SALE_COLUMNS} FROM sales_data
    UNION ALL
    SELECT 2, {SALE_COLUMNS} FROM sales_data ANTI JOIN sales_revisions USING (year, month)
    UNION ALL
    SELECT 2, {SALE_COLUMNS} FROM sales_revisions
"""

PARTITION_RECOVER = """
    SELECT year, month, day, count(*) AS row_count,
           coalesce(sum(length(message)), 0)::BIGINT AS message_chars
    FROM app_logs
    GROUP BY ALL
"""

LOG_RETENTION_ARCHIVE = """
    SELECT if([year, month, day] < [2024, 2, 15], 'archive', 'live') AS tier, * FROM app_logs
"""

TABLE_FORMAT_MIGRATE = STORED_EVENTS

_COLUMN_STATS = ", ".join(
    f"count(*) - count({name}) AS {name}_nulls, count(DISTINCT {name}) AS {name}_distinct, "
    f"min({name}) AS {name}_min, max({name}) AS {name}_max"
    for name in ("id", "product", "amount", "sale_date")
)

PARTITION_STATS = f"""
    SELECT year, month, count(*) AS row_count, {_COLUMN_STATS} FROM sales_data GROUP BY ALL
"""

PARTITION_GAP_REPORT = """
    WITH calendar AS (
        SELECT (DATE '2024-01-01' + unnest(range(91))::INT)::VARCHAR AS date
    ), counted AS (
        SELECT 'user_events' AS table_name, calendar.date, count(user_events.date) AS row_count
        FROM calendar LEFT JOIN user_events ON user_events.date = calendar.date
        GROUP BY ALL
        UNION ALL
        SELECT 'app_logs', date, count(year)
        FROM calendar LEFT JOIN app_logs ON printf('%04d-%02d-%02d', year, month, day) = date
        GROUP BY ALL
    )
    SELECT *,
           CASE WHEN row_count = 0 THEN 'missing'
                WHEN 2 * row_count < median(nullif(row_count, 0)) OVER (PARTITION BY table_name)
                THEN 'thin' ELSE 'ok' END AS state
    FROM counted
"""

MISFILED_SALES_AUDIT = f"""
    SELECT year, month,
           CASE WHEN coalesce(sale_date, '') = '' THEN 'missing' WHEN day IS NULL THEN 'bad_date'
                WHEN [year(day), month(day)] < [year, month] THEN 'late'
                WHEN [year(day), month(day)] > [year, month] THEN 'early' ELSE 'ok' END AS verdict,
           count(*) AS row_count, sum(amount) AS total_amount
    FROM (SELECT *, {SALE_DAY} AS day FROM sales_data)
    GROUP BY ALL
"""

SALES_ID_CONFLICTS = """
    SELECT id, count(*) AS row_count, count(DISTINCT (product, amount, sale_date)) AS version_count,
           count(DISTINCT (year, month)) AS partition_count,
           CASE WHEN version_count > 1 THEN 'conflict' WHEN partition_count > 1 THEN 'scattered'
                ELSE 'repeat' END AS kind
    FROM sales_data
    WHERE id IS NOT NULL
    GROUP BY id
    HAVING row_count > 1
"""
