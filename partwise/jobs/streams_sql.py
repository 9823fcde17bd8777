"""Expected final results of the streaming jobs, as DuckDB SQL batch queries."""

from partwise.jobs.shared_sql import (
    ATTRIBUTABLE_EVENTS,
    NORMALIZED_LEVEL,
    EVENT_DAY,
    LATEST_REVISIONS,
    LOG_RECORDS,
    PAYLOAD_AMOUNT,
    SALE_COLUMNS,
    SALES_RECORDS,
    STORED_EVENTS,
    IS_VALID_EVENT_TIME,
)

STREAM_SALES_FILE_INGEST = f"""
    SELECT year, month, count(*) AS record_count, sum(amount) AS total_sales
    FROM {SALES_RECORDS}
    WHERE feed = 'sales'
    GROUP BY ALL
"""

STREAM_LOG_LEVEL_COUNTS = f"""
    SELECT year, month, day,
           CASE WHEN bare IN ('DEBUG', 'INFO', 'WARN', 'ERROR') THEN bare ELSE 'OTHER' END AS level,
           count(*) AS record_count
    FROM (SELECT year, month, day, {NORMALIZED_LEVEL} AS bare FROM {LOG_RECORDS})
    GROUP BY ALL
"""

STREAM_EVENT_LOAD = f"SELECT DISTINCT * FROM ({STORED_EVENTS})"

STREAM_HOURLY_EVENT_COUNTS = f"""
    SELECT timestamp // 3600 * 3600 AS hour_start, event_type, count(*) AS event_count,
           count(*) FILTER (date > {EVENT_DAY}::VARCHAR) AS late_count,
           sum({PAYLOAD_AMOUNT}) AS total_amount
    FROM user_events
    WHERE {IS_VALID_EVENT_TIME}
    GROUP BY ALL
"""

STREAM_USER_SESSIONS = f"""
    WITH marked AS (
        SELECT user_id, timestamp,
               timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
        FROM {ATTRIBUTABLE_EVENTS}
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY timestamp) AS n
        FROM marked
    )
    SELECT user_id, min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp,
           count(*) AS event_count
    FROM numbered
    GROUP BY user_id, n
"""

STREAM_SALES_UPSERT = f"SELECT {SALE_COLUMNS}, revision_count FROM {LATEST_REVISIONS}"
