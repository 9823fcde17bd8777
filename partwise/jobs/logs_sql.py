"""DuckDB reference queries for the log reports."""

from partwise.jobs.shared_sql import NORMALIZED_LEVEL

LOG_SEARCH = f"""
    SELECT * FROM app_logs
    WHERE year = 2024 AND (month = 1 AND day >= 15 OR month = 2 AND day <= 14)
      AND {NORMALIZED_LEVEL} IN ('WARN', 'ERROR')
      AND contains(translate(message, 'ORDE', 'orde'), 'order')
"""

LOG_ERROR_SPIKES = f"""
    WITH days AS (
        SELECT year, month, day, try(make_date(year, month, day)) AS date, count(*) AS record_count,
               count(*) FILTER (bare = 'DEBUG') AS debug_count,
               count(*) FILTER (bare = 'INFO') AS info_count,
               count(*) FILTER (bare = 'WARN') AS warn_count,
               count(*) FILTER (bare = 'ERROR') AS error_count
        FROM (SELECT *, {NORMALIZED_LEVEL} AS bare FROM app_logs WHERE year BETWEEN 1 AND 9999)
        GROUP BY year, month, day
    ), compared AS (
        SELECT *, sum(error_count) OVER w AS past_errors, sum(record_count) OVER w AS past_records
        FROM days
        WHERE date IS NOT NULL
        WINDOW w AS (
            ORDER BY date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
    )
    SELECT * EXCLUDE (date, past_errors, past_records),
           record_count - debug_count - info_count - warn_count - error_count AS other_count,
           error_count / record_count AS error_share, past_errors / past_records AS baseline_share,
           coalesce(error_count * past_records > 2 * past_errors * record_count, false) AS is_spike
    FROM compared
"""

LOG_MESSAGE_PATTERNS = rf"""
    SELECT regexp_replace(trim(regexp_extract(message, '^[^\n\r]*'), ' '), '[0-9]+', '#', 'g')
               AS pattern,
           count(*) AS record_count, count(*) FILTER ({NORMALIZED_LEVEL} = 'ERROR') AS error_count,
           count(DISTINCT (year, month, day)) AS day_count,
           min(year::BIGINT * 10000 + month::BIGINT * 100 + day) AS first_day,
           max(year::BIGINT * 10000 + month::BIGINT * 100 + day) AS last_day
    FROM app_logs
    WHERE message IS NOT NULL
    GROUP BY pattern
"""
