"""Expected results of the table jobs, as DuckDB SQL queries."""

from partwise.jobs.shared_sql import STORED_EVENTS

CREATE_PARTITIONED_TABLES = r"""
    WITH requests AS (
        SELECT request_id, lower(coalesce(nullif(database_name, ''), 'default')) AS database_name,
               lower(table_name) AS table_name,
               lower(coalesce(nullif(storage_format, ''), 'parquet')) AS storage_format,
               regexp_extract_all(lower(column_list) || ',', '((?:[^,(]|\([^)]*\))*),', 1) AS data,
               regexp_extract_all(lower(partition_list) || ',', '((?:[^,(]|\([^)]*\))*),', 1)
                   AS keys
        FROM table_requests
        WHERE column_list <> '' AND partition_list <> ''
    ), entries AS (
        SELECT *, unnest(data || keys) AS entry, generate_subscripts(data || keys, 1) AS position
        FROM requests
        WHERE storage_format IN ('parquet', 'orc', 'textfile')
          AND regexp_full_match(database_name, '\w+') AND regexp_full_match(table_name, '\w+')
    ), accepted AS (
        SELECT *, regexp_extract(entry, '^ *(\w+) +(.*?) *$', 1) AS column_name,
               regexp_extract(entry, '^ *(\w+) +(.*?) *$', 2) AS data_type
        FROM entries
        WINDOW request AS (PARTITION BY request_id)
        QUALIFY count(DISTINCT column_name) OVER request = count(*) OVER request
            AND bool_and(regexp_full_match(
                data_type,
                '(tiny|small|big)?int|integer|float|double|string|boolean|date|timestamp|binary'
                || '|decimal(\(\d+, *\d+\))?|(var)?char\(\d+\)|array<(string|int)>'
            )) OVER request
    )
    SELECT database_name, table_name, position::INT AS position, column_name, data_type,
           position > len(data) AS is_partition, storage_format, request_id
    FROM accepted
    QUALIFY request_id = max(request_id) OVER (PARTITION BY database_name, table_name)
"""

TABLE_REPLACE = "SELECT * EXCLUDE (exported_at) FROM sales_revisions"

PARQUET_TABLE = "SELECT * FROM sales_data"

ORC_TABLE = STORED_EVENTS

TEXT_TABLE = r"""
    SELECT * FROM app_logs
    WHERE NOT regexp_matches(concat(log_id, message, level), '[\n\r\x01]')
      AND '\N' NOT IN (coalesce(log_id, ''), coalesce(message, ''), coalesce(level, ''))
"""

BUCKETED_TABLE = """
    SELECT user_id, count(*) AS event_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count,
           min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
    FROM user_events
    GROUP BY user_id
"""

PARTITION_ADD = """
    SELECT year, month, sum(stored)::BIGINT AS row_count, sum(stored) = 0 AS was_added
    FROM (
        SELECT year, month, 1 AS stored FROM sales_data
        UNION ALL
        SELECT 2024, unnest(range(1, 13))::INT, 0
    )
    GROUP BY year, month
"""

PARTITION_LIST = """
    SELECT 'sales_data' AS table_name, printf('year=%d/month=%d', year, month) AS partition_name
    FROM sales_data
    UNION
    SELECT 'user_events', 'date=' || date FROM user_events WHERE date <> ''
    UNION
    SELECT 'app_logs', printf('year=%d/month=%d/day=%d', year, month, day) FROM app_logs
"""

PARTITION_SCAN = "SELECT * FROM sales_data WHERE year = 2024 AND month = 1"

PARTITION_COUNT = f"SELECT count(*) AS row_count FROM ({PARTITION_SCAN})"

JANUARY_ROW_COUNTS = """
    SELECT year, month, count(*) AS row_count FROM sales_data WHERE month = 1 GROUP BY ALL
"""

ADHOC_SQL = """
    WITH sold AS (
        SELECT sale_date AS day, count(*) AS sales, sum(amount) AS revenue
        FROM sales_data WHERE year = 2024 AND month = 1 GROUP BY 1
    ), bought AS (
        SELECT date AS day, count(*) AS web_purchases
        FROM user_events WHERE event_type = 'purchase' GROUP BY 1
    ), failed AS (
        SELECT printf('%04d-%02d-%02d', year, month, day) AS day, count(*) AS errors
        FROM app_logs WHERE level = 'ERROR' GROUP BY 1
    )
    SELECT day, coalesce(sales, 0) AS sales, revenue, coalesce(web_purchases, 0) AS web_purchases,
           coalesce(errors, 0) AS errors
    FROM sold FULL JOIN bought USING (day) FULL JOIN failed USING (day)
    WHERE day LIKE '2024-01-__'
    ORDER BY day
"""
