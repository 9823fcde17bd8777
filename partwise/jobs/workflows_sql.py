"""Expected results of the workflows, as DuckDB SQL queries."""

from partwise.jobs.shared_sql import EVENT_RECORDS, RECORDS, SALES_RECORDS, fault

_CHECKED_REQUESTS = f"""
    targets(database_name, table_name, layout, keys) AS (
        VALUES ('analytics', 'sales_data', 'sales', ['year', 'month']),
               ('analytics', 'user_events', 'events', ['date']),
               ('default', 'logs', 'logs', ['year', 'month', 'day'])
    ), requests AS (
        SELECT r.*, t.table_name AS target, t.layout, t.keys
        FROM load_requests r
        LEFT JOIN targets t
          ON t.database_name = lower(coalesce(nullif(r.database_name, ''), 'default'))
         AND t.table_name = lower(r.table_name)
    ), matches AS (
        SELECT request_id, layout, file_id
        FROM requests JOIN source_files
          ON path = source_path
          OR source_type IN ('hdfs', 's3') AND source_path LIKE '%/' AND path ^@ source_path
    ), contents AS (
        SELECT request_id, count(*) AS records, count({fault("layout")}) AS faults
        FROM matches JOIN {RECORDS} USING (file_id)
        GROUP BY request_id
    ), pairs AS (
        SELECT request_id, keys, lower(trim(split_part(pair, '=', 1), ' ')) AS key,
               trim(regexp_extract(pair, '=(.*)', 1), ' ') AS given,
               regexp_replace(given, '^''(.*)''$', '\\1') AS text,
               CASE WHEN key = 'date' THEN nullif(text, '')
                    WHEN regexp_full_match(text, '[0-9]{{1,9}}') THEN text::INT::VARCHAR
               END AS value
        FROM (SELECT *, unnest(string_split(partition_spec, ',')) AS pair FROM requests)
    ), specs AS (
        SELECT request_id,
               string_agg(key || '=' || value, '/' ORDER BY list_position(keys, key))
                   AS partition_name
        FROM pairs
        GROUP BY request_id, keys
        HAVING list_sort(list(key)) = list_sort(keys) AND count(value) = count(*)
    ), checked AS (
        SELECT request_id, target, overwrite_flag, partition_name, coalesce(records, 0) AS records,
               CASE
                   WHEN coalesce(table_name, '') = '' OR coalesce(source_path, '') = ''
                     OR coalesce(partition_spec, '') = '' THEN 'missing_argument'
                   WHEN source_type NOT IN ('local', 'hdfs', 's3') THEN 'bad_source_type'
                   WHEN target IS NULL THEN 'no_table'
                   WHEN request_id NOT IN (SELECT request_id FROM matches) THEN 'no_source'
                   WHEN partition_name IS NULL THEN 'bad_partition'
                   WHEN faults > 0 THEN 'malformed'
                   ELSE 'loaded'
               END AS status
        FROM requests LEFT JOIN specs USING (request_id) LEFT JOIN contents USING (request_id)
    ), generations AS (
        SELECT *, count(*) FILTER (overwrite_flag)
                      OVER (PARTITION BY target, partition_name ORDER BY request_id) AS generation
        FROM checked
        WHERE status = 'loaded'
    ), loads AS (
        SELECT *,
               sum(records) OVER (
                   PARTITION BY target, partition_name, generation ORDER BY request_id
               )::BIGINT AS stored,
               generation = max(generation) OVER (PARTITION BY target, partition_name) AS survives
        FROM generations
    )
"""

LOAD_CHECKED = f"""
    WITH {_CHECKED_REQUESTS}
    SELECT request_id, checked.status, loads.partition_name, loads.records AS rows_loaded,
           stored AS rows_in_partition
    FROM checked LEFT JOIN loads USING (request_id)
"""

LOAD_RESUME_AFTER_STOP = f"""
    WITH {_CHECKED_REQUESTS}
    SELECT target AS table_name, partition_name, arg_max(stored, request_id) AS row_count,
           max(request_id) AS last_request_id
    FROM loads
    GROUP BY ALL
"""

LOAD_RECONCILIATION = f"""
    WITH {_CHECKED_REQUESTS}
    SELECT file_id, path, count(request_id) AS times_requested, count(status) AS times_loaded,
           count(*) FILTER (survives) AS copies_present,
           CASE WHEN times_requested = 0 THEN 'unrequested' WHEN times_loaded = 0 THEN 'failed'
                WHEN copies_present = 0 THEN 'overwritten' WHEN copies_present = 1 THEN 'present'
                ELSE 'doubled' END AS state
    FROM source_files LEFT JOIN matches USING (file_id) LEFT JOIN loads USING (request_id)
    GROUP BY file_id, path
"""

DEMO_END_TO_END = f"""
    SELECT table_name, partition_name, sum(records)::BIGINT AS record_count,
           sum(amount) AS total_sales
    FROM (
        SELECT 'sales_data' AS table_name,
               printf('year=%d/month=%d', year, month) AS partition_name, 1 AS records, amount
        FROM {SALES_RECORDS} WHERE feed = 'sales'
        UNION ALL
        SELECT 'user_events', 'date=' || date, 1, NULL FROM {EVENT_RECORDS}
        UNION ALL
        SELECT 'sales_data', printf('year=%d/month=%d', year, month), 0, NULL
        FROM source_files WHERE feed = 'sales'
        UNION ALL
        SELECT 'user_events', printf('date=%04d-%02d-%02d', year, month, day), 0, NULL
        FROM source_files WHERE feed = 'events'
    )
    GROUP BY ALL
"""

ANALYTICS_WALKTHROUGH = f"""
    WITH loaded AS (
        SELECT * FROM {SALES_RECORDS}
        WHERE feed = 'sales' AND file_is_sound AND year = 2024 AND month IN (1, 2)
    )
    SELECT 'product' AS report, year, month, product, NULL::BIGINT AS record_count,
           sum(amount) AS total_sales
    FROM loaded WHERE month = 1 GROUP BY year, month, product
    UNION ALL
    SELECT 'month', year, month, NULL, count(*), sum(amount) FROM loaded GROUP BY year, month
"""

WAREHOUSE_ACROSS_SESSIONS = """
    SELECT 'sales_data' AS table_name, printf('year=%d/month=%d', year, month) AS partition_name,
           'parquet' AS storage_format, sum(counted)::BIGINT AS row_count
    FROM (SELECT year, month, 1 AS counted FROM sales_revisions UNION ALL SELECT 2024, 12, 0)
    GROUP BY ALL
    UNION ALL
    SELECT 'user_events', 'date=' || date, 'parquet', count(*)
    FROM user_events WHERE date <> '' GROUP BY ALL
    UNION ALL
    SELECT 'app_logs', printf('year=%d/month=%d/day=%d', year, month, day), 'orc', count(*)
    FROM app_logs WHERE (year, month, day) >= (2024, 2, 15) GROUP BY ALL
    UNION ALL
    SELECT 'logs_archive', printf('year=%d/month=%d', year, month), 'parquet', count(*)
    FROM app_logs WHERE (year, month, day) < (2024, 2, 15) GROUP BY ALL
"""
