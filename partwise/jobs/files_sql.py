"""DuckDB reference queries for the file jobs."""

from partwise.jobs.shared_sql import (
    EVENT_RECORDS,
    EVENT_TIME,
    LOG_RECORDS,
    RECORDS,
    SALE_COLUMNS,
    SALES_RECORDS,
    fault,
)

READ_FILE = f"""
    SELECT id, product, amount, path, fault FROM {SALES_RECORDS} WHERE feed = 'sales_short'
"""

READ_DIRECTORY = (
    f"SELECT id, product, amount, sale_date FROM {SALES_RECORDS} WHERE feed = 'sales'"
)

READ_EVENTS = f"SELECT * EXCLUDE (date) FROM {EVENT_RECORDS}"

SALES_FILES_TO_TABLE = f"""
    SELECT {SALE_COLUMNS} FROM {SALES_RECORDS} WHERE feed = 'sales' AND file_is_sound
"""

EVENT_FILES_TO_TIMELINE = f"""
    SELECT user_id, event_type, event_data, {EVENT_TIME} AS event_time, date
    FROM {EVENT_RECORDS}
    ORDER BY timestamp NULLS FIRST
"""

LOG_FILES_TO_TABLE = f"SELECT * FROM {LOG_RECORDS}"

SALES_SCHEMA_WIDEN = f"SELECT {SALE_COLUMNS} FROM {SALES_RECORDS}"

LOAD_WITH_QUARANTINE = f"""
    SELECT path, feed, line, {fault("feed")} AS reason
    FROM {RECORDS}
    WHERE feed IN ('sales', 'events', 'logs') AND reason IS NOT NULL
"""

SOURCE_FILE_VALIDATION = f"""
    WITH checked AS (
        SELECT file_id, coalesce({fault("feed")}, 'good') AS kind FROM {RECORDS}
        UNION ALL
        SELECT file_id, 'blank' FROM source_lines WHERE trim(line, ' ') = ''
    )
    SELECT file_id, path, feed, count(kind) AS line_count,
           count(*) FILTER (kind = 'blank') AS blank_lines,
           count(*) FILTER (kind = 'too_few_fields') AS short_records,
           count(*) FILTER (kind = 'too_many_fields') AS long_records,
           count(*) FILTER (kind = 'bad_number') AS bad_number_records,
           count(*) FILTER (kind = 'good') AS good_records,
           line_count = blank_lines + good_records AS loadable
    FROM source_files LEFT JOIN checked USING (file_id)
    WHERE feed IN ('sales', 'sales_short', 'events', 'logs')
    GROUP BY file_id, path, feed
"""

DUPLICATE_FILE_REPORT = f"""
    WITH contents AS (
        SELECT file_id, path, arrived_at, list(line ORDER BY line) AS content
        FROM {RECORDS}
        GROUP BY ALL
    )
    SELECT file_id, path, len(content) AS record_count,
           count(*) OVER (PARTITION BY content) AS copy_count,
           first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id)
               AS original_file_id,
           file_id <> original_file_id AS is_duplicate
    FROM contents
"""

EVENT_PARTITION_EXPORT = r"""
    SELECT date, concat(user_id, ',', event_type, ',', event_data, ',', timestamp) AS line
    FROM user_events
    WHERE date <> '' AND NOT regexp_matches(coalesce(event_type, ''), '[,\n\r]')
      AND NOT regexp_matches(coalesce(event_data, ''), '[\n\r]')
"""
