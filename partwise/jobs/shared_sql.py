"""DuckDB SQL fragments shared by the reference queries."""

SALE_COLUMNS = "id, product, amount, sale_date, year, month"
STORED_EVENTS = "SELECT user_id, event_type, event_data, timestamp, nullif(date, '') AS date FROM user_events"

IS_VALID_EVENT_TIME = "timestamp BETWEEN 1 AND 253402300799"
EVENT_DAY = f"(CASE WHEN {IS_VALID_EVENT_TIME} THEN DATE '1970-01-01' + (timestamp // 86400)::INT END)"
EVENT_TIME = """
    CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
         THEN strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S') END
"""
ATTRIBUTABLE_EVENTS = (
    f"(SELECT * FROM user_events WHERE user_id IS NOT NULL AND {IS_VALID_EVENT_TIME})"
)

NORMALIZED_LEVEL = "translate(trim(level, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

LATEST_REVISIONS = """(
    SELECT *, count(*) OVER (PARTITION BY id) AS revision_count
    FROM sales_revisions
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY exported_at DESC NULLS LAST, year DESC, month DESC, amount DESC NULLS LAST,
                 product DESC NULLS LAST, sale_date DESC NULLS LAST
    ) = 1
)"""

RECORDS = """(
    SELECT *, string_split(line, ',') AS fields, len(string_split(line, ',')) AS field_count,
           printf('%04d-%02d-%02d', year, month, day) AS date
    FROM source_lines JOIN source_files USING (file_id)
    WHERE trim(line, ' ') <> ''
)"""


def parse_iso_date(expr: str) -> str:
    return f"""(
        CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'
             THEN try_cast({expr} AS DATE) END
    )"""


def payload_field(key: str) -> str:
    return f"""(
        CASE WHEN json_valid(event_data) THEN json_extract_string(event_data, '$.{key}') END
    )"""


def integer(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,18}}') THEN {expr}::BIGINT END)"


def parse_double(expr: str) -> str:
    pattern = r"-?[0-9]{1,18}(\.[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {expr}::DOUBLE END)"


def fault(layout: str) -> str:
    """Build SQL for a ``RECORDS`` row's parse error, given an expression naming its layout."""
    return f"""(
        CASE
            WHEN field_count < if({layout} IN ('sales', 'events'), 4, 3) THEN 'too_few_fields'
            WHEN {layout} = 'sales' AND field_count > 4
              OR {layout} = 'sales_short' AND field_count > 3 THEN 'too_many_fields'
            WHEN {layout} <> 'logs' AND fields[1] <> '' AND {integer("fields[1]")} IS NULL
              OR {layout} LIKE 'sales%' AND fields[3] <> '' AND {parse_double("fields[3]")} IS NULL
              OR {layout} = 'events' AND fields[-1] <> '' AND {integer("fields[-1]")} IS NULL
            THEN 'bad_number'
        END
    )"""


SALE_DAY = parse_iso_date("sale_date")
PAYLOAD_AMOUNT = f"try_cast({payload_field('amount')} AS DOUBLE)"

SALES_RECORDS = f"""(
    SELECT {integer("fields[1]")} AS id, nullif(fields[2], '') AS product,
           {parse_double("fields[3]")} AS amount,
           CASE WHEN feed = 'sales' THEN nullif(fields[4], '') END AS sale_date,
           year, month, feed, path, {fault("feed")} AS fault,
           count({fault("feed")}) OVER (PARTITION BY file_id) = 0 AS file_is_sound
    FROM {RECORDS}
    WHERE feed IN ('sales', 'sales_short')
)"""

EVENT_RECORDS = f"""(
    SELECT {integer("fields[1]")} AS user_id, nullif(fields[2], '') AS event_type,
           nullif(if(field_count < 4, fields[3], array_to_string(fields[3:-2], ',')), '')
               AS event_data,
           CASE WHEN field_count >= 4 THEN {integer("fields[-1]")} END AS timestamp, date
    FROM {RECORDS}
    WHERE feed = 'events'
)"""

LOG_RECORDS = f"""(
    SELECT nullif(fields[1], '') AS log_id,
           nullif(if(field_count < 3, fields[2], array_to_string(fields[2:-2], ',')), '')
               AS message,
           CASE WHEN field_count >= 3 THEN nullif(fields[-1], '') END AS level, year, month, day
    FROM {RECORDS}
    WHERE feed = 'logs'
)"""
