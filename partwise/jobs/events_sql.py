"""DuckDB reference queries for the event reports."""

from partwise.jobs.shared_sql import (
    ATTRIBUTABLE_EVENTS,
    EVENT_DAY,
    EVENT_TIME,
    PAYLOAD_AMOUNT,
    STORED_EVENTS,
    IS_VALID_EVENT_TIME,
    payload_field,
)

EVENT_TIMELINE = f"""
    SELECT user_id, event_type, event_data, {EVENT_TIME} AS event_time, date
    FROM user_events
    ORDER BY timestamp NULLS FIRST
"""

EVENT_PAYLOAD_FLATTEN = f"""
    SELECT user_id, event_type, timestamp,
           CASE WHEN json_valid(event_data) THEN json_type(event_data) = 'OBJECT' ELSE false END
               AS payload_ok,
           {payload_field("ip")} AS ip, {payload_field("page")} AS page, {payload_field("element")} AS element,
           {payload_field("id")} AS item_id, {payload_field("session")} AS session_id,
           {payload_field("product")} AS product, {PAYLOAD_AMOUNT} AS amount, date
    FROM ({STORED_EVENTS})
"""

DAILY_EVENT_ACTIVITY = """
    SELECT date, count(*) AS event_count, count(*) FILTER (event_type = 'login') AS login_count,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'click') AS click_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count,
           count(*) FILTER (event_type = 'logout') AS logout_count,
           event_count - login_count - view_count - click_count - purchase_count - logout_count
               AS other_count,
           count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (date = first_date) AS new_users
    FROM (SELECT *, min(date) OVER (PARTITION BY user_id) AS first_date FROM user_events)
    GROUP BY date
"""

USER_SESSIONS = f"""
    WITH seconds AS (
        SELECT user_id, timestamp, count(*) AS events,
               count(*) FILTER (event_type = 'purchase') AS purchases,
               count(*) FILTER (event_type = 'login') AS logins,
               count(*) FILTER (event_type = 'logout') AS logouts
        FROM {ATTRIBUTABLE_EVENTS}
        GROUP BY ALL
    ), marked AS (
        SELECT *, coalesce(
            timestamp - lag(timestamp) OVER w > 1800 OR logins > 0 OR lag(logouts) OVER w > 0, true
        ) AS starts
        FROM seconds
        WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)
    ), numbered AS (
        SELECT *,
               count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY timestamp) AS session_no
        FROM marked
    )
    SELECT user_id, session_no, min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp,
           sum(events)::BIGINT AS event_count, sum(purchases)::BIGINT AS purchase_count
    FROM numbered
    GROUP BY ALL
"""


def _funnel_stage_sql(event_type: str, previous_stage: str) -> str:
    return f"""(
        SELECT user_id, day, min(timestamp) AS reached
        FROM events JOIN {previous_stage} USING (user_id, day)
        WHERE event_type = '{event_type}' AND timestamp > {previous_stage}.reached
        GROUP BY ALL
    )"""


PURCHASE_FUNNEL = f"""
    WITH events AS (SELECT *, {EVENT_DAY}::VARCHAR AS day FROM {ATTRIBUTABLE_EVENTS}),
    logins AS (
        SELECT user_id, day, min(timestamp) AS reached
        FROM events WHERE event_type = 'login' GROUP BY ALL
    ),
    views AS {_funnel_stage_sql("view", "logins")},
    clicks AS {_funnel_stage_sql("click", "views")},
    purchases AS {_funnel_stage_sql("purchase", "clicks")}
    SELECT day AS event_day, count(*) AS login_users, count(views.reached) AS view_users,
           count(clicks.reached) AS click_users, count(purchases.reached) AS purchase_users
    FROM logins
    LEFT JOIN views USING (user_id, day)
    LEFT JOIN clicks USING (user_id, day)
    LEFT JOIN purchases USING (user_id, day)
    GROUP BY day
"""

WEEKLY_RETENTION = f"""
    WITH visits AS (
        SELECT user_id, date_trunc('week', {EVENT_DAY})::DATE AS week,
               min(week) OVER (PARTITION BY user_id) AS cohort
        FROM {ATTRIBUTABLE_EVENTS}
    ), sizes AS (
        SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY cohort
    )
    SELECT cohort::VARCHAR AS cohort_week, ((week - cohort) // 7)::INT AS week_offset,
           count(DISTINCT user_id) AS active_users, cohort_users,
           active_users / cohort_users AS retention
    FROM visits JOIN sizes USING (cohort)
    GROUP BY cohort, week, cohort_users
"""

PURCHASE_LOGIN_MATCH = f"""
    WITH purchases AS (
        SELECT user_id, timestamp, {payload_field("product")} AS product, {PAYLOAD_AMOUNT} AS amount,
               CASE WHEN {IS_VALID_EVENT_TIME} THEN timestamp ELSE 0 END AS moment
        FROM user_events
        WHERE event_type = 'purchase'
    ), logins AS (
        SELECT user_id, timestamp AS login_timestamp, min({payload_field("ip")}) AS login_ip
        FROM {ATTRIBUTABLE_EVENTS}
        WHERE event_type = 'login'
        GROUP BY ALL
    )
    SELECT p.user_id, p.timestamp, product, amount, login_timestamp, login_ip
    FROM purchases p ASOF LEFT JOIN logins l ON p.user_id = l.user_id AND moment >= login_timestamp
"""

PAGE_TRANSITIONS = f"""
    WITH views AS (
        SELECT DISTINCT user_id, timestamp, {payload_field("page")} AS page
        FROM {ATTRIBUTABLE_EVENTS}
        WHERE event_type = 'view' AND page IS NOT NULL
    ), moves AS (
        SELECT lag(page) OVER w AS from_page, page AS to_page,
               timestamp - lag(timestamp) OVER w AS seconds
        FROM views
        WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, page)
    )
    SELECT from_page, to_page, count(*) AS transition_count, avg(seconds) AS avg_seconds,
           count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS from_share
    FROM moves
    WHERE seconds <= 1800
    GROUP BY from_page, to_page
"""

VIEWED_PAGES = f"""
    SELECT DISTINCT {payload_field("page")} AS page
    FROM {ATTRIBUTABLE_EVENTS}
    WHERE event_type = 'view' AND page IS NOT NULL
"""

LOGIN_ADDRESSES = f"""
    SELECT user_id, {payload_field("ip")} AS ip
    FROM user_events
    WHERE event_type = 'login' AND user_id IS NOT NULL AND ip <> ''
"""
