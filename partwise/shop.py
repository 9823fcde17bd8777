"""Table definitions for a shop's warehouse, and the file feeds that populate them."""

from __future__ import annotations

from partwise.catalog import TableName, define_table

SALES = define_table(
    "id bigint, product string, amount double, sale_date string",
    "year int, month int",
    "parquet",
)
SHORT_SALES = define_table(
    "id bigint, product string, amount double", "year int, month int", "parquet"
)
EVENTS = define_table(
    "user_id bigint, event_type string, event_data string, timestamp bigint",
    "date string",
    "orc",
    free_text_column="event_data",
)
LOGS = define_table(
    "log_id string, message string, level string",
    "year int, month int, day int",
    "textfile",
    free_text_column="message",
)

# Maps each feed to the table definition whose data columns its files contain.
FEED_DEFINITIONS = {
    "sales": SALES,
    "sales_short": SHORT_SALES,
    "events": EVENTS,
    "logs": LOGS,
}

# Target table for each current feed.
FEED_TABLES = {
    "sales": TableName("analytics", "sales_data"),
    "events": TableName("analytics", "user_events"),
    "logs": TableName("default", "logs"),
}

# Ordering columns for deduplicating revisions of a sale; the revision that sorts highest is kept.
REVISION_PRECEDENCE = ("exported_at", "year", "month", "amount", "product", "sale_date")

# Inactivity timeout in seconds; a longer gap ends a session.
SESSION_GAP = 1800
