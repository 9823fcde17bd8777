"""Graph reports on web events: pages linked by navigation, and accounts linked by IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit

from partwise.functions.payloads import with_payload_fields
from partwise.operators.components import connected_components
from partwise.operators.pagerank import page_rank
from partwise.operators.sequences import with_previous
from partwise.operators.totals import with_group_totals
from partwise.reports.events import filter_attributable_events, is_type
from partwise.runtime.scratch import materialize
from partwise.shop import SESSION_GAP

# Prefix for IP address nodes in the account graph; every other node is a user id.
_ADDRESS = "@"


def page_transitions(events: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Compute the count, average time and outgoing share of each page-to-page transition."""
    transitions = materialize(
        _count_page_transitions(events, max_gap).dropna(subset="from_page")
    )
    outgoing_total = F.sum("transition_count").alias("leaving")
    return with_group_totals(transitions, ["from_page"], outgoing_total).select(
        *transitions.columns,
        (col("transition_count") / col("leaving")).alias("from_share"),
    )


def page_importance(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every viewed page, using transition counts as edge weights."""
    edges = _count_page_transitions(events, SESSION_GAP).select(
        "from_page", "to_page", "transition_count"
    )
    return page_rank(edges.toDF("source", "target", "weight"), iterations).toDF(
        "page", "score"
    )


def linked_accounts(events: DataFrame) -> DataFrame:
    """Group users that are connected, directly or transitively, by a shared login IP address.

    IP addresses are graph nodes, so a widely shared one adds an edge per user, not per user pair.
    """
    logins = events.where(is_type("login") & col("user_id").isNotNull())
    edges = (
        with_payload_fields(logins, ["ip"])
        .where(col("ip") != "")
        .select(col("user_id").cast("string"), concat(lit(_ADDRESS), "ip"))
    )
    users = (
        connected_components(edges)
        .where(~col("node").startswith(_ADDRESS))
        .select(col("node").try_cast("bigint").alias("user_id"), "component")
    )
    aggregates = F.min("user_id").alias("group_id"), count("*").alias("group_size")
    return with_group_totals(users, ["component"], *aggregates).drop("component")


def _count_page_transitions(events: DataFrame, max_gap: int) -> DataFrame:
    """Count views by previous and current page. ``from_page`` is null at the start of a session."""
    views = (
        with_payload_fields(
            filter_attributable_events(events).where(is_type("view")), ["page"]
        )
        .where(col("page").isNotNull())
        .select("user_id", "timestamp", "page")
        .distinct()
    )
    return (
        with_previous(views, "user_id", "timestamp", "page", max_gap)
        .groupBy(col("previous_page").alias("from_page"), col("page").alias("to_page"))
        .agg(
            count("*").alias("transition_count"),
            avg("seconds_since").alias("avg_seconds"),
        )
    )
