"""Point-in-time filtering of web captures against blocklists and allowlists.

Timestamped list entries are converted to validity intervals. For each capture and matching rule,
an as-of join finds the latest interval starting at or before the fetch time. Both steps partition
by rule and time period, and captures are salted in proportion to their count per rule and period,
so hot hosts and frequently updated rules don't cause skew. Only URLs and timestamps are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    last,
    lead,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from partwise.llm.columns import named
from partwise.llm.execution import Store, staging
from partwise.runtime.frames import collect_control
from partwise.runtime.scratch import materialize

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"

# In ascending precedence, to break ties between entries with the same rule, list and timestamp.
ACTIONS = ("remove", "allow", "block")

_PERIOD_MICROS = 7 * 24 * 3600 * 10**6
_MAX_RULE_SHAPES = 10_000
_RULE_COLUMNS = ["rule", "list_name"]

# Optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = (
    r"(?s)^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^/?#:\s]++)(?::\d*+)?+(/[^?#]*?)?(?:[?#].*+|\s*+)\z"
)


def validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert ``ENTRY_SCHEMA`` entries into validity intervals for each rule and list.

    A pattern is a host, which also matches its subdomains, and an optional prefix of whole path
    segments. An entry blocks or allows from ``effective_at`` up to, but not including, the next
    entry for its rule and list or its own ``expires_at``; ``remove`` only closes the previous
    interval. A null ``effective_at`` or ``expires_at`` is unbounded, and a null list name becomes
    an empty string. Entries without a host or a known action are ignored. Timestamp ties are
    broken by action (block, then allow, then remove) and then by the latest expiry.

    The output columns are ``rule``, its number of ``labels`` and ``segments``, ``list_name``,
    ``action``, and ``valid_from`` and ``valid_to`` in microseconds (int64 min/max if unbounded).
    """
    parsed_df = _with_url_parts(
        entries_df.select(
            "list_name", "pattern", "action", "effective_at", "expires_at"
        ),
        "pattern",
    )
    changes_df = (
        parsed_df.select(
            _format_rule(col("labels"), col("segments")).alias("rule"),
            size("labels").alias("labels"),
            size("segments").alias("segments"),
            coalesce("list_name", lit("")).alias("list_name"),
            array_position(lit(list(ACTIONS)), lower("action")).alias("strength"),
            coalesce(_to_micros(col("effective_at")), lit(-(2**63))).alias(
                "valid_from"
            ),
            coalesce(_to_micros(col("expires_at")), lit(2**63 - 1)).alias("expiry"),
        )
        .where((col("labels") > 0) & (col("strength") > 0))
        .groupBy(*_RULE_COLUMNS, "labels", "segments", "valid_from")
        .agg(F.max(struct("strength", "expiry")).alias("entry"))
        .withColumn("period", _period_index("valid_from"))
    )
    next_periods_df = (
        changes_df.groupBy(*_RULE_COLUMNS, "period")
        .agg(F.min("valid_from").alias("opening"))
        .withColumn(
            "opening",
            lead("opening").over(Window.partitionBy(_RULE_COLUMNS).orderBy("period")),
        )
    )
    next_in_period = lead("valid_from").over(
        Window.partitionBy(*_RULE_COLUMNS, "period").orderBy("valid_from")
    )
    return (
        changes_df.join(next_periods_df, [*_RULE_COLUMNS, "period"])
        .select(
            "rule",
            "labels",
            "segments",
            "list_name",
            element_at(lit(list(ACTIONS)), col("entry.strength").cast("int")).alias(
                "action"
            ),
            "valid_from",
            least(next_in_period, "opening", "entry.expiry").alias("valid_to"),
        )
        .where((col("action") != "remove") & (col("valid_from") < col("valid_to")))
    )


def classify_captures(
    captures_df: DataFrame,
    entries_df: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
    slice_rows: int = 100_000,
) -> DataFrame:
    """Return each capture's id, ``verdict``, ``kept`` flag, and applied ``rule`` and ``list_name``.

    The ``validity_intervals`` matching a capture's URL and time are ranked by longest host, then
    longest path, then block over allow, then the list name that sorts last. The verdict is
    ``block``, ``allow`` or ``unlisted``, and ``kept`` is true for the last two. Matching ignores
    scheme, user, port, query, fragment and host case. IP addresses must match exactly.

    A URL that is null, empty or without a host is marked ``bad_url``; otherwise a null time is
    marked ``undated``. Both set ``kept`` to false. URLs are never truncated. Rows with null ids and
    duplicate rows are preserved, other columns are dropped, and empty input gives empty output.
    """
    fetches_df = captures_df.select(
        named(id_column).alias("id"),
        named(url_column).alias("url"),
        _to_micros(named(time_column)).alias("time"),
    )
    with staging(captures_df.sparkSession, "url-lists") as store:
        intervals_df = store(validity_intervals(entries_df))
        parsed_df = _with_url_parts(fetches_df, "url").drop("url")
        fetches_df = store(
            parsed_df.withColumn("capture", monotonically_increasing_id())
        )
        active_df = _active_intervals(
            _build_rule_lookups(fetches_df, intervals_df),
            intervals_df,
            slice_rows,
            store,
        )
        precedence = struct(
            "interval.labels", "interval.segments", "interval.action", *_RULE_COLUMNS
        )
        decisions_df = active_df.groupBy("capture").agg(
            F.max(precedence).alias("decision")
        )
        verdict = (
            when(size("labels") == 0, "bad_url")
            .when(col("time").isNull(), "undated")
            .otherwise(coalesce("decision.action", lit("unlisted")))
        )
        return materialize(
            fetches_df.join(decisions_df, "capture", "left").select(
                col("id").alias(id_column),
                verdict.alias("verdict"),
                verdict.isin("allow", "unlisted").alias("kept"),
                "decision.rule",
                "decision.list_name",
            )
        )


def _with_url_parts(df: DataFrame, url_column: str) -> DataFrame:
    """Add the host ``labels`` and path ``segments`` as array columns."""
    host, path = (
        regexp_extract(coalesce(url_column, lit("")), _URL_PATTERN, n) for n in (1, 2)
    )
    is_ip_address = host.rlike(r"^(\[.*|\d+(\.\d+){3})$")
    labels = when(is_ip_address, array(lower(host))).otherwise(
        split(lower(host), r"\.")
    )
    return df.withColumns(
        {
            "labels": array_remove(labels, ""),
            "segments": array_remove(split(path, "/"), ""),
        }
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_micros(timestamp: Column) -> Column:
    return unix_micros(timestamp.cast("timestamp"))


def _period_index(micros_column: str) -> Column:
    return expr(f"{micros_column} div {_PERIOD_MICROS}")


def _build_rule_lookups(fetches_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Explode captures into join keys, one per applicable rule shape (label and segment count)."""
    shapes = intervals_df.select("labels", "segments").distinct()
    shapes = [
        list(shape)
        for shape in collect_control(shapes, "shapes of rule", _MAX_RULE_SHAPES)
    ]
    num_labels = col("shape")[0]
    num_segments = col("shape")[1]
    rule = _format_rule(
        F.slice("labels", -num_labels, num_labels), F.slice("segments", 1, num_segments)
    )
    return (
        fetches_df.where(col("time").isNotNull())
        .withColumn("shape", explode(lit(shapes).cast("array<array<int>>")))
        .where((num_labels <= size("labels")) & (num_segments <= size("segments")))
        .select(
            "capture", "time", _period_index("time").alias("period"), rule.alias("rule")
        )
    )


def _active_intervals(
    lookups_df: DataFrame, intervals_df: DataFrame, slice_rows: int, store: Store
) -> DataFrame:
    """As-of join each lookup to the ``interval`` active at its timestamp in each list."""
    salt_counts_df = lookups_df.groupBy("rule", "period").agg(
        ceil(count("*") / slice_rows).alias("salts")
    )
    in_period = col("period").between(
        _period_index("valid_from"), _period_index("valid_to")
    )
    overlapping_df = store(intervals_df.join(salt_counts_df, "rule").where(in_period))
    rule_periods_df = store(
        overlapping_df.select(*_RULE_COLUMNS, "period", "salts").distinct()
    )

    partition_keys = [*_RULE_COLUMNS, "period", "salt"]
    exploded_salts = explode(sequence(lit(0), col("salts") - 1))
    salted_intervals_df = overlapping_df.withColumn("salt", exploded_salts).select(
        *partition_keys,
        col("valid_from").alias("time"),
        struct("labels", "segments", "action", "valid_to").alias("interval"),
    )
    salted_lookups_df = (
        lookups_df.join(rule_periods_df, ["rule", "period"])
        .withColumn("salt", pmod(xxhash64("capture"), "salts"))
        .select(*partition_keys, "time", "capture")
    )
    as_of_window = (
        Window.partitionBy(partition_keys)
        .orderBy("time", asc_nulls_first("capture"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_intervals_df.unionByName(salted_lookups_df, allowMissingColumns=True)
        .withColumn("interval", last("interval", ignorenulls=True).over(as_of_window))
        .where(col("capture").isNotNull() & (col("time") < col("interval.valid_to")))
    )
