"""Skew-resistant sessionization.

A window partitioned only by key would send a shared account's entire history to a single task.
Instead, partial sessions (*pieces*) are built within time slices and then merged across slice
boundaries, which requires only each key's first and last piece per slice.

The input is *spans*: a key, ``start_timestamp`` and ``end_timestamp``, the flags ``opens`` (this
span always starts a session) and ``closes`` (it always ends one), and measures to sum. Spans that
start in the same second share a session. Use ``Sessionizer.spans`` to convert events to spans; it
ensures that a key has no more spans in a slice than the slice has seconds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    when,
)

from partwise.functions.times import DAY, period_start
from partwise.runtime.scratch import materialize

START, END = "start_timestamp", "end_timestamp"
OPENS, CLOSES = "opens", "closes"
SLICE = "slice_start"
PIECE_NO = "piece_no"
SESSION_NO = "session_no"
LAST_END = "last_end"


@dataclass(frozen=True)
class Sessionizer:
    """Merges a key's spans that overlap or are at most ``max_gap`` seconds apart."""

    key: str
    max_gap: int
    measures: Sequence[str]
    slice_seconds: int = DAY

    def spans(self, events_df: DataFrame) -> DataFrame:
        """Convert point events to spans, partitioned so that ``pieces`` needs no further shuffle.

        Pre-aggregating events per second costs an extra shuffle, so it is done only where a key's
        slice has more events than seconds. ``events_df`` is read more than once.
        """
        sliced_df = events_df.withColumn(SLICE, self._slice())
        slice_keys = [self.key, SLICE]
        counts_df = sliced_df.groupBy(slice_keys).agg(count("*").alias("_events"))
        hot_slices_df = materialize(
            counts_df.where(col("_events") > self.slice_seconds)
        )
        if not hot_slices_df.isEmpty():
            per_second_df = (
                sliced_df.join(hot_slices_df, slice_keys, "left_semi")
                .groupBy(self.key, START)
                .agg(*self._flags(), *self._sums())
            )
            events_df = (
                sliced_df.join(hot_slices_df, slice_keys, "left_anti")
                .drop(SLICE)
                .unionByName(per_second_df)
            )
        # Use an explicit count: AQE coalesces partitions by shuffle size, and these rows are small.
        num_partitions = int(
            events_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return events_df.repartition(
            num_partitions, self.key, self._slice()
        ).withColumn(END, col(START))

    def sessions(self, spans_df: DataFrame) -> DataFrame:
        """Return each session's key, ``session_no``, start, end and summed measures.

        Each key's sessions are numbered from 1 in time order.
        """
        return self.join_pieces(materialize(self.pieces(spans_df)))

    def pieces(self, spans_df: DataFrame) -> DataFrame:
        """Build partial sessions per slice, numbered by ``piece_no`` within each ``slice_start``.

        Only the last piece of a slice has ``last_end``, the latest end time in that slice. Pieces
        are valid spans, so stored pieces can be merged again with new spans.
        """
        slice_window = Window.partitionBy(self.key, SLICE).orderBy(START)
        same_second_window = slice_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        previous_end = F.max(END).over(preceding_window)
        continues_session = self._continues(
            previous_end, lag(CLOSES).over(slice_window)
        )
        is_same_second = lag(START).over(slice_window).eqNullSafe(col(START))
        is_last = lead(START).over(slice_window).isNull()
        boundary_exprs = {
            "_starts": (~(is_same_second | continues_session)).cast("int"),
            LAST_END: when(is_last, greatest(END, previous_end)),
        }
        return (
            spans_df.withColumn(SLICE, self._slice())
            .withColumns(
                {
                    flag: bool_or(flag).over(same_second_window)
                    for flag in (OPENS, CLOSES)
                }
            )
            .withColumns(boundary_exprs)
            .withColumn(PIECE_NO, F.sum("_starts").over(running_window))
            .groupBy(self.key, SLICE, PIECE_NO)
            .agg(*self._totals(), *self._flags(), F.max(LAST_END).alias(LAST_END))
        )

    def join_pieces(self, pieces_df: DataFrame) -> DataFrame:
        """Merge materialized pieces into complete sessions, which may cross any number of slices.

        A piece between the first and last of its slice is already a complete session. It only
        needs a session number, which is offset from that of the slice's first piece.
        """
        pieces_df = pieces_df.where(col(self.key).isNotNull() & col(SLICE).isNotNull())
        is_boundary = (col(PIECE_NO) == 1) | col(LAST_END).isNotNull()
        boundary_df = materialize(self._join_borders(pieces_df.where(is_boundary)))
        interior_df = (
            pieces_df.where(~is_boundary)
            .join(boundary_df.select(self.key, SLICE, SESSION_NO), [self.key, SLICE])
            .withColumn(SESSION_NO, col(SESSION_NO) + col(PIECE_NO) - 1)
        )
        columns = [self.key, SESSION_NO, START, END, *self.measures]
        return boundary_df.select(columns).union(interior_df.select(columns))

    def _join_borders(self, boundary_df: DataFrame) -> DataFrame:
        """Merge pieces across slice boundaries and number the resulting sessions.

        A session followed by interior pieces carries the ``slice_start`` of those pieces.
        """
        key_window = Window.partitionBy(self.key).orderBy(START)
        continues_session = self._continues(
            lag(LAST_END).over(key_window), lag(CLOSES).over(key_window)
        )
        piece_offset = col(PIECE_NO) - 1
        boundary_exprs = {
            "_started": when(piece_offset > 0, piece_offset).otherwise(
                (~continues_session).cast("int")
            ),
            SLICE: when(lead(PIECE_NO).over(key_window) > 2, self._slice()),
        }
        return (
            boundary_df.withColumns(boundary_exprs)
            .withColumn(SESSION_NO, F.sum("_started").over(key_window))
            .groupBy(self.key, SESSION_NO)
            .agg(*self._totals(), F.max(SLICE).alias(SLICE))
        )

    def _slice(self) -> Column:
        return period_start(col(START), self.slice_seconds)

    def _continues(self, previous_end: Column, previous_closes: Column) -> Column:
        is_within_gap = col(START) - previous_end <= self.max_gap
        return coalesce(is_within_gap & ~col(OPENS) & ~previous_closes, lit(False))

    def _totals(self) -> list[Column]:
        return [F.min(START).alias(START), F.max(END).alias(END), *self._sums()]

    def _sums(self) -> list[Column]:
        return [F.sum(measure).alias(measure) for measure in self.measures]

    def _flags(self) -> list[Column]:
        return [bool_or(flag).alias(flag) for flag in (OPENS, CLOSES)]
