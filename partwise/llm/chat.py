"""Render conversations as training text that is guaranteed to parse back into the same turns.

A template also defines a grammar with a deterministic parser. Each turn is rendered, parsed and
compared with the original, using progressively stricter escaping until it round-trips. Ordinary
text is left unchanged, and text that looks like a marker can never open or close a turn. All
processing runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from partwise.llm.columns import named
from partwise.runtime.scratch import materialize

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, ``separator``, the text, ``closing`` and a newline.

    Within the role and text, a backslash escapes the next character.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        if any(not marker or _ESCAPE in marker for marker in self._role_markers):
            raise ValueError("a marker can't be empty or hold a backslash")

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into (``role``, ``text``) structs; null unless it fully parses."""
        turns = regexp_extract_all(rendered, lit(rf"\G{self._turn_pattern}"), 0)
        is_full_match = regexp_like(rendered, lit(rf"\A(?:{self._turn_pattern})*+\z"))
        return when(is_full_match, transform(turns, self._read_turn))

    def escaped(self, role: Column, text: Column) -> Column:
        """Escape ``role`` and ``text`` with the least aggressive strategy that round-trips."""
        original = _turn(role, text)

        def keep_if_round_trips(candidate: Column) -> Column:
            parsed = self.parse(self.render(candidate))
            return when(parsed == array(original), candidate)

        strategies = zip(
            _escape_strategies(self._role_markers),
            _escape_strategies(self._text_markers),
            strict=True,
        )
        candidates = (
            _turn(escape_role(role), escape_text(text))
            for escape_role, escape_text in strategies
        )
        return coalesce(
            *(
                transform(array(candidate), keep_if_round_trips)[0]
                for candidate in candidates
            ),
            raise_error("the chat template is ambiguous"),
        )

    def render(self, turn: Column) -> Column:
        """Render an already escaped turn as text."""
        parts = (
            self.opening,
            turn["role"],
            self.separator,
            turn["text"],
            self.closing + "\n",
        )
        return concat(*map(lit, parts))

    @property
    def _text_markers(self) -> tuple[str, ...]:
        return self.opening, self.closing

    @property
    def _role_markers(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing

    @property
    def _turn_pattern(self) -> str:
        return (
            f"{_escape_regex(self.opening)}({_content_pattern(self._role_markers)}){_escape_regex(self.separator)}"
            rf"({_content_pattern(self._text_markers)}){_escape_regex(self.closing)}\n"
        )

    def _read_turn(self, rendered: Column) -> Column:
        parts = (
            regexp_extract(rendered, self._turn_pattern, group) for group in (1, 2)
        )
        return _turn(*map(unescape, parts))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 1024,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render conversations as training text, with one row per conversation segment.

    Returns the conversation ID, ``segment``, ``is_whole``, ``text`` and ``loss_spans``.

    Each segment covers ``segment_turns`` turn numbers so that no task collects an unbounded
    conversation; nearly all conversations fit in one segment. A loss span gives the zero-based
    ``start`` and the ``length``, in code points, of the text of a turn by one of ``loss_roles``.

    Null roles and texts become empty strings, and text is never truncated. Rows are ordered by
    turn number (nulls last), then role and text; duplicate rows are separate turns. Rows with a
    null ID form one conversation. Other columns are dropped, and empty input gives empty output.
    """
    template = template or ChatTemplate()
    normalized_df = turns.select(
        struct(named(id_column).alias("id")).alias("chat"),
        named(order_column).alias("turn"),
        make_valid_utf8(coalesce(named(role_column), lit(""))).alias("role"),
        make_valid_utf8(coalesce(named(text_column), lit(""))).alias("text"),
    ).withColumn(
        "segment", coalesce(floor(col("turn") / segment_turns), lit(2**63 - 1))
    )
    multi_segment_chats = materialize(
        normalized_df.groupBy("chat")
        .agg((F.min("segment") == F.max("segment")).alias("is_whole"))
        .where(~col("is_whole"))
    )

    turn_window = (
        Window.partitionBy("chat", "segment", "is_whole")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn = col("escaped")
    turn_length = length("rendered")
    header_length = length(turn["role"]) + len(template.opening + template.separator)
    rendered_df = (
        normalized_df.join(multi_segment_chats, "chat", "left")
        .withColumn("is_whole", col("is_whole").isNull())
        .withColumn("place", row_number().over(turn_window))
        .withColumn(
            "escaped", explode(array(template.escaped(col("role"), col("text"))))
        )
        .withColumn("rendered", template.render(turn))
        .withColumn(
            "start",
            F.sum(turn_length).over(turn_window.orderBy("place"))
            - turn_length
            + header_length,
        )
    )
    span = struct("start", length(turn["text"]).cast("long").alias("length"))
    loss_span = when(col("role").isin(*loss_roles), span)
    return (
        rendered_df.groupBy("chat", "segment", "is_whole")
        .agg(
            sort_array(collect_list(struct("place", "rendered"))).alias("turns"),
            sort_array(collect_list(loss_span)).alias("spans"),
        )
        .select(
            col("chat.id").alias(id_column),
            "segment",
            "is_whole",
            array_join("turns.rendered", "").alias("text"),
            col("spans").alias("loss_spans"),
        )
    )


def unescape(content: Column) -> Column:
    return regexp_replace(content, r"(?s)\\(.)", "$1")


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss spans, concatenated without separators and unescaped."""
    parts = transform(
        spans, lambda span: substring(text, span["start"] + 1, span["length"])
    )
    return unescape(array_join(parts, ""))


def audit_chats(
    segments: DataFrame,
    template: ChatTemplate | None = None,
    *,
    id_column: str = "conv_id",
) -> DataFrame:
    """Parse and checksum formatted conversations for comparison with the source or another run.

    Returns one row per conversation: ``n_turns`` and ``turns_sha256`` of the parsed turns (role and
    text, each followed by a newline), ``loss_chars`` and ``loss_sha256`` of ``extract_loss_text``,
    and ``formatted_chars``. Hashing needs a single string, so all segments of a conversation are
    collected into one row.
    """
    parsed = (template or ChatTemplate()).parse(col("text"))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed_df = segments.withColumn("turns", explode(array(parsed))).select(
        named(id_column).alias("id"),
        "segment",
        "is_whole",
        size("turns").cast("long").alias("n_turns"),
        length("text").cast("long").alias("formatted_chars"),
        array_join(lines, "").alias("lines"),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )

    def concat_segments(name: str) -> Column:
        sorted_segments = sort_array(collect_list(struct("segment", name)))
        return array_join(sorted_segments[name], "").alias(name)

    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    multi_segment_df = parsed_df.where(~col("is_whole"))
    merged_df = multi_segment_df.groupBy("id").agg(
        *sums, concat_segments("lines"), concat_segments("loss")
    )
    return (
        parsed_df.where("is_whole")
        .select(merged_df.columns)
        .union(merged_df)
        .select(
            col("id").alias(id_column),
            "n_turns",
            sha2("lines", 256).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):X}}}" for character in text)


def _content_pattern(markers: Sequence[str]) -> str:
    """Build a regex that matches up to the first unescaped marker; never backtracks or recurses."""
    first_chars = _escape_regex("".join(marker[0] for marker in markers))
    return rf"(?s:[^\\{first_chars}]++|\\.|(?!{'|'.join(map(_escape_regex, markers))})[^\\])*+"


def _escape_strategies(markers: Sequence[str]) -> list[Callable[[Column], Column]]:
    """Return escape functions, from least to most aggressive.

    The levels are cumulative: no escaping, backslashes, complete markers, every marker character.
    """
    marker_end_patterns = (
        f"(?<={_escape_regex(marker[:-1])}){_escape_regex(marker[-1])}"
        for marker in markers
    )
    patterns = (
        r"\\",
        "|".join([r"\\", *marker_end_patterns]),
        rf"[\\{_escape_regex(''.join(markers))}]",
    )
    escape_fns = (
        partial(regexp_replace, pattern=pattern, replacement=r"\\$0")
        for pattern in patterns
    )
    return [lambda content: content, *escape_fns]
