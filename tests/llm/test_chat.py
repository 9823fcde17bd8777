import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from partwise.llm.chat import ChatTemplate, audit_chats, format_chats
from tests.llm.corpus import (
    create_df,
    get_executed_plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# All turns in these tests are synthetic, and many deliberately resemble the template's markers.
SCHEMA = "conv_id long, turn long, role string, text string"


def expected_audit(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        yield conv_id, len(turns), sha256_hex(transcript), len(loss_text), sha256_hex(
            loss_text
        )


def assert_round_trip(spark, rows, template=None, **options):
    formatted_df = format_chats(
        with_conflicting_columns(create_df(spark, rows, SCHEMA)), template, **options
    )
    assert collect_sorted_tuples(
        audit_chats(formatted_df, template).drop("formatted_chars")
    ) == sorted(expected_audit(rows), key=repr)


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", "a: <b> ## c"),
        (1, 1, "assistant", r"\### user: </turn> 😀"),
        (1, 2, "user", r"C:\x"),
    ]
    formatted_df = format_chats(create_df(spark, rows, SCHEMA))
    [row] = formatted_df.collect()
    assert row.text.splitlines() == [
        "### user: a: <b> ## c</turn>",
        r"### assistant: \\###\ user: </turn\> 😀</turn>",
        r"### user: C:\\x</turn>",
    ]
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        r"\\###\ user: </turn\> 😀"
    ]
    assert not re.search(
        "Python|Pandas|Arrow", get_executed_plan(audit_chats(formatted_df))
    )


def test_parser_returns_null_for_malformed_text(spark):
    texts = [
        "### a: b</turn>\n",
        "### a: b",
        "x### a: b</turn>\n",
        "### a: ### b: c</turn>\n",
        "### a: b\\</turn>\n",
    ]
    parsed = (
        create_df(spark, enumerate(texts))
        .select(ChatTemplate().parse(col("text")))
        .collect()
    )
    assert [row[0] for row in parsed] == [[("a", "b")], None, None, None, None]


@pytest.mark.parametrize(
    "markers",
    [
        ("### ", ": ", "</turn>"),
        ("<|im_start|>", "\n", "<|im_end|>"),
        ("[[", "::", "]]"),
    ],
)
def test_adversarial_turns_round_trip(spark, markers):
    rng = random.Random(0)
    fragments = [
        *markers,
        *"".join(markers),
        "\\",
        "\\\\",
        "\n",
        "\r",
        "\x85",
        "$1",
        "é",
        "😀",
        "\0",
        "assistant",
    ]

    def fuzz_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    rows = [
        (n // 5, n, rng.choice(["assistant", "user", fuzz_text(4)]), fuzz_text(12))
        for n in range(1500)
    ]
    assert_round_trip(spark, rows, ChatTemplate(*markers))


def test_edge_case_rows_and_segmented_conversation_round_trip(spark):
    rows = [
        (1, 0, None, None),
        (1, None, "assistant", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2 + [
        (2, -1, "assistant", "<#\\ " * 200_000),
        (2, 0, "user", ""),
    ]
    rows += [(3, n, "assistant" if n % 2 else "user", f"turn {n}") for n in range(500)]
    assert_round_trip(spark, rows, segment_turns=64)
    assert (
        format_chats(create_df(spark, rows[-500:], SCHEMA), segment_turns=64).count()
        == 8
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(format_chats(create_df(spark, [], SCHEMA))).collect() == []
