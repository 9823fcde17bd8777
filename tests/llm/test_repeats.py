import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from partwise.llm import jobs
from partwise.llm.arrays import flatten_bytes
from partwise.llm.prefix_free import parse_texts, suffix_order
from partwise.llm.repeats import remove_repeats
from tests.llm.corpus import (
    mutate_text,
    create_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        text[n : n + width] for _, text in texts for n in range(len(text) - width + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if substring_counts[text[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_equals_brute_force(spark, rows, width, **options):
    result_rows = remove_repeats(
        with_conflicting_columns(create_df(spark, rows)), width, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, width), key=repr
    )


def test_suffix_order_matches_naive_sort():
    rng = random.Random(0)
    base_text = generate_text(0, 150)
    texts = [
        mutate_text(base_text, n, 2)[
            rng.randrange(50) : rng.randrange(600, 900)
        ].encode()
        for n in range(25)
    ]
    texts += [
        b"a" * 300,
        b"ab" * 200,
        b"\0",
        b"\0\0\xff",
        base_text.encode(),
        base_text.encode(),
    ]
    content, offsets = flatten_bytes(pa.array(texts))
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    suffix_array = suffix_order(content, offsets, np.arange(len(content)))
    assert [suffixes[position] for position in suffix_array] == sorted(suffixes)


def test_repetitive_text_has_a_small_dictionary():
    content, offsets = flatten_bytes(
        pa.array([mutate_text(generate_text(0, 2000), n, 1) for n in range(50)])
    )
    assert len(parse_texts(content, offsets).dictionary) < len(content) / 10


@pytest.mark.parametrize("excerpts_per_lead", [3, 4096])
def test_injected_duplicates_and_edge_cases_match_brute_force(spark, excerpts_per_lead):
    passage = generate_text("passage", 60, "ru")
    boundary_text = generate_text("edge", 200)
    long_text = generate_text("long", 40_000)
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 30)}" for n in range(40)
    ]
    texts += [mutate_text(generate_text("near", 400), n, 6) for n in range(8)]
    texts += [
        f"<{boundary_text[:200]}>",
        f"[{boundary_text[:200]}]",
        f"<{boundary_text[300:499]}>",
        f"[{boundary_text[300:499]}]",
    ]
    texts += [boundary_text[600:700], boundary_text[700:800], boundary_text[600:800]]
    texts += [
        None,
        "",
        "z" * 200,
        "y" * 201,
        "ab" * 5000,
        "é" * 150,
        long_text + long_text[65_000:66_000],
    ]
    duplicate_text = generate_text("twice", 80)
    shared_id_text = generate_text("shared id", 80)
    rows = [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (None, passage),
        (901, shared_id_text),
        (901, shared_id_text[::-1]),
    ]
    assert_equals_brute_force(spark, rows, 200, excerpts_per_lead=excerpts_per_lead)


@pytest.mark.parametrize("width", [10, 24])
def test_dense_overlapping_duplicates_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (n, "".join(rng.choices("aaab" if width > 10 else "abc", k=rng.randrange(400))))
        for n in range(60)
    ]
    assert_equals_brute_force(spark, rows, width, excerpts_per_lead=20)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_substring_dedup(
            sample_texts.items(), 200
        )
    ]
    assert collect_sorted_tuples(jobs.repeated_passages(spark, sample_dir)) == sorted(
        expected, key=repr
    )
