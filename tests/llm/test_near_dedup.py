import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from partwise.llm import hyperminhash, jobs
from partwise.llm.arrays import lengths_to_offsets
from partwise.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from partwise.llm.shingles import intersection_sizes, shingle_sets
from partwise.llm.similarity import Similarity
from tests.llm.corpus import (
    mutate_text,
    create_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(rows, threshold_pct):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in sets}
    for (a, left), (b, right) in itertools.combinations(sets.items(), 2):
        if (
            left
            and labels[a] != labels[b]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        ((n, len(sets[n]), labels[n], n == labels[n]) for n in sets), key=repr
    )


def build_sketches(sets):
    return hyperminhash.sketch(
        np.concatenate([np.sort(hashes) for hashes in sets]),
        lengths_to_offsets(list(map(len, sets))),
    )


def test_hashed_shingle_intersections_match_exact_intersections():
    texts = [
        "",
        " \n",
        "a",
        "A\x0b",
        "a\x00",
        "a b c d",
        "a b c d e",
        "É a",
        "é a",
        "a\xa0b",
        "a a a a a a a",
    ]
    texts += ["x" * n + suffix for n in (7, 8, 63, 64, 500) for suffix in "ab"] + [
        generate_text(0, 6000),
        mutate_text(generate_text(0, 6000), 0, 50),
    ]
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    assert np.diff(offsets).tolist() == [len(shingles(text)) for text in texts]
    sizes = intersection_sizes(hashes, offsets)
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert sizes[a, b] == len(shingles(texts[a]) & shingles(texts[b]))


@pytest.mark.parametrize(
    ("size", "shared"), [(40, 30), (300, 0), (3000, 0), (3000, 2700)]
)
def test_corrected_jaccard_estimate_is_unbiased(size, shared):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (1500, 2 * size - shared), dtype=np.uint64
    )
    sizes = np.full(len(hashes), size)
    estimates, _ = hyperminhash.estimate_jaccard(
        build_sketches(hashes[:, :size]),
        build_sketches(hashes[:, -size:]),
        sizes,
        sizes,
    )
    standard_error = estimates.std() / len(hashes) ** 0.5
    assert estimates.mean() == pytest.approx(
        shared / (2 * size - shared), abs=4 * standard_error
    )


@pytest.mark.parametrize("block_shingles", [6000, 1 << 19])
def test_groups_near_similarity_threshold_match_brute_force(spark, block_shingles):
    base = generate_text("family", 200)
    chain = [generate_text("chain", 200)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], step, 2))
    words = [f"w{n}" for n in range(104)]
    texts = (
        [mutate_text(base, n, 1 + n % 4) for n in range(120)]
        + chain
        + [base.upper()] * 30
    )
    texts += [
        mutate_text(mutate_text(base, n // 2, 5), n, 1) for n in range(1000, 1060)
    ]
    texts += [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    texts += [None, None, "", " ", "two words", "Two\twords", "two words more"] + [
        generate_text("alone", 50)
    ] * 3
    texts += [
        generate_text("long", 150_000),
        mutate_text(generate_text("long", 150_000), 0, 1000),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        create_df(spark, rows), Similarity(85), block_shingles=block_shingles
    )
    assert collect_sorted_tuples(groups_df) == brute_force_near_dedup(rows, 85)


def test_deduplicates_identical_rows_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(n, 100) for n in range(3))
    expected = [(5, text_a), (5, text_b), (None, text_c), (6, None), (7, None)]
    duplicates = [
        (5, text_a),
        (None, mutate_text(text_a, 0, 1)),
        (9, mutate_text(text_b, 0, 1)),
        (None, text_c),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, duplicates + expected))
    )
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        with_conflicting_columns(create_df(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_tuples(
        jobs.near_duplicates(spark, sample_dir)
    ) == brute_force_near_dedup(sample_texts.items(), 85)
