import math
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from partwise.llm import jobs
from partwise.llm.packing import assemble_sequences, pack_pieces
from partwise.llm.packing_plan import best_fit_decreasing, plan_packing, sequence_count
from partwise.llm.tokens import token_pieces
from tests.llm.corpus import (
    create_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, piece int, length long"
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 9))


def validate_and_get_pack_sizes(rows, capacity):
    pack_sizes = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == pack_sizes[row.sequence_id]
        pack_sizes[row.sequence_id] += row.length
    assert max(pack_sizes.values()) <= capacity
    return pack_sizes


@settings(max_examples=200)
@given(HISTOGRAMS)
def test_plan_packs_every_piece_once_within_capacity(histogram):
    packed_counts = Counter()
    for lengths, num_sequences in plan_packing(histogram, 40):
        assert sum(lengths) <= 40 and num_sequences > 0
        packed_counts.update(lengths * num_sequences)
    assert packed_counts == histogram


@settings(max_examples=200)
@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit_size = max(
            (size for size in pack_sizes if size + length <= 40), default=0
        )
        if best_fit_size:
            pack_sizes.remove(best_fit_size)
        pack_sizes.append(best_fit_size + length)
    actual = [
        sum(lengths)
        for lengths, n in best_fit_decreasing(histogram, 40)
        for _ in range(n)
    ]
    assert sorted(actual) == sorted(pack_sizes)


def test_exact_fit_packing_outperforms_best_fit_at_any_scale():
    histogram = {4: 10**12, 3: 2 * 10**12}
    assert plan_packing(histogram, 10) == [((4, 3, 3), 10**12)]
    assert sequence_count(best_fit_decreasing(histogram, 10)) > 1.1 * 10**12
    assert plan_packing({7: 2, 5: 2, 4: 4}, 20) == [((7, 5, 4, 4), 2)]


def test_long_pieces_use_no_more_sequences_than_best_fit():
    histogram = Counter(np.random.default_rng(0).integers(600, 1500, 3000).tolist())
    plan, baseline = (
        planner(histogram, 2048) for planner in (plan_packing, best_fit_decreasing)
    )
    assert sequence_count(plan) <= sequence_count(baseline)


def test_edge_case_pieces_are_packed_or_get_null_sequence_id(spark):
    rows = [(n, 0, 10 if n % 3 else 1 + n % 9) for n in range(300)] + [(7, 0, 4)] * 3
    rows += [(None, None, 5), (900, 0, None), (901, 0, 0), (902, 0, 11)]
    pieces_df = with_conflicting_columns(create_df(spark, rows, SCHEMA)).selectExpr(
        "*", "'old' AS offset"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert collect_sorted_tuples(
        packed_df.drop("sequence_id", "offset")
    ) == collect_sorted_tuples(pieces_df.drop("offset"))
    assert {row.doc_id for row in packed_df.collect() if row.sequence_id is None} == {
        900,
        901,
        902,
    }
    validate_and_get_pack_sizes(
        [row for row in packed_df.collect() if row.sequence_id is not None], 10
    )
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        pack_pieces(pieces_df.repartition(5), 10)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            token_pieces(create_df(spark, []), jobs.tokenizer_path(), 8, 0), 8
        ).collect()
        == []
    )


def test_documents_round_trip_through_assembled_sequences(spark, library_ids):
    texts = {
        0: None,
        1: "",
        2: generate_text(2, 3000),
        3: "a " * 15,
        **{n: generate_text(n, n) for n in range(4, 20)},
    }
    packed_df = pack_pieces(
        token_pieces(create_df(spark, texts.items()), jobs.tokenizer_path(), 16, 0), 16
    )
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    recovered = {doc_id: [] for doc_id in texts}
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(recovered[row.doc_id]) == 16 * row.piece
        recovered[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert recovered == {
        doc_id: [*library_ids(text), 0] for doc_id, text in texts.items()
    }


def test_job_matches_reference_tokenizer_and_packs_near_optimally(
    spark, sample_dir, sample_texts, library_ids
):
    rows = jobs.packed_sequences(spark, sample_dir).collect()
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = np.array([*library_ids(text), 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    pack_sizes = validate_and_get_pack_sizes(rows, 2048)
    assert len(pack_sizes) <= math.ceil(pack_sizes.total() / 2048) + 1
