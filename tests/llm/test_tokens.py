import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from partwise.llm import chunk_scan, jobs, transducer
from partwise.llm.merges import UnsupportedTokenizerError
from partwise.llm.tokens import count_tokens, token_pieces
from tests.llm.corpus import (
    create_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# Synthetic fragments that trigger special cases in normalization, pre-tokenization or BPE merges.
EDGE_CASE_FRAGMENTS = [
    *"aelrsvtdm''' \n!.<|>09éÉİΣß漢😀\x1c\x85\x00",
    chr(0x301),
    chr(0x338),
    "<|endoftext|>",
    "ing",
]


@pytest.fixture(scope="module")
def machine():
    with open(jobs.tokenizer_path(), encoding="utf-8") as file:
        return transducer.Transducer(file.read())


def encode_texts(machine, texts):
    ids, offsets = chunk_scan.encode(machine, texts)
    assert chunk_scan.count_tokens(machine, texts).tolist() == np.diff(offsets).tolist()
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


def test_edge_case_texts_match_reference_tokenizer(machine, library_ids):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(300)))
        for _ in range(400)
    ]
    assert encode_texts(machine, texts) == list(map(library_ids, texts))


@settings(max_examples=60)
@given(st.lists(st.text(max_size=200), min_size=1, max_size=20))
def test_arbitrary_texts_match_reference_tokenizer(machine, library_ids, texts):
    assert encode_texts(machine, texts) == list(map(library_ids, texts))


def test_words_that_span_many_chunks_and_blocks(machine, library_ids, monkeypatch):
    monkeypatch.setattr(chunk_scan, "BLOCK_CHUNKS", 50)
    monkeypatch.setattr(transducer, "MAX_STATES", 100)
    texts = [
        "a" * 20_001,
        "x" + "!" * 9000,
        "b" + "abc" * 3000,
        generate_text(1, 2000).replace(" ", ""),
    ]
    assert encode_texts(machine, texts) == list(map(library_ids, texts))


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(0)
    transitions, counts = rng.integers(0, 4, (2, 4, 37))
    end_states, totals = chunk_scan.compose_prefixes(transitions, counts)
    for start_state in range(4):
        state, total = start_state, 0
        for chunk in range(37):
            state, total = transitions[state, chunk], total + counts[state, chunk]
            assert (end_states[start_state, chunk], totals[start_state, chunk]) == (
                state,
                total,
            )


def test_counts_tokens_for_edge_case_rows(spark, library_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "né 12"),
        (3, "it's"),
        (3, "it's"),
        (4, generate_text(4, 250_000)),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(create_df(spark, rows)), jobs.tokenizer_path()
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(counts_df) == sorted(expected, key=repr)
    assert count_tokens(create_df(spark, []), jobs.tokenizer_path()).collect() == []


def test_supports_whitespace_preserving_tokenizer():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [
        "".join(rng.choices([*EDGE_CASE_FRAGMENTS, *"    \t"], k=rng.randrange(200)))
        for _ in range(300)
    ]
    texts += [" " * 1000 + "a", "7" * 999, generate_text(0, 500, "ru")]
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_texts(transducer.Transducer(tokenizer_json), texts) == expected


def test_unsupported_tokenizer_fails_count_tokens_but_works_for_token_pieces(
    spark, tmp_path
):
    path = str(tmp_path / "tokenizer.json")
    unsupported_tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    unsupported_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    unsupported_tokenizer.save(path)
    docs_df = create_df(spark, [(1, "Hello  there")])
    with pytest.raises(UnsupportedTokenizerError):
        count_tokens(docs_df, path)
    ids = np.frombuffer(token_pieces(docs_df, path, 100, 7).first().ids, "<u4")
    assert ids.tolist() == [*Tokenizer.from_file(path).encode("Hello  there").ids, 7]


def test_job_matches_reference_tokenizer(spark, sample_dir, sample_texts, library_ids):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert collect_sorted_tuples(jobs.token_counts(spark, sample_dir)) == sorted(
        expected, key=repr
    )
