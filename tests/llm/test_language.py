import random
import zlib

import numpy as np
import pytest

from partwise.llm import jobs, language
from partwise.llm.language import LanguageFilters, gram_hashes, gram_slots
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    create_df,
    generate_text,
    with_conflicting_columns,
)

TRAINING_DOCS = [
    (n, generate_text(n, 80, lang), lang, "s")
    for n, lang in enumerate(list(SYLLABLES) * 30)
]


def build_bloom_slice(ngram_hashes):
    bits = np.zeros(1 << language.FILTER_BITS, dtype=bool)
    bits[np.concatenate(gram_slots(ngram_hashes))] = True
    return np.packbits(bits, bitorder="little").tobytes()


@pytest.fixture(scope="module")
def filters(spark):
    edge_case_rows = [
        (900, None, "xx", None),
        (901, "unlabelled", None, None),
        (None, generate_text(0, 9), "en", None),
    ]
    return language.fit_language_filters(
        with_conflicting_columns(
            create_df(spark, TRAINING_DOCS + edge_case_rows, DOCUMENT_SCHEMA)
        )
    )


def test_identifies_language_of_unseen_and_edge_case_texts(spark, filters):
    mostly_german = (
        generate_text(1, 20_000, "en") + " " + generate_text(1, 200_000, "de")
    )
    rows = [
        (1, generate_text("a", 6, "ru").upper()),
        (2, mostly_german),
        (3, None),
        (4, ""),
        (5, "12 ?! ½"),
    ]
    rows += [
        (None, generate_text("b", 6)),
        (6, generate_text("c", 6, "de")),
        (6, generate_text("c", 6, "de")),
    ]
    results = language.identify_languages(
        with_conflicting_columns(create_df(spark, rows)), filters
    ).collect()
    assert filters.languages == ("de", "en", "ru")
    assert [row.language for row in results] == [
        "ru",
        "de",
        "und",
        "und",
        "und",
        "en",
        "de",
        "de",
    ]
    assert all(
        row.score == 0 if row.language == "und" else 0.7 < row.score <= 1
        for row in results
    )


def test_filter_drops_only_unknown_or_excluded_languages(spark, filters):
    rows = [
        (1, generate_text("a", 30)),
        (2, generate_text("a", 30, "de")),
        (3, "καλημέρα κόσμε"),
        (4, None),
        (5, "7"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    assert (
        language.filter_by_language(docs_df, filters).collect() == docs_df.collect()[:2]
    )
    assert (
        language.filter_by_language(docs_df, filters, languages=["de"]).collect()
        == docs_df.collect()[1:2]
    )


def test_scores_correct_for_false_positives_of_saturated_bloom_filter():
    noise = np.random.default_rng(0).integers(0, 2**64, 900_000, dtype=np.uint64)
    slices = {
        "crowded": build_bloom_slice(noise),
        "en": build_bloom_slice(gram_hashes([generate_text(0, 12)])),
    }
    filters = LanguageFilters.from_slices(slices)
    [[saturated_score, english_score]] = filters.shares([generate_text(1, 3000)])
    assert saturated_score < 0.2 < english_score < filters.false_positive_rates[0]


def test_predict_handles_multiple_bit_planes_and_ties():
    texts = [
        "".join(
            random.Random(n).choices([chr(0x4E00 + 9 * n + k) for k in range(9)], k=200)
        )
        for n in range(19)
    ]
    slices = {
        f"l{n:02}": build_bloom_slice(gram_hashes([text]))
        for n, text in enumerate(texts)
    }
    predictions = LanguageFilters.from_slices(slices | {"twin": slices["l18"]}).predict(
        texts
    )
    assert predictions.field("language").to_pylist() == list(slices)


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    filters = language.fit_language_filters(create_df(spark, [], DOCUMENT_SCHEMA))
    docs_df = create_df(spark, [(1, "word"), (2, "123")])
    assert [
        row.language for row in language.identify_languages(docs_df, filters).collect()
    ] == ["und"] * 2
    assert [
        row.doc_id for row in language.filter_by_language(docs_df, filters).collect()
    ] == [1]
    assert language.identify_languages(create_df(spark, []), filters).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )


def test_job_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [
        (doc_id, text, "leak" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang, source)
        for doc_id, text, lang, source in TRAINING_DOCS
    ]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "length(text) AS n_chars"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in jobs.document_languages(spark, str(tmp_path)).collect()
    } == set(SYLLABLES)
