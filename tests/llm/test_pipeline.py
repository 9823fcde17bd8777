from collections import Counter

import numpy as np

import corpus_pipeline
from partwise.runtime.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    mutate_text,
    create_df,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = [
    (n, generate_text(n, 150, lang), lang, f"s{n % 4}")
    for n, lang in enumerate(list(SYLLABLES) * 12)
]
CLEAN_DOCS += [
    (40, generate_text(40, 30_000), None, None),
    (None, generate_text(41, 90), "en", "s0"),
]


def test_each_stage_removes_only_expected_rows(spark, library_ids):
    unknown_language_docs = [
        (50, None, "en", "s0"),
        (51, "", None, None),
        (52, "1 2 3", "de", "s1"),
        (53, "καλημέρα κόσμε", None, "s1"),
    ]
    exact_duplicates = [(-1, CLEAN_DOCS[0][1].upper(), "en", "s0"), CLEAN_DOCS[1]]
    near_duplicates = [(60, mutate_text(CLEAN_DOCS[2][1], 0, 2), "ru", "s3")]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            CLEAN_DOCS + unknown_language_docs + exact_duplicates + near_duplicates,
            DOCUMENT_SCHEMA,
        )
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))

    assert all(df.columns == docs_df.columns for df in stage_dfs[:-1])
    language_filtered, exact_deduped, near_deduped, mixed = (
        Counter(row[:4] for row in df.collect()) for df in stage_dfs[1:5]
    )
    assert language_filtered == Counter(CLEAN_DOCS + exact_duplicates + near_duplicates)
    assert exact_deduped == Counter(CLEAN_DOCS + near_duplicates)
    assert near_deduped == Counter(CLEAN_DOCS)
    assert set(mixed) <= set(CLEAN_DOCS) and set(mixed.values()) == {1, 2}

    token_counts = Counter()
    for row in stage_dfs[-1].collect():
        token_counts.update(
            (row.doc_id, token) for token in np.frombuffer(row.ids, "<u4").tolist()
        )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text, *_ in mixed.elements()
        for token in [*library_ids(text), 0]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, [], f"{DOCUMENT_SCHEMA}, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
