import hashlib
import re
from collections import Counter

import pytest

from partwise.errors import SizeLimitError
from partwise.llm import jobs, jobs_sql
from partwise.llm.exact_dedup import (
    drop_exact_copies,
    exact_copy_groups,
    frequent_groups,
    misra_gries,
)
from tests.llm.corpus import (
    assert_matches_sql,
    create_df,
    get_executed_plan,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_exact_dedup(rows):
    digests = {
        doc_id: hashlib.sha256((text or "").encode().lower()).digest()
        for doc_id, text in rows
    }
    sizes = Counter(digests.values())
    max_ids = {digests[doc_id]: doc_id for doc_id in sorted(digests)}
    groups = (
        (n, max_ids[digest], sizes[digest], n == max_ids[digest], digest)
        for n, digest in digests.items()
    )
    return sorted(groups, key=repr)


@pytest.mark.parametrize("counters", [3, 4096])
def test_duplicate_groups_match_brute_force_on_both_code_paths(spark, counters):
    long_text = generate_text(0, 200_000)
    texts = ["Hot TEXT", "hot text"] * 60 + [
        generate_text(n % 70, 8) for n in range(100)
    ]
    texts += [
        None,
        "",
        " ",
        "É a",
        "é a",
        "É A",
        long_text,
        long_text.upper(),
        long_text + "!",
    ]
    rows = list(enumerate(texts))
    assert collect_sorted_tuples(
        exact_copy_groups(create_df(spark, rows), counters=counters)
    ) == brute_force_exact_dedup(rows)


def test_merged_misra_gries_summaries_stay_within_error_bound(spark):
    items = [b"a"] * 400 + [b"b"] * 210 + [b"c"] * 150 + [b"%d" % n for n in range(240)]
    digests_df = create_df(spark, enumerate(items), "id long, digest binary")
    estimates = dict(misra_gries(digests_df.select("digest"), len(items), 4).collect())
    assert len(estimates) <= 4
    assert all(
        0 <= count - estimates.get(item, 0) <= 200
        for item, count in Counter(items).items()
    )
    assert collect_sorted_tuples(frequent_groups(digests_df, 4)) == [
        (b"a", 399, 400),
        (b"b", 609, 210),
    ]


@pytest.mark.parametrize("counters", [1, 4096])
def test_deduplicates_identical_rows_and_null_ids(spark, counters):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "A"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduped_df = drop_exact_copies(docs_df, counters=counters)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        with_conflicting_columns(create_df(spark, [(1, "a"), (None, "b"), (3, "")]))
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_copy_groups(create_df(spark, [])).collect() == []


def test_rejects_oversized_broadcast(spark):
    with pytest.raises(SizeLimitError):
        exact_copy_groups(create_df(spark, []), counters=10**9)


def test_job_matches_brute_force_without_python_udfs(
    spark, sample_dir, sample_texts, stored_plans
):
    result_df = jobs.exact_duplicates(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == [
        (*row[:4], row[4].hex())
        for row in brute_force_exact_dedup(sample_texts.items())
    ]
    assert_matches_sql(result_df, sample_dir, jobs_sql.EXACT_DUPLICATES)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*stored_plans, get_executed_plan(result_df)])
    )
