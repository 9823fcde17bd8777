import re
from collections import Counter

import pytest
from pyspark.sql.functions import sqrt

from partwise.llm import jobs
from partwise.llm.mixing import (
    Recipe,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from partwise.runtime.session import session_settings
from tests.llm.corpus import (
    WITHOUT_SKEW_HANDLING,
    create_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot", "hot", "hot", "Zebra", "é", None, "a", "hot"]
ROWS = [(n, generate_text(n, 1 + n * 7 % 23), SOURCES[n % 8]) for n in range(400)]
ROWS += [
    (400, None, "blank"),
    (401, " \t\n", "blank"),
    (402, "", "a"),
    (403, "a\xa0b\x0bc", "tiny"),
]


def reference_mixing_targets(sizes, weights, budget, epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            s: epochs * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(create_df(spark, ROWS, SCHEMA), jobs.training_recipe())


def test_targets_match_iterative_reallocation_and_are_met_within_tolerance(plan):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").encode().split())
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_mixing_targets(
        sizes, dict(zip(sources, [5, 2, 1] * 3)), 1.5 * sizes.total(), 2
    )
    for row in plan.collect():
        source = ROWS[row.doc_id][2]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert len(row.positions) <= 2
        sampled_sizes[source] += row.size * len(row.positions)
    assert all(-23 < sampled_sizes[source] - targets[source] < 46 for source in sizes)
    assert 0 <= 1.5 * sizes.total() - sampled_sizes.total() < 23


def test_positions_are_contiguous_and_ordered_by_finish_time(plan):
    schedule = sorted(
        (pos, row.size, row) for row in plan.collect() for pos in row.positions
    )
    running_totals, finish_times = Counter(), []
    for position, size, row in schedule:
        assert position == running_totals.total()
        running_totals[ROWS[row.doc_id][2]] += size
        finish_times.append(running_totals[ROWS[row.doc_id][2]] / row.target)
    assert finish_times == sorted(finish_times)


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 37}):
        assert collect_sorted_tuples(
            plan_mix(create_df(spark, ROWS[::-1], SCHEMA), jobs.training_recipe())
        ) == collect_sorted_tuples(plan)


@pytest.mark.parametrize("hot, rare", [("hot", None), (None, "rare")])
def test_hot_source_is_excluded_from_shuffle_join(spark, stored_plans, hot, rare):
    sources = [hot] * 300 + [rare] + [f"site{n}" for n in range(599)]
    docs_df = create_df(
        spark, [(n, "a b", source) for n, source in enumerate(sources)], SCHEMA
    )
    with session_settings(spark, WITHOUT_SKEW_HANDLING):
        rows = plan_mix(docs_df, jobs.training_recipe()).collect()
    assert [row.source_size for row in sorted(rows)] == [600] * 300 + [2] * 600
    join_plans = [plan for plan in stored_plans if "SortMergeJoin [source" in plan]
    assert join_plans and all(
        re.search(r"BroadcastHashJoin \[source.*LeftAnti", p) for p in join_plans
    )


def test_mix_matches_planned_row_counts_and_preserves_columns(spark):
    rows = [(1, "a b", "x")] * 5 + [
        (None, "c d", "x"),
        (2, "e", "unwanted"),
        (3, generate_text(3, 100_000), None),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    recipe = Recipe(named_weights({"x": 1}), budget_share=18.5 / 100_013, max_epochs=3)
    mixed_df = mix_sources(docs_df, recipe)
    planned_counts = Counter()
    for row in plan_mix(docs_df, recipe).collect():
        planned_counts[row.doc_id] += len(row.positions)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts
    assert planned_counts.total() == 9 == planned_counts[1] + planned_counts[None]


def test_budget_above_all_caps_repeats_every_document_for_max_epochs(spark):
    plan_df = plan_mix(
        create_df(spark, ROWS[:20], SCHEMA), Recipe(sqrt("source_size"), 9.0, 2)
    )
    assert [len(row.positions) for row in plan_df.collect()] == [2] * 20


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(create_df(spark, [], SCHEMA), Recipe(cyclic_weights([1]))).collect()
        == []
    )


def test_job_covers_all_docs_without_python_udfs(
    spark, sample_dir, sample_texts, stored_plans
):
    rows = jobs.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in sample_texts.items()
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.03
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(stored_plans)
    )
