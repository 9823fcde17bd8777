"""Compare sessionization, lag, as-of joins and graph algorithms with brute-force references."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from partwise.jobs import events as jobs
from partwise.jobs.events_sql import LOGIN_ADDRESSES, PAGE_TRANSITIONS, VIEWED_PAGES
from partwise.operators.components import connected_components
from partwise.operators.pagerank import page_rank
from partwise.operators.sequences import as_of_join, with_previous
from partwise.operators.sessions import Sessionizer
from partwise.runtime.frames import control_frame
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    run_duckdb_query,
    collect_tuples,
)

USER_TIMESTAMPS = st.tuples(st.integers(1, 3), st.integers(-40, 120))


@given(
    st.dictionaries(
        USER_TIMESTAMPS, st.sampled_from(["", "", "", "", "o", "c", "oc"]), min_size=60
    ),
    st.sampled_from([1, 4, 10, 1000]),
)
def test_sessions_are_independent_of_time_slice_size(
    spark, flags_by_second, slice_seconds
):
    expected = []
    session_counts = Counter()
    previous_key = None
    for (user, time), flags in sorted(flags_by_second.items()):
        within_gap = (
            previous_key and previous_key[0] == user and time - previous_key[1] <= 5
        )
        if within_gap and "o" not in flags and "c" not in flags_by_second[previous_key]:
            expected[-1][3:] = time, expected[-1][4] + 1
        else:
            session_counts[user] += 1
            expected.append([user, session_counts[user], time, time, 1])
        previous_key = user, time

    spans_df = control_frame(
        spark,
        [
            (user, ts, ts, "o" in flags, "c" in flags, 1)
            for (user, ts), flags in flags_by_second.items()
        ],
        "user int, start_timestamp long, end_timestamp long, opens boolean, closes boolean, n long",
    )
    sessions_df = Sessionizer("user", 5, ["n"], slice_seconds).sessions(spans_df)
    assert_same_rows(sessions_df.collect(), expected)


@pytest.mark.parametrize("slice_seconds", [2, 20, 1000])
def test_same_second_events_share_a_session_for_any_slice_size(spark, slice_seconds):
    rng = random.Random(0)
    flag_choices = [""] * 9 + ["o", "c", "oc"]
    users = [1] * 200 + [2] * 80 + [3] * 20
    events = [
        (user, rng.randrange(-40, 160), rng.choice(flag_choices)) for user in users
    ]
    flags_by_second = defaultdict(list)
    for user, time, flags in events:
        flags_by_second[user, time].append(flags)

    expected = []
    session_counts = Counter()
    previous_key = None
    for (user, time), event_flags in sorted(flags_by_second.items()):
        within_gap = (
            previous_key and previous_key[0] == user and time - previous_key[1] <= 5
        )
        if (
            not within_gap
            or "o" in "".join(event_flags)
            or "c" in "".join(flags_by_second[previous_key])
        ):
            session_counts[user] += 1
            expected.append([user, session_counts[user], time, time, 0])
        expected[-1][3:] = time, expected[-1][4] + len(event_flags)
        previous_key = user, time

    ignored_events = [(None, 5, ""), (None, 5, "o"), (1, None, "c")]
    events_df = control_frame(
        spark,
        [
            (user, ts, "o" in flags, "c" in flags, 1)
            for user, ts, flags in events + ignored_events
        ],
        "user int, start_timestamp long, opens boolean, closes boolean, n long",
    )
    sessionizer = Sessionizer("user", 5, ["n"], slice_seconds)
    assert_same_rows(
        sessionizer.sessions(sessionizer.spans(events_df)).collect(), expected
    )


@given(st.sets(st.tuples(USER_TIMESTAMPS, st.sampled_from("abc")), min_size=80))
def test_previous_rows_are_found_across_time_slices(spark, views):
    rows = sorted((user, time, page) for (user, time), page in views)
    expected = []
    for previous_row, row in zip([(None, 0, None), *rows], rows):
        within_gap = previous_row[0] == row[0] and row[1] - previous_row[1] <= 2
        expected.append(
            (
                *row,
                *(
                    (previous_row[2], row[1] - previous_row[1])
                    if within_gap
                    else (None, None)
                ),
            )
        )
    views = control_frame(spark, rows, "user int, time long, page string")
    assert to_multiset(with_previous(views, "user", "time", "page", 2)) == to_multiset(
        expected
    )


@given(
    st.lists(USER_TIMESTAMPS, min_size=50),
    st.dictionaries(USER_TIMESTAMPS, st.none() | st.integers(0, 9), min_size=8),
)
def test_as_of_join_matches_across_any_number_of_time_slices(spark, left_rows, states):
    left_rows = [*left_rows, *list(states)[:3] * 2, (None, 5), (1, None), (9, 5)]

    def get_latest_state(user, time):
        timestamps = [
            ts for key, ts in states if key == user and time is not None and ts <= time
        ]
        return (max(timestamps), states[user, max(timestamps)]) if timestamps else None

    joined_df = as_of_join(
        control_frame(spark, left_rows, "user int, time long"),
        control_frame(
            spark,
            [(*key, v) for key, v in states.items()],
            "user int, time long, v int",
        ),
        "user",
        "time",
        "state",
        slice_seconds=7,
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*row, get_latest_state(*row)) for row in left_rows]
    )


def reference_connected_components(edges):
    adjacency = defaultdict(set)
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    components, unvisited = set(), set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        unvisited -= component
        components.add(frozenset(component))
    return components


@pytest.mark.parametrize("chunk_edges", [8, 200, 10**6])
def test_connected_components_of_chains_hubs_and_random_edges(spark, chunk_edges):
    rng = random.Random(chunk_edges)
    edges = [(node, node + 1) for node in range(1000)]
    edges += [(-1, node) for node in range(2000, 2700)] * 2 + [(-7, -7)]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(600)
    ]
    edges_df = control_frame(spark, edges, "a long, b long")
    components = defaultdict(list)
    for node, component_id in connected_components(edges_df, chunk_edges).collect():
        components[component_id].append(node)
    assert set(map(frozenset, components.values())) == reference_connected_components(
        edges
    )
    assert all(
        component_id in nodes and len(nodes) == len(set(nodes))
        for component_id, nodes in components.items()
    )


def test_linked_accounts_job(spark, data_dir):
    expected = []
    for component in reference_connected_components(
        run_duckdb_query(data_dir, LOGIN_ADDRESSES).fetchall()
    ):
        users = [node for node in component if isinstance(node, int)]
        expected += [(user, min(users), len(users)) for user in users]
    result_df = jobs.linked_accounts(spark, data_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("user_id", "group_id", "group_size")
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def reference_page_rank(nodes, links, iterations=20):
    scores, out_weights = dict.fromkeys(nodes, 1 / max(len(nodes), 1)), Counter()
    for source, _, weight in links:
        out_weights[source] += weight
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target, weight in links:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores.items()


@pytest.mark.parametrize("iterations", [0, 1, 7])
@pytest.mark.parametrize(
    "links",
    [[], [("a", "a", 1), ("a", "b", 3), ("b", "c", 1), ("d", "a", 2), ("d", "c", 1)]],
    ids=["no links", "dead ends"],
)
def test_page_rank(spark, links, iterations):
    rows = links + [(None, node, 1) for node in "abcde"]
    graph_df = control_frame(spark, rows, "source string, target string, weight long")
    scores_df = page_rank(graph_df, iterations)
    assert_same_rows(
        collect_tuples(scores_df), reference_page_rank("abcde", links, iterations)
    )


def test_page_importance_job(spark, data_dir):
    pages = [page for (page,) in run_duckdb_query(data_dir, VIEWED_PAGES).fetchall()]
    links = [row[:3] for row in run_duckdb_query(data_dir, PAGE_TRANSITIONS).fetchall()]
    assert_same_rows(
        collect_tuples(jobs.page_importance(spark, data_dir)),
        reference_page_rank(pages, links),
    )
