import itertools
import math
from dataclasses import replace

import numpy as np
import pytest

from partwise.llm import jobs
from partwise.llm.neighbours import IndexSettings, exact_neighbours, nearest_neighbours
from partwise.llm.probing import normalize_rows
from partwise.llm.pstable import HashTables
from tests.llm.corpus import create_df, collect_sorted_tuples, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(num_vectors, clusters=60, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(clusters, 24))[
        rng.integers(clusters, size=num_vectors)
    ] + rng.normal(0, 0.4, (num_vectors, 24))


def compute_recall(rows, vectors, query_ids, k):
    unit_vectors, hits = normalize_rows(vectors), 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        top_k = sorted(
            (row for row in rows if row.query_id == query_id), key=lambda row: row.rank
        )
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert [row.score for row in top_k] == pytest.approx(
            sorted(similarities[[row.vec_id for row in top_k]])[::-1], abs=1e-13
        )
        similarities[query_id] = -2
        hits += len({row.vec_id for row in top_k} & set(np.argsort(-similarities)[:k]))
    return hits / (k * len(query_ids))


def test_probes_are_ordered_by_estimated_success_probability():
    unit_vectors = normalize_rows(generate_clustered_vectors(40))
    tables = replace(
        HashTables.draw(
            unit_vectors,
            normalize_rows(unit_vectors + unit_vectors[::-1] / 2),
            (1, 4, 1),
            0,
        ),
        probes=12,
    )
    centres = (
        tables.pull * tables.lines[0] @ (unit_vectors[0] - tables.centre)
        + tables.shifts[0]
    )

    def estimate_likelihood(slots):
        edges = (np.array([slots, slots + 1]) - centres) / tables.scatter / math.sqrt(2)
        return math.prod(math.erf(high) - math.erf(low) for low, high in edges.T)

    buckets = [
        np.floor(centres).astype(int) + delta
        for delta in itertools.product((-1, 0, 1), repeat=4)
    ]
    expected = [
        (slots * tables.multipliers[0]).sum()
        for slots in sorted(buckets, key=estimate_likelihood)[::-1]
    ]
    assert tables.probe_keys(unit_vectors[:1])[0, 0].tolist() == expected[:12]


def test_probes_select_small_fraction_of_clustered_vectors():
    unit_vectors = normalize_rows(generate_clustered_vectors(6000))
    nearest_ids = np.argsort(-unit_vectors[:200] @ unit_vectors.T, axis=1)[:, 1]
    tables = HashTables.draw(
        unit_vectors[:200], unit_vectors[nearest_ids], (6, 11, 0), 0
    ).calibrated(unit_vectors[:200], unit_vectors[nearest_ids], 0.95, 512)
    bucket_keys = tables.bucket_keys(unit_vectors)
    candidate_fractions = [
        (bucket_keys[..., None] == probes).any(axis=(1, 2)).mean()
        for probes in tables.probe_keys(unit_vectors[:50])
    ]
    assert np.mean(candidate_fractions) < 0.15


def test_recall_holds_beyond_calibration_sample_and_across_shards(spark):
    vectors = np.vstack(
        [
            generate_clustered_vectors(2000),
            generate_clustered_vectors(1000, clusters=1, seed=1),
        ]
    )
    df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    neighbours_df = nearest_neighbours(
        df,
        df.where("vec_id % 10 = 0"),
        5,
        IndexSettings(sample_queries=60, shard_rows=200),
    )
    assert (
        compute_recall(neighbours_df.collect(), vectors, range(0, 3000, 10), 5) >= 0.9
    )
    assert (
        compute_recall(
            exact_neighbours(df, df.where("vec_id < 9"), 5).collect(),
            vectors,
            range(9),
            5,
        )
        == 1
    )


def test_ties_break_by_lowest_id_and_outlier_query_gets_k_neighbours(spark):
    vectors = (
        [[1.0, 0.0, 0.0]] * 300
        + [[1.0, n / 1e4, 0.0] for n in range(1, 400)]
        + [[-1.0, 0.0, 5.0]]
    )
    df = create_df(spark, enumerate(vectors), SCHEMA)
    queries_df = df.where("vec_id < 20 OR vec_id = 699")
    neighbours = (
        nearest_neighbours(df, queries_df, 3, IndexSettings(recall=0.5))
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in neighbours if row.query_id == 1] == [0, 2, 3]
    assert [row.vec_id for row in neighbours if row.query_id == 19] == [0, 1, 2]
    assert len(neighbours) == 21 * 3


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [0.0, 1e300]),
        (2, [-3.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 3),
    ]
    df = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    neighbours_df = nearest_neighbours(df, df.where("vec_id NOT IN (1, 2)"), 5)
    assert collect_sorted_tuples(neighbours_df) == [(0, 1, 1, 0.0), (0, 2, 2, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    df = create_df(spark, rows, SCHEMA)
    result_df = nearest_neighbours(df, df.where("vec_id = 0"), 5)
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_job_meets_recall_target(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(
            jobs.similar_vectors(spark, sample_dir).collect(),
            vectors,
            range(0, len(vectors), 50),
            5,
        )
        >= 0.9
    )
