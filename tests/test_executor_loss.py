"""Verify that recomputation after executor loss produces the same results."""

import random

import pytest

from partwise.jobs import all_jobs
from partwise.operators.components import connected_components
from partwise.runtime.frames import control_frame
from tests.helpers import assert_same_rows, to_multiset


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and unpersist all cached RDDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    ["event_files_to_timeline", "user_sessions", "linked_accounts", "user_segments"],
)
def test_result_can_be_recomputed_from_shared_storage(spark, data_root, name):
    result_df = all_jobs()[name](spark, data_root / "sf0.001")
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)


def test_graph_contraction_is_independent_of_edge_order(spark):
    rng = random.Random(0)
    edges = [(node // 50, 1000 + rng.randrange(2000)) for node in range(500)]

    def compute_components(edge_list):
        return to_multiset(
            connected_components(control_frame(spark, edge_list, "a long, b long"), 16)
        )

    assert compute_components(edges) == compute_components(
        rng.sample(edges, len(edges))
    )
