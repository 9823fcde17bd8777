"""Weighted PageRank using one equi-join and one aggregation per iteration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from partwise.runtime.frames import collect_control, union_by_name
from partwise.runtime.scratch import materialize, temporary_folder

# Checkpoint interval. Limits both query plan size and recomputation after losing an executor.
ITERATIONS_PER_SAVE = 5


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node`` and ``score`` after a fixed number of iterations from uniform scores.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. A row with a null source only
    declares its target as a node. A dangling node distributes its score across all nodes.

    Mass lost to damping or at dangling nodes teleports uniformly to all nodes. The scores are
    therefore a weighted sum of the uniform distribution propagated 0, 1, 2... steps along the
    edges, with weights derived from the total mass at each step. As a result, no iteration needs a
    global sum, an outer join, or a key shared by all nodes.
    """
    with temporary_folder(edges.sparkSession, "pagerank") as folder:
        edges = materialize(edges.select("source", "target", "weight"), folder)
        nodes = materialize(_out_weights(edges), folder)
        transition_prob = (damping * col("weight") / col("out_weight")).alias("share")
        flows = edges.withColumnRenamed("source", "node").join(nodes, "node")
        flows = materialize(flows.select("node", "target", transition_prob), folder)

        checkpoints = [
            nodes.select("node", lit(1.0).alias("mass"), lit(0).alias("step"))
        ]
        for start_step in range(0, iterations, ITERATIONS_PER_SAVE):
            walks = [checkpoints[-1].where(col("step") == start_step)]
            for step in range(
                start_step + 1, min(start_step + ITERATIONS_PER_SAVE, iterations) + 1
            ):
                walks.append(_step(walks[-1], flows).withColumn("step", lit(step)))
            checkpoints.append(materialize(union_by_name(walks[1:]), folder))

        walks = union_by_name(checkpoints)
        mass_by_step = dict(
            collect_control(walks.groupBy("step").sum("mass"), "iterations")
        )
        step_weights = _teleport_scores(
            [mass_by_step.get(step, 0.0) for step in range(iterations + 1)]
        )
        score = F.sum(col("mass") * get(lit(step_weights), col("step")))
        return materialize(walks.groupBy("node").agg(score.alias("score")))


def _step(walk: DataFrame, flows: DataFrame) -> DataFrame:
    """Propagate mass one step along the edges.

    Every step reuses the shuffle of ``flows``, and its output is already partitioned by node.
    """
    return (
        flows.join(walk.select("node", "mass").hint("shuffle_hash"), "node")
        .groupBy(col("target").alias("node"))
        .agg(F.sum(col("mass") * col("share")).alias("mass"))
    )


def _teleport_scores(mass_by_step: Sequence[float]) -> list[float]:
    """Return each iteration's per-node teleport score, latest first, so final scores sum to 1."""
    scores: list[float] = []
    for _ in mass_by_step:
        propagated_mass = sum(
            score * mass for score, mass in zip(scores, mass_by_step[1:])
        )
        scores.insert(0, (1 - propagated_mass) / (mass_by_step[0] or 1))
    return scores


def _out_weights(edges: DataFrame) -> DataFrame:
    sources = edges.select(col("source").alias("node"), "weight")
    endpoints = union_by_name(
        [sources, edges.select(col("target").alias("node"))]
    ).dropna(subset="node")
    return endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
