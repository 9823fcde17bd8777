"""Connected components by iterative graph contraction.

In each pass, tasks find the components of bounded chunks of edges and elect a leader for each.
A node that appears in several chunks links its leaders, and those edges form the next, smaller
graph. Leaders are elected with a new hash seed every pass, so even a long chain shrinks by a
constant factor, and the number of passes is logarithmic in the graph's size rather than linear in
its diameter (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).

A high-degree node's edges are never collected into one group: each chunk that contains any of
them emits one row for that node.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from partwise.runtime.scratch import materialize, temporary_folder

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in an undirected edge list.

    ``edges`` must have two columns of the same string or integer type, without nulls. Each
    component is labelled with the id of an arbitrary member node.
    """
    edges = edges.toDF("node", "neighbour")
    with temporary_folder(edges.sparkSession, "components") as folder:
        levels = []
        for seed in itertools.count():
            assignments = materialize(
                _elect_leaders(edges.distinct(), seed, chunk_edges), folder
            )
            levels.append(assignments.where("is_first").select("node", "component"))
            edges = assignments.where(col("leader") != col("component")).select(
                col("leader").alias("node"), col("component").alias("neighbour")
            )
            if edges.isEmpty():
                break

        labels = levels.pop()
        for level in reversed(levels):
            parent_labels = labels.toDF("component", "merged_into")
            labels = level.join(parent_labels, "component", "left").select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        return materialize(labels)


def _elect_leaders(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Return each node's local ``leader`` per chunk and its ``component`` across chunks.

    Edges are fully sorted so that a retried task produces the same chunks. Otherwise its new
    leaders could be mixed with those that other tasks had fetched from a lost executor.
    """
    node = col("node")
    neighbour = col("neighbour")
    reversed_edge = struct(neighbour.alias("node"), node.alias("neighbour"))
    node_type = edges.schema["node"].dataType.simpleString()
    chunk_leaders = (
        edges.select(inline(array(struct(node, neighbour), reversed_edge)))
        .hint("rebalance", "node")
        .sortWithinPartitions("node", "neighbour")
        .select(
            node, neighbour, xxhash64(lit(seed), node), xxhash64(lit(seed), neighbour)
        )
        .toDF("node", "neighbour", "node_rank", "neighbour_rank")
        .mapInArrow(
            partial(_local_leaders, chunk_edges=chunk_edges),
            f"node {node_type}, leader {node_type}",
        )
    )
    leader_window = Window.partitionBy("node").orderBy(
        xxhash64(lit(seed), "leader"), "leader"
    )
    return chunk_leaders.withColumns(
        {
            "component": first("leader").over(leader_window),
            "is_first": row_number().over(leader_window) == 1,
        }
    )


def _local_leaders(
    batches: Iterable[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches, chunk_edges):
        endpoints = pa.concat_arrays(chunk["node"].chunks + chunk["neighbour"].chunks)
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate([chunk["node_rank"], chunk["neighbour_rank"]])
        rank_order = np.argsort(ranks, kind="stable")
        positions = np.argsort(rank_order)[codes]
        leaders = min_component_labels(
            positions[: len(chunk)], positions[len(chunk) :], len(rank_order)
        )
        nodes = encoded.dictionary.take(rank_order)
        yield pa.record_batch({"node": nodes, "leader": nodes.take(leaders)})


def _chunks(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def min_component_labels(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node index in each node's component. Indices are zero-based."""
    parent = np.arange(node_count)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
