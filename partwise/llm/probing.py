"""Executor-side steps of nearest-neighbour search: indexing vectors, routing probes, reranking."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from partwise.llm.arrays import flatten_lists, list_array, concat_ranges, run_offsets
from partwise.llm.pstable import HashTables, cell_ids

# A cell groups a table's buckets that agree on the first hash functions. Large cells are sharded.
SHARD = ("table", "cell", "shard")
MATCH_SCHEMA = "query_id long, id long, score double"

Batches = Iterable[pa.RecordBatch]

# Upper bound on the rounding error of a cosine computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-12


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squaring can't overflow."""
    matrix = flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def file_vectors(batches: Batches, tables: HashTables) -> Iterator[pa.RecordBatch]:
    """Yield one row per vector and hash table, with its cell and its bucket key in ``keys``."""
    for batch in batches:
        keys = tables.bucket_keys(normalize_rows(to_scaled_matrix(batch["vector"])))
        yield _group_by_cell(batch, keys[..., None])


def route_probes(batches: Batches, tables: HashTables) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed cell, with the ``keys`` of the buckets to probe."""
    for batch in batches:
        for start in range(0, len(batch), tables.queries_at_once):
            queries = batch.slice(start, tables.queries_at_once)
            yield _group_by_cell(
                queries,
                tables.probe_keys(normalize_rows(to_scaled_matrix(queries["vector"]))),
            )


def search_shards(
    batches: Batches, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` per shard. A shard's vectors must precede its queries."""
    for _, shard_slices in groupby(
        _iter_shard_slices(batches), key=lambda item: item[0]
    ):
        vector_batches, shard = [], None
        for _, batch in shard_slices:
            if not batch["is_query"][0].as_py():
                vector_batches.append(batch)
            elif vector_batches:
                shard = shard or _Shard(
                    pa.concat_batches(vector_batches), k, skip_own_id
                )
                yield shard.search(batch)


def scan_all(
    batches: Batches, queries: pa.RecordBatch, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` per vector batch by brute force. Meant for small query sets."""

    def assign_single_bucket(rows: pa.RecordBatch) -> pa.RecordBatch:
        return _group_by_cell(rows, np.zeros((len(rows), 1, 1), dtype=np.int64))

    for batch in batches:
        yield _Shard(assign_single_bucket(batch), k, skip_own_id).search(
            assign_single_bucket(queries)
        )


class _Shard:
    """In-memory index of a bounded number of vectors, sorted by bucket key."""

    def __init__(self, rows: pa.RecordBatch, k: int, skip_own_id: bool):
        keys = flatten_lists(rows["keys"])[0]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ids = rows["id"].to_numpy()[order]
        self._vectors = to_scaled_matrix(rows["vector"])[order]
        self._norms = np.sqrt((self._vectors**2).sum(axis=1))
        self._k, self._skip_own_id = k, skip_own_id

    def search(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        keys, offsets = flatten_lists(queries["keys"])
        starts = self._keys.searchsorted(keys)
        sizes = self._keys.searchsorted(keys, "right") - starts
        query_ids = queries["id"].to_numpy()
        matches = [
            self._best(
                query_id, vector, concat_ranges(starts[start:end], sizes[start:end])
            )
            for query_id, vector, start, end in zip(
                query_ids,
                to_scaled_matrix(queries["vector"]),
                offsets[:-1],
                offsets[1:],
                strict=True,
            )
        ]
        ids, scores = zip(*matches, strict=True)
        columns = (
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        )
        return pa.record_batch(list(columns), ["query_id", "id", "score"])

    def _best(self, query_id: int, query: np.ndarray, rows: np.ndarray):
        if self._skip_own_id:
            rows = rows[self._ids[rows] != query_id]
        norm = np.sqrt((query**2).sum())
        if len(rows) > self._k:
            cosines = (
                self._vectors.take(rows, axis=0) @ query / (self._norms[rows] * norm)
            )
            rows = rows[
                cosines
                >= np.partition(cosines, -self._k)[-self._k] - _ROUNDING_TOLERANCE
            ]
        # Unlike a matrix product, this sum gives equal vectors equal scores at any row position.
        scores = (self._vectors[rows] * query).sum(axis=1) / (self._norms[rows] * norm)
        top_k = np.lexsort((self._ids[rows], -scores))[: self._k]
        return self._ids[rows[top_k]], scores[top_k]


def _group_by_cell(rows: pa.RecordBatch, keys: np.ndarray) -> pa.RecordBatch:
    """Group keys of shape (rows, tables, probes) into one record per row, table and cell."""
    _, table_count, probe_count = keys.shape
    keys = np.take_along_axis(
        keys, np.argsort(cell_ids(keys), axis=2, kind="stable"), 2
    ).ravel()
    offsets = run_offsets(np.arange(len(keys)) // probe_count, cell_ids(keys))
    row_indices, table_indices = np.divmod(offsets[:-1] // probe_count, table_count)
    return pa.record_batch(
        {
            "id": rows["id"].take(row_indices),
            "vector": rows["vector"].take(row_indices),
            "table": table_indices,
            "cell": cell_ids(keys[offsets[:-1]]),
            "keys": list_array(keys, offsets),
        }
    )


def _iter_shard_slices(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in SHARD]
        offsets = run_offsets(
            *key_columns, batch["is_query"].to_numpy(zero_copy_only=False)
        )
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            yield tuple(column[start] for column in key_columns), batch.slice(
                start, end - start
            )
