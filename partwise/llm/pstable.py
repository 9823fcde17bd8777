"""Multi-probe locality-sensitive hashing (LSH) with Gaussian random projections.

Each hash function quantizes a random projection into slots (Datar et al., SoCG 2004), and a bucket
combines one slot from each of a table's functions. A neighbour outside the query's bucket usually
falls in an adjacent slot for a few functions, so those perturbed buckets are probed too, most
likely first (Lv et al., VLDB 2007). Vectors are normalized to unit length, so Euclidean distance
and cosine similarity give the same ranking.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Slot width in standard deviations, and the approximate entropy in bits this gives each function.
SLOT_WIDTH = 3.0
BITS_PER_FUNCTION = 0.85

# A key's low bits depend only on the first few hash functions and identify the bucket's cell.
_CELL_BITS = 24

_STEPS = np.array([0, -1, 1])
_NORMAL_POINTS = np.linspace(-8, 8, 3201)
_NORMAL_CDF = np.array(
    [math.erfc(-point / math.sqrt(2)) / 2 for point in _NORMAL_POINTS]
)
_PROBES_PER_BATCH = 1 << 18


def hash_function_count(partition_count: float) -> int:
    """Return the number of hash functions that yields about ``partition_count`` partitions."""
    return math.ceil(math.log2(max(partition_count, 1)) / BITS_PER_FUNCTION)


def cell_ids(keys: np.ndarray) -> np.ndarray:
    return keys & ((1 << _CELL_BITS) - 1)


@dataclass(frozen=True, eq=False)
class HashTables:
    """A set of LSH tables, with a model of a neighbour's projection given the query's.

    The model is ``pull`` times the query's projection, plus Gaussian noise with a standard
    deviation of ``scatter`` slots.
    """

    centre: np.ndarray
    lines: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    pull: float
    scatter: float
    probes: int = 1

    @classmethod
    def draw(
        cls,
        queries: np.ndarray,
        neighbours: np.ndarray,
        shape: tuple[int, int, int],
        seed: int,
    ) -> HashTables:
        """Generate random tables scaled to (query, neighbour) pairs of unit vectors.

        ``shape`` gives the number of tables, functions per table and functions that define a cell.
        """
        table_count, function_count, cell_function_count = shape
        rng = np.random.default_rng(seed)
        centre = np.concatenate([queries, neighbours]).mean(axis=0)
        queries = queries - centre
        neighbours = neighbours - centre
        variance = max(
            float((queries**2 + neighbours**2).sum(axis=1).mean()) / 2, 1e-12
        )
        correlation = float(
            np.clip((queries * neighbours).sum(axis=1).mean() / variance, 0, 1)
        )
        directions = rng.standard_normal((table_count, function_count, len(centre)))
        multipliers = rng.integers(-(2**63), 2**63, (table_count, function_count)) | 1
        multipliers[:, cell_function_count:] <<= _CELL_BITS
        return cls(
            centre,
            directions / (SLOT_WIDTH * math.sqrt(variance)),
            rng.random((table_count, function_count)),
            multipliers,
            correlation,
            math.sqrt(max(1 - correlation**2, 1e-4)) / SLOT_WIDTH,
        )

    @property
    def table_count(self) -> int:
        return self.shifts.shape[0]

    @property
    def function_count(self) -> int:
        return self.shifts.shape[1]

    @property
    def queries_at_once(self) -> int:
        """Query batch size that keeps ``probe_keys`` within a few megabytes of memory."""
        return max(1, _PROBES_PER_BATCH // (self.table_count * self.probes))

    def coarsened(self, function_count: int) -> HashTables:
        """Return a copy with the first ``function_count`` functions. Zero gives a single bucket."""
        selection = slice(None if function_count else 1), slice(function_count)
        return replace(
            self,
            lines=self.lines[selection],
            shifts=self.shifts[selection],
            multipliers=self.multipliers[selection],
        )

    def calibrated(
        self,
        queries: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
        max_probes: int,
    ) -> HashTables:
        """Return a copy with the fewest probes that reach ``recall`` on the given pairs.

        Drops hash functions if ``max_probes`` is not enough.
        """
        tables, probes = self, min(64, max_probes)
        while True:
            trial = replace(tables, probes=probes)
            required_probes = np.quantile(
                trial._probes_needed(queries, neighbours), recall, method="higher"
            )
            if required_probes <= probes:
                return replace(tables, probes=int(required_probes))
            if probes == max_probes:
                tables = tables.coarsened(tables.function_count * 7 // 8)
            probes = min(4 * probes, max_probes)

    def bucket_keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key for each vector and table."""
        slots = np.floor(self._projections(unit_vectors) + self.shifts).astype(np.int64)
        return (slots * self.multipliers).sum(axis=2)

    def probe_keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per query and table, likeliest to hold a neighbour first.

        Hash functions are independent, so the best combinations can be built one function at a time.
        """
        expected = self.pull * self._projections(unit_vectors) + self.shifts
        slots = np.floor(expected).astype(np.int64)[..., None] + _STEPS
        lower, upper = (
            (slots + edge - expected[..., None]) / self.scatter for edge in (0, 1)
        )
        neg_log_probs = -np.log(
            np.maximum(_normal_cdf(upper) - _normal_cdf(lower), 1e-30)
        )
        terms = slots * self.multipliers[..., None]

        shape = len(unit_vectors), self.table_count, -1
        keys = np.zeros((*shape[:2], 1), dtype=np.int64)
        costs = np.zeros((*shape[:2], 1))
        for function_index in range(self.function_count):
            keys = (terms[:, :, function_index, :, None] + keys[:, :, None]).reshape(
                shape
            )
            costs = (
                neg_log_probs[:, :, function_index, :, None] + costs[:, :, None]
            ).reshape(shape)
            best = np.argsort(costs, axis=2, kind="stable")[:, :, : self.probes]
            keys = np.take_along_axis(keys, best, 2)
            costs = np.take_along_axis(costs, best, 2)
        return keys

    def _projections(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.einsum("vd,tfd->vtf", unit_vectors - self.centre, self.lines)

    def _probes_needed(self, queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        probe_counts = []
        for start in range(0, len(queries), self.queries_at_once):
            rows = slice(start, start + self.queries_at_once)
            hits = (
                self.probe_keys(queries[rows])
                == self.bucket_keys(neighbours[rows])[..., None]
            )
            hits = hits.any(axis=1)
            probe_counts.append(
                np.where(hits.any(axis=1), hits.argmax(axis=1), self.probes) + 1
            )
        return np.concatenate(probe_counts)


def _normal_cdf(points: np.ndarray) -> np.ndarray:
    return np.interp(points, _NORMAL_POINTS, _NORMAL_CDF)
