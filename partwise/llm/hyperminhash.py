"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The high bits of a hash select a bucket. Each bucket stores its minimum hash in a compact
floating-point format: the leading-zero count and the mantissa bits that follow. Empty buckets are 0.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np

from partwise.llm.arrays import GOLDEN_GAMMA, run_offsets, mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used after the bucket index. A double represents them exactly.
_FRACTION_BITS = 52

# A pair is pruned only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of 16-bit registers per set from concatenated hashes, sorted within sets."""
    set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    slots = set_ids * BUCKETS + (hashes >> (64 - BUCKET_BITS)).view(np.int64)
    min_indices = run_offsets(slots)[:-1]
    fractions = np.maximum(
        (hashes[min_indices] << BUCKET_BITS) >> (64 - _FRACTION_BITS), 1
    )
    significands, bit_lengths = np.frexp(fractions.astype(np.float64))
    leading_zeros = _FRACTION_BITS - bit_lengths
    mantissas = np.ldexp(2 * significands - 1, MANTISSA_BITS).astype(np.int64)
    registers = np.zeros((len(offsets) - 1, BUCKETS), dtype="<u2")
    registers.ravel()[slots[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissas
    return registers


def rows_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band size that misses at most ``miss_rate`` of pairs at threshold."""
    sizes = range(1, BUCKETS + 1)
    return max(
        (n for n in sizes if (1 - threshold**n) ** (BUCKETS // n) <= miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each sketch's LSH keys, hashing every band of ``n_rows`` registers with its index."""
    n_bands = BUCKETS // n_rows
    banded = _densify(registers)[:, : n_bands * n_rows].reshape(
        len(registers), n_bands, n_rows
    )
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(n_rows):
        keys = mix64(keys ^ banded[:, :, row])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and the number of buckets used for each pair of sketches.

    The estimate is the fraction of matching registers, corrected for expected collisions between
    different hashes. The sets must be non-empty.
    """
    used_buckets = np.count_nonzero(left | right, axis=1)
    matches = np.count_nonzero((left == right) & (left != 0), axis=1)
    return (
        matches - expected_collisions(left_sizes, right_sizes)
    ) / used_buckets, used_buckets


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed, and the values near ``x`` that
    map to the same register value span ``x / (2 ** (MANTISSA_BITS + 1) * ln 2)`` on average.
    Integrating over both gives this formula.
    """
    left = left_sizes / BUCKETS
    right = right_sizes / BUCKETS
    total = left + right
    overlap = left * right / total**2 * (1 - np.exp(-total) * (1 + total))
    return BUCKETS * overlap / (2 ** (MANTISSA_BITS + 1) * math.log(2))


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, used_buckets: np.ndarray
) -> np.ndarray:
    """Return whether each pair's similarity could reach ``threshold``, given estimation error."""
    std_error = np.sqrt(threshold * (1 - threshold) / used_buckets)
    return estimates + _STANDARD_ERRORS * std_error + 1 / used_buckets >= threshold


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its probe order (Shrivastava, 2017).

    Without densification, all small sets would collide on their empty bands.
    """
    dense = registers.astype(np.uint32)
    sketch_ids, buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probes in _densification_orders().T:
        if not len(sketch_ids):
            break
        values = registers[sketch_ids, probes[buckets]]
        dense[sketch_ids, buckets] = (probes[buckets] + 1) << 16 | values
        sketch_ids = sketch_ids[values == 0]
        buckets = buckets[values == 0]
    return dense


@cache
def _densification_orders() -> np.ndarray:
    sort_keys = mix64(
        np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return np.argsort(sort_keys.reshape(BUCKETS, BUCKETS), axis=1)
