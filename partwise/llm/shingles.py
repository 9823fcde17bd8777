"""Word shingle sets stored as sorted 64-bit hashes, and their exact pairwise intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from partwise.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    mix64,
)

# Words up to this length use a vectorized hash, eight bytes at a time; longer ones use a loop.
_SHORT_WORD_BYTES = 64
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

_MATRIX_COLUMNS = 4096


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A shingle is ``width``
    consecutive words, or all the words of a shorter text.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    content, word_offsets = flatten_bytes(word_lists.flatten())
    lengths = np.diff(word_offsets)
    non_empty = np.flatnonzero(lengths > 0)
    word_hashes = _word_hashes(content, word_offsets[non_empty], lengths[non_empty])
    word_counts = np.diff(
        non_empty.searchsorted(
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        )
    )

    # Zero padding stops shingles from crossing texts and completes a short text's only shingle.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, dtype=np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(starts[-1], dtype=np.uint64)
    for step in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step + starts[-1]]
    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], sizes)])
    offsets = lengths_to_offsets(sizes)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, np.repeat(np.arange(len(sizes)), sizes))[
        :-1
    ]
    return shingles[distinct_indices], distinct_indices.searchsorted(offsets)


def intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    set_count = len(offsets) - 1
    order = np.argsort(shingles)
    runs = run_offsets(shingles[order])
    shared_runs = np.flatnonzero(np.diff(runs) > 1)
    set_indices = np.repeat(np.arange(set_count), np.diff(offsets))[order]
    sizes = np.zeros((set_count, set_count), dtype=np.int64)
    for start in range(0, len(shared_runs), _MATRIX_COLUMNS):
        columns = shared_runs[start : start + _MATRIX_COLUMNS]
        frequencies = runs[columns + 1] - runs[columns]
        incidence = np.zeros((set_count, len(columns)), dtype=np.float32)
        rows = set_indices[concat_ranges(runs[columns], frequencies)]
        incidence[rows, np.repeat(np.arange(len(columns)), frequencies)] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def _word_hashes(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.pad(content, (0, 8))
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))

    def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
        mask = _LOW_BYTES[np.minimum(lengths[word_indices] - offset, 8)]
        return uint64_view[starts[word_indices] + offset] & mask

    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA ^ read_chunk(slice(None), 0)
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[remaining] = mix64(hashes[remaining] ^ read_chunk(remaining, offset))
        remaining = remaining[lengths[remaining] > offset + 8]
    for word_index in remaining:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            content[starts[word_index] : starts[word_index] + lengths[word_index]]
        )
    return hashes
