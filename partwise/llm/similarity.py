"""Executor-side steps of near-duplicate detection: sketching, candidate filtering, verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from partwise.llm import hyperminhash
from partwise.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    slice_by_bytes,
    rebatch_by_group,
)
from partwise.llm.shingles import intersection_sizes, shingle_sets
from partwise.operators.components import min_component_labels

SKETCH_SCHEMA = "digest binary, n_shingles long, registers binary, bands array<long>"

# A tile compares one block of a neighbourhood's members with another block, or with itself.
TILE = ("neighbourhood", "left_block", "right_block")

_BATCH_BYTES = 1 << 19
_PAIRS_PER_BATCH = 8192


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Each shingle has ``shingle_words`` words. ``miss_rate`` is the probability that a pair exactly
    at the threshold shares no LSH band. It falls steeply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "use a threshold from 1 to 100 percent and shingles of a word or more"
            )

    @property
    def rows_per_band(self) -> int:
        return hyperminhash.rows_per_band(self.percent / 100, self.miss_rate)

    def links(self, overlap, left_size, right_size):
        """Test the Jaccard threshold exactly, in integer arithmetic. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text. The digest identifies its shingle set."""
        return pa.concat_arrays(
            [self._sketch(*chunk) for chunk in self._sets_by_portion(texts)]
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the full shingle set of each text."""
        chunks = self._sets_by_portion(texts)
        return pa.concat_arrays(
            [list_array(hashes.view(np.int64), offsets) for hashes, offsets in chunks]
        )

    def may_link(
        self,
        left: pa.Array,
        right: pa.Array,
        left_sizes: pa.Array,
        right_sizes: pa.Array,
    ) -> pa.Array:
        """Return whether each pair could reach the threshold, as estimated from its registers."""
        sizes = left_sizes.to_numpy(), right_sizes.to_numpy()
        return pa.array(
            self._may_link(_decode_registers(left), _decode_registers(right), *sizes)
        )

    def screen_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Filter each tile to the members that may match a member with a different ``label``.

        A pair is compared only in the neighbourhood of its first shared band.
        """
        for batch, offsets in rebatch_by_group(batches, TILE):
            registers = _decode_registers(batch["registers"])
            sizes = batch["n_shingles"].to_numpy()
            keys = hyperminhash.band_keys(registers, self.rows_per_band)
            labels, blocks = batch["label"].to_numpy(), batch["block"].to_numpy()
            bands, band_offsets = flatten_lists(batch["bands"])
            is_assigned_band = np.zeros(keys.shape, dtype=bool)
            is_assigned_band[
                np.repeat(np.arange(len(batch)), np.diff(band_offsets)), bands
            ] = True
            is_left, is_right = (blocks == batch[name].to_numpy() for name in TILE[1:])
            keep_mask = np.zeros(len(batch), dtype=bool)
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                left, right = (
                    start + np.flatnonzero(side[start:end])
                    for side in (is_left, is_right)
                )
                band_matches = keys[left, None] == keys[right]
                is_candidate = (
                    band_matches.any(axis=2)
                    & is_assigned_band[left[:, None], band_matches.argmax(axis=2)]
                )
                is_candidate &= labels[left, None] != labels[right]
                is_candidate &= (left[:, None] < right) | (
                    blocks[left, None] != blocks[right]
                )
                rows, columns = np.nonzero(is_candidate)
                for pair_start in range(0, len(rows), _PAIRS_PER_BATCH):
                    a = left[rows[pair_start : pair_start + _PAIRS_PER_BATCH]]
                    b = right[columns[pair_start : pair_start + _PAIRS_PER_BATCH]]
                    passed = self._may_link(
                        registers[a], registers[b], sizes[a], sizes[b]
                    )
                    keep_mask[a[passed]] = keep_mask[b[passed]] = True
            yield batch.select([*TILE, "node"]).filter(keep_mask)

    def verify_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare each tile's full shingle sets and yield the fewest edges that connect matches."""
        for batch, offsets in rebatch_by_group(batches, TILE):
            shingles, set_offsets = flatten_lists(batch["shingles"])
            roots = np.arange(len(batch))
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                member_offsets = set_offsets[start : end + 1]
                overlaps = intersection_sizes(
                    shingles[member_offsets[0] : member_offsets[-1]], member_offsets
                )
                sizes = np.diff(member_offsets)
                adjacency = np.triu(self.links(overlaps, sizes[:, None], sizes), 1)
                roots[start:end] = start + min_component_labels(
                    *np.nonzero(adjacency), end - start
                )
            non_roots = np.flatnonzero(roots != np.arange(len(batch)))
            nodes = batch["node"]
            yield pa.record_batch(
                {"node": nodes.take(non_roots), "pivot": nodes.take(roots[non_roots])}
            )

    def _sets_by_portion(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in slice_by_bytes(texts, _BATCH_BYTES):
            yield shingle_sets(texts[rows], self.shingle_words)

    def _sketch(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        registers = hyperminhash.sketch(shingles, offsets)
        keys = hyperminhash.band_keys(registers, self.rows_per_band)
        rows = np.arange(len(offsets))
        columns = {
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
            "n_shingles": pa.array(np.diff(offsets)),
            "registers": binary_array(registers.ravel(), rows * hyperminhash.BUCKETS),
            "bands": list_array(keys.ravel(), rows * keys.shape[1]),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _may_link(self, *sketches_and_sizes: np.ndarray) -> np.ndarray:
        estimates = hyperminhash.estimate_jaccard(*sketches_and_sizes)
        return hyperminhash.may_reach_threshold(self.percent / 100, *estimates)


def _decode_registers(values: pa.Array) -> np.ndarray:
    return flatten_bytes(values)[0].view("<u2").reshape(-1, hyperminhash.BUCKETS)
