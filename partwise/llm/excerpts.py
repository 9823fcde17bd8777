"""Executor-side steps of substring deduplication: parsing, suffix sorting and span removal.

A window is a substring of length ``min_bytes``. Windows that start in the same phrase share their
first trigger, called the anchor, and together cover an excerpt. The bytes starting at the anchor
are the excerpt's lead. The anchor and lead depend only on a window's content, so identical windows
always belong to excerpts with identical leads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from partwise.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    list_array,
    concat_ranges,
    run_offsets,
    mix64,
    rebatch_by_group,
)
from partwise.llm.prefix_free import (
    TRIGGER_BYTES,
    RollingHash,
    is_trigger,
    suffix_order,
)

# Two hashes identify a document. A span is a run of consecutive windows, stored as start and count.
DOCUMENT = ("document", "check")
SPAN_SCHEMA = "document long, check int, start int, windows int"
FINGERPRINT_SCHEMA = f"{SPAN_SCHEMA}, lead long, content long"
REMAINDER_SCHEMA = "starts array<long>, ends array<long>, kept binary"

Batches = Iterable[pa.RecordBatch]

_PARSE_BYTES = 1 << 16
_SORT_BYTES = 1 << 18
_BLOCKS_PER_BATCH = 32
_EXCERPTS_PER_BATCH = 1024


@dataclass(frozen=True)
class RepeatSearch:
    """Batch operations for finding windows of length ``min_bytes`` that occur more than once."""

    min_bytes: int

    def __post_init__(self) -> None:
        if self.min_bytes < TRIGGER_BYTES:
            raise ValueError(f"a repeat must have at least {TRIGGER_BYTES} bytes")

    @property
    def lead_bytes(self) -> int:
        return max(TRIGGER_BYTES, self.min_bytes * 2 // 5)

    def parse(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Parse documents into excerpts, each with fingerprints of its lead and full content."""
        for batch in batches:
            content, offsets = flatten_bytes(batch["text"])
            block_starts = range(0, len(content) - self.min_bytes + 1, _PARSE_BYTES)
            for first_block in range(0, len(block_starts), _BLOCKS_PER_BATCH):
                blocks = [
                    self._parse_block(content, offsets, block_start)
                    for block_start in block_starts[
                        first_block : first_block + _BLOCKS_PER_BATCH
                    ]
                ]
                row_ids, *columns = map(np.concatenate, zip(*blocks, strict=True))
                yield _build_span_batch(batch, row_ids, *columns)

    def split(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Explode excerpts into individual windows, each with two fingerprints of its content."""
        for batch in batches:
            for first_row in range(0, len(batch), _EXCERPTS_PER_BATCH):
                chunk = batch.slice(first_row, _EXCERPTS_PER_BATCH)
                content, offsets = flatten_bytes(chunk["excerpt"])
                row_ids, positions, starts = _locate_windows(chunk, offsets)
                hasher = RollingHash(content)
                midpoints = positions + self.min_bytes // 2
                prefix = hasher.of(positions, midpoints)
                full = mix64(prefix) + hasher.of(midpoints, positions + self.min_bytes)
                yield _build_span_batch(
                    chunk, row_ids, starts, np.ones_like(starts), full, prefix
                )

    def compare(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the spans of repeated windows. Input excerpts must be sorted by lead."""
        for batch, lead_offsets in rebatch_by_group(batches, ["lead"]):
            byte_offsets = flatten_bytes(batch["excerpt"])[1][lead_offsets[:-1]]
            splits = lead_offsets[run_offsets(byte_offsets // _SORT_BYTES)]
            chunks = (
                batch.slice(a, b - a)
                for a, b in zip(splits[:-1], splits[1:], strict=True)
            )
            yield pa.concat_batches([self._repeated_windows(chunk) for chunk in chunks])

    def remove(
        self, texts: pa.Array, span_starts: pa.Array, windows: pa.Array
    ) -> pa.Array:
        """Remove each text's spans, and return the merged byte ranges and the remaining bytes.

        Each text's spans must be sorted by start position.
        """
        content, offsets = flatten_bytes(texts)
        (positions, span_offsets), (counts, _) = flatten_lists(
            span_starts
        ), flatten_lists(windows)
        row_ids = np.repeat(np.arange(len(texts)), np.diff(span_offsets))
        positions = offsets[row_ids] + positions
        max_ends = np.maximum.accumulate(positions + counts - 1 + self.min_bytes)
        is_new = np.ones(len(positions) + 1, dtype=bool)
        is_new[1:-1] = (positions[1:] > max_ends[:-1]) | (row_ids[1:] != row_ids[:-1])
        row_ids = row_ids[is_new[:-1]]
        starts = positions[is_new[:-1]]
        ends = max_ends[is_new[1:]]

        range_offsets = row_ids.searchsorted(np.arange(len(offsets)))
        gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(content)], strict=True)
        remaining = np.concatenate([content[start:end] for start, end in gaps])
        columns = [
            list_array(starts - offsets[row_ids], range_offsets),
            list_array(ends - offsets[row_ids], range_offsets),
            binary_array(
                remaining, offsets - lengths_to_offsets(ends - starts)[range_offsets]
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["starts", "ends", "kept"])

    def _parse_block(self, content: np.ndarray, offsets: np.ndarray, base: int):
        """Return excerpts for windows starting in the block at ``base`` in concatenated texts."""
        block = content[base : base + _PARSE_BYTES + self.min_bytes - 1]
        n_windows = len(block) - self.min_bytes + 1
        hasher = RollingHash(block)
        anchors = self._anchors(hasher.windows())[:n_windows]

        edges = (
            offsets[
                offsets.searchsorted(base) : offsets.searchsorted(base + len(block))
            ]
            - base
        )
        splits = np.concatenate(
            [run_offsets(anchors), edges, edges - self.min_bytes + 1]
        )
        splits = np.unique(splits.clip(0, n_windows))
        row_ids = offsets.searchsorted(base + splits[:-1], "right") - 1
        valid = base + splits[:-1] + self.min_bytes <= offsets[row_ids + 1]
        row_ids = row_ids[valid]
        starts = splits[:-1][valid]
        windows = np.diff(splits)[valid]
        lead_hashes = hasher.of(anchors[starts], anchors[starts] + self.lead_bytes)
        content_hashes = hasher.of(starts, starts + windows - 1 + self.min_bytes)
        return (
            row_ids,
            base + starts - offsets[row_ids],
            windows,
            lead_hashes,
            content_hashes,
        )

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Locate each window's first trigger with a full lead, falling back to its minimum hash."""
        priorities = np.where(is_trigger(hashes), 0, hashes >> 33).view(np.int64)
        minima = priorities << 32 | np.arange(len(hashes))
        width = 1
        n_candidates = self.min_bytes - self.lead_bytes + 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return minima & 0xFFFFFFFF

    def _repeated_windows(self, excerpts: pa.RecordBatch) -> pa.RecordBatch:
        """Find repeated windows by comparing the bytes of adjacent windows in suffix order."""
        content, offsets = flatten_bytes(excerpts["excerpt"])
        row_ids, positions, starts = _locate_windows(excerpts, offsets)
        order = suffix_order(content, offsets, positions)
        shape = len(content) - self.min_bytes + 1
        strings = np.ndarray(shape, f"V{self.min_bytes}", content, strides=(1,))[
            positions[order]
        ]
        matches = np.flatnonzero(strings[1:] == strings[:-1])
        is_repeated = np.zeros(len(order), dtype=bool)
        is_repeated[order[matches]] = is_repeated[order[matches + 1]] = True
        runs = run_offsets(is_repeated, row_ids)
        mask = is_repeated[runs[:-1]]
        indices = runs[:-1][mask]
        return _build_span_batch(
            excerpts, row_ids[indices], starts[indices], np.diff(runs)[mask]
        )


def _locate_windows(excerpts: pa.RecordBatch, offsets: np.ndarray):
    """Return each window's excerpt index, offset in the excerpt buffer and document offset."""
    counts = excerpts["windows"].to_numpy()
    row_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        row_ids,
        concat_ranges(offsets[:-1], counts),
        concat_ranges(excerpts["start"].to_numpy(), counts),
    )


def _build_span_batch(
    source: pa.RecordBatch, row_ids, starts, windows, *hashes
) -> pa.RecordBatch:
    columns = {name: source[name].take(row_ids) for name in DOCUMENT}
    columns |= {"start": starts.astype(np.int32), "windows": windows.astype(np.int32)}
    for name, values in zip(("lead", "content"), hashes, strict=False):
        columns[name] = values.view(np.int64)
    return pa.record_batch(columns)
