"""Vectorized transducer execution over thousands of text chunks.

A chunk's output depends on its entry state, so each chunk gets a state map from entry state to
exit state and emitted token count. Map composition is associative, so a parallel prefix scan yields
each chunk's actual entry state and cumulative token count (Ladner and Fischer, 1980; Mytkowicz,
Musuvathi and Schulte, ASPLOS 2014). Maps are computed speculatively, only for entry states
predicted from the preceding text, and entries are added until the scan completes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from partwise.llm.arrays import lengths_to_offsets, code_points
from partwise.llm.transducer import (
    START,
    TEXT_END,
    Transducer,
    emitted_counts,
    next_states,
)

CHUNK_SYMBOLS = 128
BLOCK_CHUNKS = 3072

_LOOKBACK_SYMBOLS = 20
_MAX_MAP_ENTRIES = 24
_ABSENT = -1


def count_tokens(machine: Transducer, texts: Sequence[str]) -> np.ndarray:
    """Return the number of tokens in each text."""
    stream, chunk_offsets = _pack_texts(machine, texts)
    counts = [np.diff(totals, prepend=0) for totals, _ in _scan_stream(machine, stream)]
    return np.diff(lengths_to_offsets(np.concatenate(counts))[chunk_offsets])


def encode(machine: Transducer, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    stream, chunk_offsets = _pack_texts(machine, texts)
    counts, ids = [], []
    for totals, transitions in _scan_stream(machine, stream):
        counts.append(np.diff(totals, prepend=0))
        ids.append(machine.emitted_ids(transitions.T.ravel()))
    return (
        np.concatenate(ids),
        lengths_to_offsets(np.concatenate(counts))[chunk_offsets],
    )


def compose_prefixes(
    targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the state maps with an inclusive prefix scan in O(log n) steps.

    Map ``i`` transitions from its entry ``e`` to entry ``targets[e, i]`` of the next map and emits
    ``counts[e, i]`` tokens.
    """
    targets, counts = targets.copy(), counts.copy()
    stride = 1
    while stride < targets.shape[1]:
        mid = targets[:, :-stride]
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], mid, 0
        )
        targets[:, stride:] = np.take_along_axis(targets[:, stride:], mid, 0)
        stride *= 2
    return targets, counts


def _pack_texts(machine: Transducer, texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Terminate and pad each text to whole chunks. Return the joined stream and chunk offsets."""
    symbols = [machine.symbols(text) for text in texts]
    n_chunks = [len(text) // CHUNK_SYMBOLS + 1 for text in symbols]
    padded = (
        text.ljust(n * CHUNK_SYMBOLS, TEXT_END)
        for text, n in zip(symbols, n_chunks, strict=True)
    )
    return "".join(padded), lengths_to_offsets(n_chunks)


def _scan_stream(
    machine: Transducer, stream: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    position, state = 0, START
    while position < len(stream):
        block = code_points(stream[position : position + BLOCK_CHUNKS * CHUNK_SYMBOLS])
        chunks = np.ascontiguousarray(block.reshape(-1, CHUNK_SYMBOLS).T)
        totals, transitions = _scan_block(machine, chunks, machine.trimmed(state))
        yield totals, transitions
        position += transitions.size
        state = int(next_states(transitions[-1, -1]))


def _scan_block(machine: Transducer, chunks: np.ndarray, initial_state: int):
    """Return cumulative token counts and transitions for the resolved prefix of the chunks.

    The prefix almost always covers the whole block.
    """
    start_states = np.full(chunks.shape[1], START)
    predicted = np.roll(
        next_states(machine.run(start_states, chunks[-_LOOKBACK_SYMBOLS:])[-1]), 1
    )
    predicted[0] = initial_state
    state_maps = _StateMaps(machine, chunks)
    transitions = state_maps.tabulate(predicted)
    exits, totals = state_maps.follow_first_entry()
    for attempt in range(1, _MAX_MAP_ENTRIES):
        if len(exits) == len(predicted):
            break
        candidates = np.concatenate([[_ABSENT], state_maps.exits[-1, :-1]])
        # In a long periodic run, predictions stay out of phase while the actual state recurs.
        candidates[len(exits) : len(exits) + 2 ** (attempt - 1)] = exits[-1]
        state_maps.tabulate(candidates)
        exits, totals = state_maps.follow_first_entry()

    mispredicted = np.flatnonzero(exits[:-1] != predicted[1 : len(exits)]) + 1
    if len(mispredicted):
        transitions[:, mispredicted] = machine.run(
            exits[mispredicted - 1], chunks[:, mispredicted]
        )
    return totals, transitions[:, : len(exits)]


class _StateMaps:
    """Partial state maps for all chunks, with one row per entry and one column per chunk."""

    def __init__(self, machine: Transducer, chunks: np.ndarray):
        self._machine, self._chunks = machine, chunks
        self.entries = self.exits = self.counts = np.empty(
            (0, chunks.shape[1]), dtype=np.int64
        )

    def tabulate(self, states: np.ndarray) -> np.ndarray:
        """Add each entry state to its chunk's map if missing, and return the transitions taken."""
        missing = np.flatnonzero(
            (states != _ABSENT) & (self.entries != states).all(axis=0)
        )
        transitions = self._machine.run(
            states[missing], self._chunks.take(missing, axis=1)
        )
        entries, exits, counts = np.full((3, len(states)), _ABSENT)
        entries[missing], exits[missing] = states[missing], next_states(transitions[-1])
        counts[missing] = emitted_counts(transitions).sum(axis=0)
        self.entries = np.vstack([self.entries, entries])
        self.exits = np.vstack([self.exits, exits])
        self.counts = np.vstack([self.counts, counts])
        return transitions

    def follow_first_entry(self) -> tuple[np.ndarray, np.ndarray]:
        """Return exit states and cumulative counts, stopping at the first unmapped entry state."""
        unknown, chunk_count = self.entries.shape
        targets = np.full((unknown + 1, chunk_count), unknown)
        for entry, states in enumerate(self.entries):
            targets[:-1, :-1][self.exits[:, :-1] == states[1:]] = entry
        composed, totals = compose_prefixes(
            targets, np.pad(self.counts, ((0, 1), (0, 0)))
        )
        path = np.concatenate([[0], composed[0, :-1]])
        path = path[path != unknown]
        return self.exits[path, np.arange(len(path))], totals[0, : len(path)]
