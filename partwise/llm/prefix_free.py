"""Suffix sorting by prefix-free parsing (Boucher et al., "Prefix-Free Parsing for Building Big
BWTs", 2019).

A trigger is a short window whose rolling hash is below a threshold, and a phrase runs from the
start of one trigger to the end of the next. Since a trigger never occurs inside a phrase, no phrase
suffix that ends with one is a prefix of another. Two suffixes of the text can therefore be compared
by their phrase suffixes in the dictionary, with ties broken by the rest of the parse. Repetitive
text has a small dictionary and a short parse, so little data needs to be sorted byte by byte.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from partwise.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    mix64,
)

TRIGGER_BYTES = 10

# On average, one window in 2 ** TRIGGER_BITS is a trigger.
TRIGGER_BITS = 6

_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA)


class RollingHash:
    """Position-independent polynomial hash of any byte range, computed in constant time."""

    def __init__(self, content: np.ndarray):
        powers, self._inverse_powers = _hash_powers(len(content).bit_length())
        self._sums = np.zeros(len(content) + 1, dtype=np.uint64)
        np.cumsum(
            _BYTE_VALUES.take(content) * powers[: len(content)], out=self._sums[1:]
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def windows(self) -> np.ndarray:
        """Return the hash of every full sliding window of ``TRIGGER_BYTES`` bytes."""
        sums = self._sums[TRIGGER_BYTES:] - self._sums[:-TRIGGER_BYTES]
        return sums * self._inverse_powers[: len(sums)]


def is_trigger(window_hashes: np.ndarray) -> np.ndarray:
    return window_hashes < 1 << (64 - TRIGGER_BITS)


class Parsing(NamedTuple):
    """Texts encoded as a sorted dictionary of distinct phrases and a parse of phrase ids."""

    dictionary: np.ndarray
    phrase_bounds: np.ndarray
    parse: np.ndarray
    parse_bounds: np.ndarray
    phrase_starts: np.ndarray


def parse_texts(content: np.ndarray, offsets: np.ndarray) -> Parsing:
    """Split concatenated non-empty texts into phrases that never cross a text boundary."""
    triggers = np.flatnonzero(is_trigger(RollingHash(content).windows()))
    triggers = triggers[
        triggers + TRIGGER_BYTES <= offsets[offsets.searchsorted(triggers, "right")]
    ]
    starts = np.union1d(triggers, offsets[:-1])
    parse_offsets = starts.searchsorted(offsets)
    ends = np.append(starts[1:], 0) + TRIGGER_BYTES
    ends[parse_offsets[1:] - 1] = offsets[1:]

    phrases = binary_array(
        content[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )
    encoded = phrases.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    parse = np.argsort(order)[encoded.indices.to_numpy()]
    return Parsing(
        *flatten_bytes(encoded.dictionary.take(order)), parse, parse_offsets, starts
    )


def suffix_order(
    content: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the indices that sort ``positions`` by suffix. Suffixes end at text boundaries."""
    parsing = parse_texts(content, offsets)
    next_parse_ranks = np.roll(suffix_ranks(parsing.parse, parsing.parse_bounds), -1)
    next_parse_ranks[parsing.parse_bounds[1:] - 1] = 0

    phrase_indices = parsing.phrase_starts.searchsorted(positions, "right") - 1
    suffix_offsets = positions - parsing.phrase_starts[phrase_indices]
    phrase_suffix_ranks = _dictionary_ranks(
        parsing, parsing.parse[phrase_indices], suffix_offsets
    )
    return np.argsort(
        phrase_suffix_ranks * (len(parsing.parse) + 1)
        + next_parse_ranks[phrase_indices]
    )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each suffix's 1-based rank in the generalized suffix array of concatenated strings.

    Equal suffixes share a rank. Uses prefix doubling, re-sorting only suffixes that are still tied.
    """
    count = len(symbols)
    tied = np.arange(count)
    lengths = np.repeat(offsets[1:], np.diff(offsets)) - tied
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = 62 // bits
    padded = np.pad(symbols.astype(np.int64) + 1, (0, depth))
    keys = np.zeros(count, dtype=np.int64)
    for step in range(depth):
        keys <<= bits
        keys |= padded[step : step + count] * (lengths > step)

    ranks = np.ones(count + 1, dtype=np.int64)
    ranks[count] = 0
    sort_positions = np.arange(1, count + 1)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_offsets = run_offsets(keys[order])
        sizes = np.diff(group_offsets)
        ranks[tied] = np.repeat(sort_positions[group_offsets[:-1]], sizes)
        unresolved = np.flatnonzero(
            np.repeat(sizes > 1, sizes) & (lengths[tied] >= depth)
        )
        tied = tied[unresolved]
        sort_positions = sort_positions[unresolved]
        next_suffixes = np.where(lengths[tied] > depth, tied + depth, count)
        keys = ranks[tied] * (count + 1) + ranks[next_suffixes]
        depth *= 2
    return ranks[:count]


def _dictionary_ranks(
    parsing: Parsing, phrase_ids: np.ndarray, suffix_offsets: np.ndarray
) -> np.ndarray:
    """Return the sort ranks of the given phrase suffixes.

    Only the referenced phrases are sorted byte by byte; the rest are compared by id in the parse.
    """
    unique_ids, inverse = np.unique(phrase_ids, return_inverse=True)
    lengths = np.diff(parsing.phrase_bounds)[unique_ids]
    symbols = parsing.dictionary[
        concat_ranges(parsing.phrase_bounds[unique_ids], lengths)
    ]
    offsets = lengths_to_offsets(lengths)
    return suffix_ranks(symbols, offsets)[offsets[inverse] + suffix_offsets]


@lru_cache(maxsize=4)
def _hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(
        np.cumprod(np.full(1 << bits, base, dtype=np.uint64)) for base in bases
    )
