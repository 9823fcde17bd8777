"""A tokenizer compiled into a single deterministic finite-state transducer over code points.

Lower-casing, word splitting and byte-pair merging each need only finite memory, so they compose
into a finite-state machine. Each transition records its output tokens and their count. The full
machine is too large to materialize, so transitions are compiled lazily on first use and cached.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import numpy as np
from tokenizers import normalizers

from partwise.llm.arrays import GOLDEN_GAMMA, concat_ranges
from partwise.llm.merges import MergeTable, UnsupportedTokenizerError
from partwise.llm.splitting import BETWEEN_WORDS, State, splitter_for

START = 0

# End-of-text and special tokens are encoded as surrogates, which never occur in valid text.
TEXT_END = chr(0xD800)
_SPECIAL_SYMBOLS = range(0xD801, 0xE000)

# A transition is bit-packed into one integer: next state, output buffer offset and token count.
_SYMBOL_BITS = 21
_STATE_SHIFT = 40
_COUNT_BITS = 12

MAX_STATES = 300_000
MAX_TRANSITIONS = 1_000_000


def next_states(transitions: np.ndarray) -> np.ndarray:
    return transitions >> _STATE_SHIFT


def emitted_counts(transitions: np.ndarray) -> np.ndarray:
    return transitions & ((1 << _COUNT_BITS) - 1)


def check_compilable(definition: dict) -> None:
    """Raise unless a parsed ``tokenizer.json`` is plain byte-level BPE with a known splitter."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model.get("type") != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise UnsupportedTokenizerError("only plain byte-pair encoding compiles")
    flags = ["single_word", "lstrip", "rstrip"]
    if splitter_for(definition).composes:
        flags.append("normalized")
    if len(added_tokens) > len(_SPECIAL_SYMBOLS) or any(
        token[flag] for token in added_tokens for flag in flags
    ):
        raise UnsupportedTokenizerError(
            "added tokens must match exactly as they are written"
        )


class Transducer:
    """The machine for the text of one ``tokenizer.json``. States are numbers, from ``START``."""

    def __init__(self, tokenizer_json: str):
        definition = json.loads(tokenizer_json)
        check_compilable(definition)
        model = definition["model"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            model["vocab"], pairs, model.get("end_of_word_suffix") or ""
        )
        self._splitter = splitter_for(definition)(self._merges)

        added_tokens = dict(
            zip(_SPECIAL_SYMBOLS, definition["added_tokens"], strict=False)
        )
        self._special_ids = {
            chr(symbol): [token["id"]] for symbol, token in added_tokens.items()
        }
        self._special_ids[TEXT_END] = []
        self._specials = {
            token["content"]: chr(symbol) for symbol, token in added_tokens.items()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._forget()

    def symbols(self, text: str) -> str:
        """Replace each special token with one symbol, and NFC-normalize the rest if required."""
        has_special = any(special in text for special in self._specials)
        parts = self._special_pattern.split(text) if has_special else [text]
        parts[1::2] = [self._specials[special] for special in parts[1::2]]
        if self._splitter.composes:
            parts[::2] = map(_normalize_nfc, parts[::2])
        return "".join(parts)

    def run(self, states: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        """Process symbol chunks (one per column) in lockstep and return the transitions taken."""
        trace = np.empty(chunks.shape, dtype=np.int64)
        for step, symbols in enumerate(chunks):
            keys = (states << _SYMBOL_BITS) | symbols
            transitions, cache_misses = self._table.find(keys)
            if len(cache_misses):
                new_keys, inverse_indices = np.unique(
                    keys[cache_misses], return_inverse=True
                )
                compiled = np.array([self._compile(key) for key in new_keys.tolist()])
                self._table.add(new_keys, compiled)
                transitions[cache_misses] = compiled[inverse_indices]
            trace[step] = transitions
            states = next_states(transitions)
        return trace

    def emitted_ids(self, transitions: np.ndarray) -> np.ndarray:
        """Return the token ids emitted by a sequence of transitions."""
        emitting = transitions[np.flatnonzero(emitted_counts(transitions) > 0)]
        offsets = (emitting & ((1 << _STATE_SHIFT) - 1)) >> _COUNT_BITS
        return np.frombuffer(self._outputs, np.uint32)[
            concat_ranges(offsets, emitted_counts(emitting))
        ]

    def trimmed(self, state_id: int) -> int:
        """Clear the cache if it exceeds its limits. Return the state's id, which may change."""
        if len(self._states) <= MAX_STATES and self._table.size <= MAX_TRANSITIONS:
            return state_id
        state = self._states[state_id]
        self._forget()
        return self._number(state)

    def _forget(self) -> None:
        self._states: list[State] = [BETWEEN_WORDS]
        self._numbers = {BETWEEN_WORDS: START}
        self._shared_parts: dict[tuple, tuple] = {}
        self._outputs = array("I")
        self._table = _TransitionTable()

    def _number(self, state: State) -> int:
        state_id = self._numbers.get(state)
        if state_id is None:
            kind, (pending, candidates) = state
            intern = self._shared_parts.setdefault
            state = kind, (
                intern(pending, pending),
                tuple(intern(c, c) for c in candidates),
            )
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        state, char = self._states[state_id], chr(symbol)
        if char in self._special_ids:
            state, tokens = BETWEEN_WORDS, self._splitter.end(state)
        else:
            state, tokens = self._splitter.read(state, char)
        ids = [self._merges.ids[token] for token in tokens] + self._special_ids.get(
            char, []
        )
        offset = len(self._outputs)
        self._outputs.extend(ids)
        return self._number(state) << _STATE_SHIFT | offset << _COUNT_BITS | len(ids)


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


class _TransitionTable:
    """A vectorized hash table of non-negative integers with linear probing."""

    def __init__(self, capacity_bits: int = 16):
        self._allocate(capacity_bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for ``keys`` and the indices of any keys that were not found."""
        slots = self._home(keys)
        probing = mismatched = np.flatnonzero(self._keys.take(slots) != keys)
        while len(probing):
            probing = probing[self._keys[slots[probing]] >= 0]
            slots[probing] = (slots[probing] + 1) & (len(self._keys) - 1)
            probing = probing[self._keys[slots[probing]] != keys[probing]]
        return self._values.take(slots), mismatched[self._keys[slots[mismatched]] < 0]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if 3 * (self.size + len(keys)) > len(self._keys):
            occupied = self._keys >= 0
            keys = np.concatenate([keys, self._keys[occupied]])
            values = np.concatenate([values, self._values[occupied]])
            self._allocate((3 * len(keys)).bit_length())
        self.size += len(keys)
        slots = self._home(keys)
        while len(keys):
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
            slots = (slots[~inserted] + 1) & (len(self._keys) - 1)

    def _allocate(self, capacity_bits: int) -> None:
        self.size = 0
        self._shift = 64 - capacity_bits
        self._keys = np.full(1 << capacity_bits, -1, dtype=np.int64)
        self._values = np.zeros(1 << capacity_bits, dtype=np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_GAMMA) >> self._shift).view(np.int64)
