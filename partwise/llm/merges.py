"""Streaming byte-pair encoding (BPE) of a single word, left to right with bounded state.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on its
own, yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The encoder therefore only tracks the few possible start positions of the current token and the
tokens allowed at each. Tokens in the common prefix of all parse candidates are final.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import lru_cache
from os.path import commonprefix

import numpy as np

from partwise.errors import PartwiseError

Tokens = tuple[int, ...]

# A partially matched token: (first matching token, number of bytes matched, bitmask of matching
# tokens relative to the first, pending tokens that precede it).
ParseCandidate = tuple[int, int, int, Tokens]

# Encoder state for a word: (pending tokens assuming a token boundary here, parse candidates).
WordState = tuple[Tokens, tuple[ParseCandidate, ...]]

EMPTY_WORD: WordState = ((), ())

# Both sentinels sort after every character in the byte alphabet.
_WORD_END = chr(0x200)
_MAX_SYMBOL = chr(0x201)

_CACHED_FOLLOWER_SETS = 3500


class UnsupportedTokenizerError(PartwiseError):
    """Raised when a tokenizer has a step that can't be compiled into a transducer."""


def _byte_alphabet() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 on."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


class MergeTable:
    """A byte-level vocabulary indexed in lexicographic order. ``suffix`` marks word-end tokens."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        self._alphabet = _byte_alphabet()
        self._marks_ends = bool(suffix)
        end_tokens = [byte + suffix for byte in self._alphabet] if suffix else []
        tokens = [*self._alphabet, *end_tokens, *map("".join, merges)]
        order = {token: position for position, token in enumerate(tokens)}
        if len(order) < len(tokens) or not order.keys() <= vocabulary.keys():
            raise UnsupportedTokenizerError(
                "every byte and merge needs a token of its own"
            )
        if any(
            order.get(part, len(order)) > order["".join(pair)]
            for pair in merges
            for part in pair
        ):
            raise UnsupportedTokenizerError(
                "a merge comes before the merge that makes its part"
            )

        entries = sorted(
            (token.replace(suffix or _WORD_END, _WORD_END), token) for token in tokens
        )
        index = {token: position for position, (_, token) in enumerate(entries)}
        self._spellings = [spelling for spelling, _ in entries]
        self.ids = array("I", (vocabulary[token] for _, token in entries))

        rules = [
            (index[left], index[right], index[left + right]) for left, right in merges
        ]
        self._left, self._right, merged = (
            np.array(rules, dtype=np.int64).reshape(-1, 3).T.copy()
        )
        self._never = len(merges)
        self._rank = np.full(len(tokens), -1)
        self._rank[merged] = np.arange(len(merges))
        self._edge_owner, self._edge_token, self._edge_until = self._left_edges()
        self._followers = lru_cache(_CACHED_FOLLOWER_SETS)(self._find_followers)

    def extend(self, state: WordState, text: str) -> tuple[WordState, Tokens]:
        """Consume ``text`` and return the updated state and any newly finalized tokens."""
        finalized: Tokens = ()
        for byte in text.encode():
            state, tokens = self._read_byte(state, self._alphabet[byte])
            finalized += tokens
        return state, finalized

    def finish(self, state: WordState) -> Tokens:
        """Return the remaining tokens at the end of a word."""
        if state == EMPTY_WORD or not self._marks_ends:
            return state[0]
        [(token, _, _, preceding)] = filter(
            None, (self._narrow(c, _WORD_END) for c in state[1])
        )
        return (*preceding, token)

    def _read_byte(self, state: WordState, byte: str) -> tuple[WordState, Tokens]:
        pending, candidates = state
        new_candidate = (0, 0, self._followers(pending[-1]) if pending else -1, pending)
        complete, active = [], []
        for candidate in (*candidates, new_candidate):
            if narrowed := self._narrow(candidate, byte):
                first, depth, mask, preceding = narrowed
                if len(self._spellings[first]) == depth:
                    complete.append((*preceding, first))
                    mask ^= 1
                if mask:
                    active.append((first, depth, mask, preceding))
        [pending] = complete
        # Always keep the last token pending, since it determines which tokens may follow.
        prefix_len = len(
            commonprefix([pending[:-1], *(candidate[3] for candidate in active)])
        )
        candidates = tuple(
            (*candidate[:3], candidate[3][prefix_len:]) for candidate in active
        )
        return (pending[prefix_len:], candidates), pending[:prefix_len]

    def _narrow(self, candidate: ParseCandidate, byte: str) -> ParseCandidate | None:
        """Filter to the tokens that continue with ``byte``, a contiguous range in sort order."""
        first, depth, mask, preceding = candidate
        prefix = self._spellings[first][:depth] + byte
        low = bisect_left(self._spellings, prefix, first)
        high = bisect_left(self._spellings, prefix + _MAX_SYMBOL, low)
        mask = (mask >> (low - first)) & ((1 << (high - low)) - 1)
        if not mask:
            return None
        trailing_zeros = (mask & -mask).bit_length() - 1
        return low + trailing_zeros, depth + 1, mask >> trailing_zeros, preceding

    def _left_edges(self) -> list[np.ndarray]:
        """List the left-edge tokens of each merge tree, with the merge rank that consumes each."""
        owner = token = np.arange(len(self._rank))
        levels = [(owner, token, np.full(len(owner), self._never))]
        while (is_merged := self._rank[token] >= 0).any():
            owner = owner[is_merged]
            end_rank = self._rank[token[is_merged]]
            token = self._left[end_rank]
            levels.append((owner, token, end_rank))
        return [np.concatenate(column) for column in zip(*levels, strict=True)]

    def _find_followers(self, token: int) -> int:
        """Return a bitmask of valid next tokens, for which no merge applies across the boundary."""
        min_merge_rank = np.full(len(self._rank), self._never + 1)
        end_rank = self._never
        while end_rank >= 0:
            ranks = np.flatnonzero(self._left[:end_rank] == token)
            np.minimum.at(min_merge_rank, self._right[ranks], ranks)
            end_rank = self._rank[token]
            token = self._right[end_rank] if end_rank >= 0 else token
        allowed = np.ones(len(self._rank), dtype=bool)
        allowed[
            self._edge_owner[min_merge_rank[self._edge_token] <= self._edge_until]
        ] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )
