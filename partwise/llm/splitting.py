"""Pre-tokenizers for byte-level BPE, implemented as state machines that feed a merge table.

Both splitters recognize the same contractions, and otherwise split between letters, digits and
other symbols. One drops whitespace and splits numbers into single digits; the other preserves
whitespace and attaches the last space before a word to that word.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cache

from tokenizers import Regex, normalizers, pre_tokenizers

from partwise.llm.merges import (
    EMPTY_WORD,
    MergeTable,
    Tokens,
    UnsupportedTokenizerError,
    WordState,
)

# (pending, current word), where pending is either the word's character class or buffered text.
State = tuple[str, WordState]
_SPACE = "space"
_LETTER = "letter"
_DIGIT = "digit"
_SIGN = "sign"
BETWEEN_WORDS: State = (_SPACE, EMPTY_WORD)

# The tokenizer.json normalizer and pre-tokenizer steps for the two supported splitters.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTES | {"use_regex": False},
]
_SPACED_STEPS = [_BYTES | {"use_regex": True}]


def splitter_for(definition: dict) -> type[Splitter]:
    """The rules that a parsed ``tokenizer.json`` asks for."""
    steps = []
    for section, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition[section]:
            steps += step.get(sequence_key, [step])
    if steps not in (_LOWER_CASE_STEPS, _SPACED_STEPS):
        raise UnsupportedTokenizerError(
            "this way of normalising and splitting doesn't compile"
        )
    return _LowerCaseSplitter if steps == _LOWER_CASE_STEPS else _ByteLevelSplitter


class Splitter(ABC):
    """Splits a character stream into words and emits their tokens."""

    composes = False

    def __init__(self, merges: MergeTable):
        self._merges = merges

    def read(self, state: State, character: str) -> tuple[State, Tokens]:
        return self._read_all(state, character)

    def end(self, state: State) -> Tokens:
        """Flush the remaining tokens at the end of a text or before a special token."""
        emitted: Tokens = ()
        if state[0].startswith("'"):
            state, emitted = self._without_contraction(state[0])
        pending, word = state
        return emitted + self._finished(word, pending if len(pending) == 1 else "")

    @abstractmethod
    def _step(self, state: State, character: str) -> tuple[State, Tokens]:
        """Consume one character when no partial contraction is buffered."""

    def _read_all(self, state: State, text: str) -> tuple[State, Tokens]:
        emitted: Tokens = ()
        for character in text:
            step = self._after_apostrophe if state[0].startswith("'") else self._step
            state, tokens = step(state, character)
            emitted += tokens
        return state, emitted

    def _in_word(self, state: State, character: str) -> tuple[State, Tokens]:
        """Extend the current word if the character class matches; otherwise start a new word."""
        (word_class, word), char_class, flushed = (
            state,
            _classify_character(character),
            (),
        )
        if word_class != char_class:
            word, flushed = EMPTY_WORD, self._finished(word)
        if character == "'" and word == EMPTY_WORD:
            return (character, word), flushed
        word, tokens = self._merges.extend(word, character)
        return (char_class, word), flushed + tokens

    def _after_apostrophe(self, state: State, character: str) -> tuple[State, Tokens]:
        buffered = state[0] + character
        if buffered in _CONTRACTIONS:
            return BETWEEN_WORDS, self._finished(EMPTY_WORD, buffered)
        if any(contraction.startswith(buffered) for contraction in _CONTRACTIONS):
            return (buffered, EMPTY_WORD), ()
        return self._without_contraction(buffered)

    def _without_contraction(self, buffered: str) -> tuple[State, Tokens]:
        apostrophe, _ = self._merges.extend(EMPTY_WORD, buffered[0])
        return self._read_all((_SIGN, apostrophe), buffered[1:])

    def _finished(self, word: WordState, suffix: str = "") -> Tokens:
        word, tokens = self._merges.extend(word, suffix)
        return tokens + self._merges.finish(word)


class _LowerCaseSplitter(Splitter):
    composes = True

    def read(self, state: State, character: str) -> tuple[State, Tokens]:
        return self._read_all(state, _lower(character))

    def _step(self, state: State, character: str) -> tuple[State, Tokens]:
        char_class = _classify_character(character)
        if char_class not in (_SPACE, _DIGIT):
            return self._in_word(state, character)
        digit_tokens = (
            self._finished(EMPTY_WORD, character) if char_class == _DIGIT else ()
        )
        return BETWEEN_WORDS, self._finished(state[1]) + digit_tokens


class _ByteLevelSplitter(Splitter):
    def _step(self, state: State, character: str) -> tuple[State, Tokens]:
        """Consume one character, buffering the last whitespace character until the next is read."""
        (pending, word), char_class = state, _classify_character(character)
        if len(pending) > 1:
            if char_class == _SPACE:
                return (character, EMPTY_WORD), self._finished(word)
            return self._in_word(state, character)
        if char_class == _SPACE:
            word, tokens = self._merges.extend(word, pending)
            return (character, word), tokens
        if pending == " ":
            prefixed_word, tokens = self._merges.extend(EMPTY_WORD, pending + character)
            return (char_class, prefixed_word), self._finished(word) + tokens
        state, tokens = self._in_word(BETWEEN_WORDS, character)
        return (
            state,
            self._finished(word) + self._finished(EMPTY_WORD, pending) + tokens,
        )


# Use the tokenizers library for Unicode properties, since its tables may differ from Python's.
_lower = cache(normalizers.Lowercase().normalize_str)
_split_words = pre_tokenizers.Split(
    Regex(_WORD_PATTERN), "removed", invert=True
).pre_tokenize_str


@cache
def _classify_character(character: str) -> str:
    word_count = len(_split_words(character * 2))
    if word_count != 1:
        return _DIGIT if word_count else _SPACE
    return _LETTER if len(_split_words("a" + character)) == 1 else _SIGN
