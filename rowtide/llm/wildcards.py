"""Match many glob patterns at once with a bit-parallel Shift-And automaton.

Each pattern gets a start bit and one bit per character it must consume. All patterns are packed
into one bitmask of as many 64-bit words as needed. Reading character c advances them all:

    state = (state << 1) & advance[c] | state & stay[c]

A star sets ``stay`` (a self-loop) on the preceding bit. There is no backtracking, so matching takes
one step per input character, regardless of the patterns.

Syntax: ``*`` matches any sequence without a slash and ``**`` any sequence; ``?`` matches any
character except a slash; ``[a-z]`` and ``[!a-z]`` are character classes; a backslash escapes the
next character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

MAX_STATE_WORDS_PER_BATCH = 2**18
_ELEMENT = re.compile(r"\*+|\[!?[^\]]+\]|\\.|.", re.DOTALL)


def escape(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


class _Element(NamedTuple):
    characters: str
    negated: bool = False
    repeats: bool = False


def _parse_elements(pattern: str) -> Iterator[_Element]:
    def expand_range(bounds: re.Match) -> str:
        return "".join(map(chr, range(ord(bounds[1]), ord(bounds[2]) + 1)))

    for token in _ELEMENT.findall(pattern):
        if token[0] in "*?":
            yield _Element(
                "/" if len(token) == 1 else "", negated=True, repeats=token != "?"
            )
        elif token[0] == "[" and len(token) > 1:
            characters = re.sub(r"(.)-(.)", expand_range, token[1:-1].removeprefix("!"))
            yield _Element(characters, negated=token[1] == "!")
        else:
            yield _Element(token[-1])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class WildcardAutomaton:
    """A glob matcher that finds the first of ``patterns`` to fully match each input string."""

    def __init__(self, patterns: Sequence[str]) -> None:
        parsed = [list(_parse_elements(pattern)) for pattern in patterns]
        elements = [element for pattern in parsed for element in pattern]
        # Row 0 of the masks covers all characters outside the patterns' alphabet.
        alphabet = np.unique(
            _code_points("".join(element.characters for element in elements))
        )
        self._row_of = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self._row_of[alphabet] = np.arange(1, len(alphabet) + 1)

        n_bits = len(parsed) + sum(not element.repeats for element in elements)
        n_words = n_bits // 64 + 1
        self._advance, self._stay = np.zeros((2, len(alphabet) + 1, n_words), np.uint64)
        self._start, self._accept = np.zeros((2, n_words), np.uint64)
        self._last_bits = np.zeros(len(parsed), np.int64)
        bit = 0
        for pattern_index, pattern in enumerate(parsed):
            self._start[bit // 64] |= 1 << bit % 64
            for element in pattern:
                bit += not element.repeats
                row_mask = np.full(len(alphabet) + 1, element.negated)
                row_mask[self._row_of[_code_points(element.characters)]] = (
                    not element.negated
                )
                (self._stay if element.repeats else self._advance)[
                    row_mask, bit // 64
                ] |= (1 << bit % 64)
            self._accept[bit // 64] |= 1 << bit % 64
            self._last_bits[pattern_index] = bit
            bit += 1

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        match_indices = np.empty(len(texts), np.int32)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(MAX_STATE_WORDS_PER_BATCH // len(self._start), 1)
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            match_indices[batch_indices] = self._first_accepted(
                self._run([texts[i] for i in batch_indices])
            )
        return match_indices

    def _run(self, texts: list[str]) -> np.ndarray:
        """Compute final states in one vectorized pass. ``texts`` must be sorted longest first."""
        lengths = np.array([len(text) for text in texts])
        offsets = lengths.cumsum() - lengths
        rows = self._row_of.take(_code_points("".join(texts)), mode="clip")
        states = np.tile(self._start, (len(texts), 1))
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            row = rows[offsets[:n_active] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = shifted & self._advance[row] | state & self._stay[row]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        word_index = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(states)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~word & (word - 1))
        return np.where(word != 0, np.searchsorted(self._last_bits, lowest_bit), -1)
