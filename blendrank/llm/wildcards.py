"""Match multiple glob patterns with one bit-parallel automaton (Shift-And; Baeza-Yates and Gonnet, 1992).

Each pattern uses one bit for its start state and one per character it must consume, and all patterns are packed into
a vector of 64-bit words. One shift and two masks per byte then advance every pattern at once. A star is a self-loop
on a state. There is no backtracking, so matching time is linear in the text length for any set of patterns.

A pattern must match the whole text:

    *       zero or more bytes other than ``/`` and ``?``
    **      zero or more bytes
    ?       any single byte
    [a-z.]  one of these ASCII characters; ``[!a-z.]`` matches any other byte
    \\*      the literal character after the backslash
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blendrank.llm.arrays import bytes_and_offsets

# The masks use 64 bytes per state and are serialized with every task.
MAX_STATES = 1 << 20

_STATE_WORDS_PER_PASS = 1 << 16
_ANY_BYTE = bytes(range(256))
_WILDCARDS = {b"**": _ANY_BYTE, b"*": _ANY_BYTE.translate(None, b"/?"), b"?": _ANY_BYTE}
_ELEMENT = re.compile(rb"\*\*|\\.|\[[^\]]+\]|.", re.DOTALL)


@dataclass(frozen=True)
class Glob:
    pattern: str
    ignore_case: bool = False

    def elements(self) -> Iterator[tuple[bytes, bool]]:
        """Yield each pattern element's accepted bytes and whether it repeats zero or more times."""
        for element in _ELEMENT.findall(self.pattern.encode()):
            if element in (b"[", b"\\"):
                raise ValueError(f"{self.pattern!r} ends inside a class or an escape")
            accepted = _WILDCARDS.get(element, element[-1:])
            if element.startswith(b"["):
                char_class = element[1:-1].removeprefix(b"!")
                accepted = re.sub(
                    rb"(.)-(.)",
                    lambda match: _ANY_BYTE[ord(match[1]) : ord(match[2]) + 1],
                    char_class,
                )
            if self.ignore_case:
                accepted += accepted.swapcase()
            if element.startswith(b"[!"):
                accepted = _ANY_BYTE.translate(None, accepted)
            yield accepted, element.startswith(b"*")


def escape(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


class Automaton:
    """Glob patterns compiled to bitmasks of the forward transitions and self-loops for each byte value."""

    def __init__(self, globs: Sequence[Glob]):
        patterns = [list(glob.elements()) for glob in globs]
        state_counts = np.array(
            [1 + sum(not repeats for _, repeats in pattern) for pattern in patterns],
            np.int64,
        )
        if state_counts.sum() > MAX_STATES:
            raise ValueError(
                f"the patterns need {state_counts.sum()} states; at most {MAX_STATES} are supported"
            )
        self.n_words = int(state_counts.sum()) // 64 + 1
        self._last_states = np.cumsum(state_counts) - 1
        first_states = self._last_states - state_counts + 1
        self._initial, self._final = self._vector(first_states), self._vector(
            self._last_states
        )
        self._enter, self._stay = np.zeros((2, 256, self.n_words), np.uint64)
        for state, pattern in zip(first_states.tolist(), patterns):
            for accepted, repeats in pattern:
                state += not repeats
                masks = self._stay if repeats else self._enter
                masks[np.frombuffer(accepted, np.uint8), state // 64] |= np.uint64(
                    1 << state % 64
                )

    def _vector(self, states: np.ndarray) -> np.ndarray:
        bits = np.zeros(64 * self.n_words, bool)
        bits[states] = True
        return np.packbits(bits, bitorder="little").view("<u8")

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each non-null text, or -1 if none matches."""
        data, offsets = bytes_and_offsets(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, _STATE_WORDS_PER_PASS // self.n_words)
        for batch_start in range(0, len(texts), batch_size):
            indices = longest_first[batch_start : batch_start + batch_size]
            matches[indices] = self._first_accepting(
                self._run(data, offsets[indices], lengths[indices])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, descending_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's state vector after its last byte. Each step is vectorized over all unfinished texts."""
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = np.searchsorted(
            -descending_lengths, -np.arange(descending_lengths[0])
        )
        for position, count in enumerate(active_counts):
            active = states[:count]
            byte = data[starts[:count] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._stay[byte]
            active |= shifted & self._enter[byte]
        return states

    def _first_accepting(self, states: np.ndarray) -> np.ndarray:
        accepting = states & self._final
        word_idx = (accepting != 0).argmax(axis=1)
        word = accepting[np.arange(len(states)), word_idx]
        lowest_state = 64 * word_idx + np.bitwise_count(~word & (word - 1))
        return np.where(word != 0, np.searchsorted(self._last_states, lowest_state), -1)
