"""Passage length thresholds, and the minimal passages (windows) of a text that meet them.

A window is a string that meets the threshold but falls below it when trimmed by one byte, on at least one of its two
sides. This depends only on its own bytes, and any string that meets the threshold is covered by the windows inside it.
A byte is therefore part of a duplicated string that meets the threshold if and only if it is in a duplicated window.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from blendrank.llm.arrays import concat_ranges

_IN_WORD = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class LengthThreshold:
    """A minimum length of ``n_bytes`` bytes or, if set, ``n_words`` words separated by ASCII whitespace."""

    n_bytes: int
    n_words: int | None = None

    def scaled(self, factor: float) -> Self:
        return type(self)(
            math.ceil(factor * self.n_bytes),
            self.n_words and math.ceil(factor * self.n_words),
        )

    def ends(self, data: np.ndarray) -> np.ndarray:
        """Return the end of the shortest qualifying string starting at each byte (past the data if there is none)."""
        ends = np.arange(self.n_bytes, len(data) + self.n_bytes)
        if not self.n_words:
            return ends
        word_boundaries = np.flatnonzero(
            np.diff(_IN_WORD[data], prepend=False, append=False)
        )
        ends_by_words = (
            np.append(word_boundaries[::2], np.full(self.n_words, len(data)))[
                self.n_words - 1 :
            ]
            + 1
        )
        return np.minimum(
            ends,
            np.repeat(
                ends_by_words,
                np.diff(word_boundaries[1::2], prepend=0, append=len(data)),
            ),
        )

    def starts(self, data: np.ndarray) -> np.ndarray:
        """Return the start of the shortest qualifying string ending at each byte (negative if there is none)."""
        return len(data) - self.ends(data[::-1])[::-1]

    def windows(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all windows, both in ascending order."""
        ends = self.ends(data)
        starts = np.arange(np.searchsorted(ends, len(data), "right"))
        if not self.n_words:
            return starts, ends[: len(starts)]
        # Each start has one window per end offset before the next start's earliest end, and always at least one.
        counts = np.maximum(
            np.diff(np.minimum(ends[: len(starts) + 1], len(data) + 1)), 1
        )
        return starts.repeat(counts), concat_ranges(ends[: len(starts)], counts)
