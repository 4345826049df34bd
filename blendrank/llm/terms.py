"""Tokenize texts into hashed words and word prefixes (stems), so that all forms of a stem share a term."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from blendrank.llm.arrays import bounded_slices, concat_ranges, start_offsets

STEM_LENGTHS = np.arange(4, 9)

# The low bits of a term store its stem length, or this marker for a whole word.
WHOLE_WORD = 15

CHARS_PER_STEP = 1 << 18
_CHUNK_PATTERN = re.compile(rf".{{1,{CHARS_PER_STEP}}}[^\W_]*", re.DOTALL)

# Fibonacci hashing multiplier: the odd integer nearest to 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """One row of ``terms`` per word: its hash and stem hashes (0 if too short). ``owners`` holds its text's index."""

    n_texts: int
    owners: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], patterns: Sequence[str] = ()) -> Self:
        """Tokenize texts into lowercase alphanumeric words. Each RE2 pattern a text matches adds one extra word."""
        lowered = [text.lower() for text in texts]
        chunks = [
            (np.empty(0, np.int64), _hash_words("")[1]),
            *_iter_word_chunks(lowered),
        ]
        text_array = pa.array(lowered if patterns else [], pa.large_string())
        for pattern in patterns:
            text_indices = np.flatnonzero(
                pc.match_substring_regex(text_array, pattern, ignore_case=True)
            )
            chunks.append(
                (
                    text_indices,
                    np.tile(
                        [hash_pattern(pattern), *0 * STEM_LENGTHS],
                        (len(text_indices), 1),
                    ),
                )
            )
        return cls(len(texts), *map(np.concatenate, zip(*chunks)))

    def distinct(self) -> Self:
        """Deduplicate words within each text."""
        is_first = ~pd.Index(self.terms[:, 0] + self.owners).duplicated()
        return type(self)(self.n_texts, self.owners[is_first], self.terms[is_first])

    def among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and vocabulary index of each term found in ``vocabulary``."""
        vocab_indices = pc.index_in(
            pa.array(self.terms.ravel()), pa.array(vocabulary, pa.int64())
        )
        match_indices = (
            pc.indices_nonzero(vocab_indices.is_valid()).to_numpy().astype(np.int64)
        )
        return (
            match_indices // self.terms.shape[1],
            vocab_indices.drop_null().to_numpy(),
        )


def hash_pattern(pattern: str) -> int:
    return xxh64_intdigest(pattern.encode()) >> 1 | WHOLE_WORD


def _iter_word_chunks(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, terms) for a bounded number of characters at a time. Long texts split at word boundaries."""
    chunks = [
        (text_index, chunk)
        for text_index, text in enumerate(texts)
        for chunk in (
            _CHUNK_PATTERN.findall(text) if len(text) > CHARS_PER_STEP else [text]
        )
    ]
    sizes = np.array([len(chunk) + 1 for _, chunk in chunks], np.int64)
    for batch_slice in bounded_slices(sizes, CHARS_PER_STEP):
        text_indices, chunk_texts = zip(*chunks[batch_slice])
        starts, terms = _hash_words(" ".join(chunk_texts))
        yield np.repeat(
            text_indices,
            np.diff(np.searchsorted(starts, np.cumsum(sizes[batch_slice])), prepend=0),
        ), terms


def _hash_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and terms.

    A hash is a sum over (character, position) pairs, so a single prefix sum yields all stem hashes.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_alnum = np.bincount(code_points) > 0
    is_alnum[is_alnum] = [
        chr(code_point).isalnum() for code_point in np.flatnonzero(is_alnum)
    ]
    in_word = is_alnum[code_points]
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    lengths = ends - starts
    mixed = (concat_ranges(0, lengths) << 21 | code_points[in_word]).view(
        np.uint64
    ) * _MULTIPLIER
    prefix_sums = np.append(
        0, np.cumsum((mixed ^ mixed >> 29) * _MULTIPLIER).view(np.int64)
    )
    offsets = start_offsets(lengths)
    terms = np.empty((len(starts), 1 + len(STEM_LENGTHS)), np.int64)
    terms[:, 0] = prefix_sums[offsets + lengths] - prefix_sums[offsets] | WHOLE_WORD
    for column, length in enumerate(STEM_LENGTHS, 1):
        stems = (
            prefix_sums.take(offsets + length, mode="clip") - prefix_sums[offsets]
        ) & ~WHOLE_WORD | length
        terms[:, column] = stems * (lengths >= length)
    return starts, terms
