"""Lossless dictionary encoding of integer vectors by subvector, with exact distances computed from the codes.

The dimensions are split into blocks. Within a segment of rows, each block has a dictionary of its distinct subvectors,
and each vector has one code per block. Since squared distance is a sum over blocks, the distances to the centroids are
computed once per distinct subvector, and each vector needs only lookups and additions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# Codes must fit in two bytes.
MAX_SEGMENT_ROWS = 1 << 16


@dataclass(frozen=True)
class Segment:
    """Dictionary-encoded vectors, with one row of ``codes`` and one dictionary per block.

    Each dictionary row is a subvector of integers stored as doubles.
    """

    codes: np.ndarray
    dictionaries: list[np.ndarray]

    @classmethod
    def encode(cls, vectors: np.ndarray, block_width: int) -> Self:
        codes, dictionaries = [], []
        for block in np.hsplit(vectors, vectors.shape[1] // block_width):
            # Adding zero makes a contiguous copy of the block and normalises -0.0 to 0.0.
            buffers = [None, pa.py_buffer(np.add(block, 0.0, order="C"))]
            encoded = pa.Array.from_buffers(
                pa.binary(8 * block_width), len(block), buffers
            ).dictionary_encode()
            entries = np.frombuffer(
                encoded.dictionary.buffers()[1],
                np.float64,
                len(encoded.dictionary) * block_width,
            )
            codes.append(encoded.indices.to_numpy())
            dictionaries.append(entries.reshape(-1, block_width))
        return cls(np.array(codes, np.uint16), dictionaries)

    @classmethod
    def from_bytes(
        cls, codes: bytes, dictionaries: list[bytes], block_width: int
    ) -> Self:
        entries = [
            np.frombuffer(dictionary, "<f8").reshape(-1, block_width)
            for dictionary in dictionaries
        ]
        return cls(np.frombuffer(codes, "<u2").reshape(len(entries), -1), entries)

    def to_bytes(self) -> tuple[bytes, list[bytes]]:
        return self.codes.astype("<u2").tobytes(), [
            entries.astype("<f8").tobytes() for entries in self.dictionaries
        ]

    def decode(self) -> np.ndarray:
        return np.hstack(
            [entries[codes] for codes, entries in zip(self.codes, self.dictionaries)]
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and squared distance, breaking ties by lowest index."""
        dtype = self._exact_type(centroids)
        distances = np.zeros((self.codes.shape[1], len(centroids)), dtype)
        for (codes, entries), block in zip(
            self._blocks(dtype), np.hsplit(centroids.astype(dtype), len(self.codes))
        ):
            block_distances = sum(
                np.subtract.outer(values, centres) ** 2
                for values, centres in zip(entries.T, block.T)
            )
            distances += block_distances[codes]
        return distances.argmin(axis=1), distances.min(axis=1)

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return the sum of each centroid's :meth:`nearest` vectors followed by their count, as Python integers."""
        clusters, _ = self.nearest(centroids)
        sums = []
        for codes, entries in self._blocks(self._exact_type(centroids)):
            code_counts = np.bincount(
                clusters * len(entries) + codes, minlength=len(centroids) * len(entries)
            )
            sums.append(
                code_counts.reshape(len(centroids), -1).astype(entries.dtype) @ entries
            )
        return np.column_stack(
            [*sums, np.bincount(clusters, minlength=len(centroids))]
        ).astype(object)

    def _exact_type(self, centroids: np.ndarray) -> type:
        """Return ``np.int64`` if no distance can overflow it, otherwise ``object`` for Python integers."""
        max_diff = int(
            max(np.abs(entries).max() for entries in self.dictionaries)
        ) + int(np.abs(centroids).max())
        return np.int64 if centroids.shape[1] * max_diff**2 < 1 << 63 else object

    def _blocks(self, dtype: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for codes, entries in zip(self.codes, self.dictionaries):
            yield codes, (
                as_integers(entries) if dtype is object else entries.astype(dtype)
            )


def as_integers(values: np.ndarray) -> np.ndarray:
    """Convert integer-valued doubles to Python integers, which cannot overflow."""
    return np.frompyfunc(int, 1, 1)(values)
