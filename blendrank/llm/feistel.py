"""A keyed permutation of 0 to n - 1 without a lookup table, using a Feistel network with cycle-walking.

Based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). Intended for shuffling, not for
cryptographic use.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_ROUNDS = 8

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Permutation:
    """A stateless permutation that any task can evaluate or invert at any index from ``size`` and ``key`` alone."""

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._step_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        """Cycle-walk: encrypt each value until it is back in range. The network's domain is at most ``4 * size``."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        pending = np.arange(len(values))
        while len(pending):
            left, right = np.divmod(values[pending], np.uint64(1 << half_bits))
            for round_key in round_keys:
                left, right = right, left ^ (
                    _mix(right + round_key) >> (64 - half_bits)
                )
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    return (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
