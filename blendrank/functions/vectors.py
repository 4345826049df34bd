"""Per-batch vector operations for nearest-neighbour search.

The module imports only NumPy, so it can be serialized with a task.
"""

import numpy as np

# Coordinates are quantized to 32 bits: steps of 1/4096 over a range of about a million.
_STEPS_PER_UNIT = 2**12


def z_order_keys(vectors: np.ndarray, seed: int) -> list[bytes]:
    """Return Z-order sort keys for the vectors, after a random rotation and shift determined by ``seed``."""
    rng = np.random.default_rng(seed)
    n_vectors, n_dimensions = vectors.shape
    rotation, _ = np.linalg.qr(rng.normal(size=(n_dimensions, n_dimensions)))
    grid_coords = np.nan_to_num(vectors @ rotation) * _STEPS_PER_UNIT + rng.uniform(
        2**30, 3 * 2**30, n_dimensions
    )
    coord_bytes = (
        np.clip(grid_coords, 0, 2**32 - 1)
        .astype(">u4")
        .view(np.uint8)
        .reshape(n_vectors, n_dimensions, 4)
    )
    interleaved = (
        np.unpackbits(coord_bytes, axis=2).transpose(0, 2, 1).reshape(n_vectors, -1)
    )
    return [key.tobytes() for key in np.packbits(interleaved, axis=1)]


def nearest_in_block(
    vectors: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each row's ``n`` nearest other rows. Return row indices, neighbour indices and Euclidean distances."""
    n = min(n, len(vectors) - 1)
    centred = vectors - np.median(vectors, axis=0)
    # Omit each row's own squared norm: it is constant across candidates, so it does not affect the ranking.
    partial_sq_distances = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(partial_sq_distances, np.inf)
    row_idx = np.repeat(np.arange(len(vectors)), n)
    neighbour_idx = np.argpartition(partial_sq_distances, n, axis=1)[:, :n].ravel()
    return (
        row_idx,
        neighbour_idx,
        np.linalg.norm(vectors[row_idx] - vectors[neighbour_idx], axis=1),
    )
