"""Partition text suffixes into buckets so that suffixes with a long common prefix always share a bucket.

Each suffix's shortest window (see :mod:`~blendrank.llm.windows`) contains a shorter substring, the seed. The seed
starts at the anchor: among the positions where it fits, the one whose next eight bytes have the minimum hash. The seed
therefore depends only on the window's bytes, and its hash is the bucket key. Adjacent suffixes usually share an anchor
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003) and are shuffled together as one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from blendrank.llm.arrays import bounded_batches, bytes_and_offsets, concat_ranges
from blendrank.llm.windows import LengthThreshold

_BATCH_BYTES = 1 << 20
_STARTS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)

# Fibonacci hashing multiplier: the odd integer nearest to 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_segments(
    texts: DataFrame,
    length: LengthThreshold,
    seed: LengthThreshold | None,
    full_depth: bool = False,
) -> DataFrame:
    """Group the first ``n_starts`` suffixes of each (``key``, ``bytes``) row into segments.

    Return one metadata row per segment, without its bytes. A segment has ``n_starts`` suffixes starting at ``first``.
    Its ``n_bytes`` cover all their windows or, with ``full_depth``, each suffix up to the maximum window length.
    Without a ``seed``, each window is its own segment. The other columns are ``key``, the ``anchor`` offset within the
    segment, the ``bucket`` and a 128-bit ``digest``. Consecutive duplicates of a segment, as in periodic text, are
    collapsed into its row and recorded as the range from ``echo_first`` to ``echo_end``.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "bytes", _BATCH_BYTES):
            if runs := list(_iter_seed_runs(batch, length, seed, full_depth)):
                row_indices, columns = _build_segments(
                    *bytes_and_offsets(batch["bytes"]),
                    _merge_split_runs(np.hstack(runs)),
                )
                yield pa.record_batch(
                    {"key": batch["key"].take(row_indices), **columns}
                )

    position_fields = (
        "first INT, n_starts INT, n_bytes INT, anchor INT, echo_first INT, echo_end INT"
    )
    return texts.mapInArrow(
        segment_batches,
        f"key {dict(texts.dtypes)['key']}, {position_fields}, bucket BIGINT, digest BINARY",
    )


def _filter_valid_windows(
    texts: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter windows over concatenated texts to those that fit in one text and start in its first ``n_starts`` bytes."""
    lower = np.searchsorted(starts, offsets[:-1])
    upper = np.searchsorted(starts, offsets[:-1] + texts["n_starts"].to_numpy())
    valid_indices = concat_ranges(
        lower,
        np.maximum(
            np.minimum(upper, np.searchsorted(ends, offsets[1:], "right")) - lower, 0
        ),
    )
    return starts[valid_indices], ends[valid_indices]


def _iter_seed_runs(
    texts: pa.RecordBatch,
    length: LengthThreshold,
    seed: LengthThreshold | None,
    full_depth: bool,
) -> Iterator[np.ndarray]:
    """Yield arrays describing the runs of suffixes that share a seed, with one column per run.

    The rows are the seed start, seed end, first suffix start, last suffix start and run end.
    """
    data, offsets = bytes_and_offsets(texts["bytes"])
    for chunk_offset in range(0, len(data), _STARTS_PER_STEP):
        chunk = data[chunk_offset : chunk_offset + _STARTS_PER_STEP + length.n_bytes]
        min_ends = length.ends(chunk)
        starts, ends = (
            length.windows(chunk) if seed is None else (np.arange(len(chunk)), min_ends)
        )
        in_chunk = slice(np.searchsorted(starts, _STARTS_PER_STEP))
        starts, ends = _filter_valid_windows(
            texts, offsets - chunk_offset, starts[in_chunk], ends[in_chunk]
        )
        if len(starts) and seed is None:
            yield chunk_offset + np.array([starts, ends, starts, starts, ends])
        elif len(starts):
            anchors = _min_hash_positions(chunk, starts, seed.starts(chunk)[ends - 1])
            run_heads = np.flatnonzero(np.diff(anchors, prepend=-1))
            anchors = anchors[run_heads]
            last_starts = np.maximum.reduceat(starts, run_heads)
            ends = (
                last_starts + length.n_bytes
                if full_depth
                else np.maximum(min_ends[last_starts], min_ends[last_starts + 1] - 1)
            )
            yield chunk_offset + np.array(
                [
                    anchors,
                    seed.ends(chunk)[anchors],
                    starts[run_heads],
                    last_starts,
                    ends,
                ]
            )


def _min_hash_positions(
    data: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return the leftmost position of the minimum hash in each inclusive range.

    This is a sparse-table range minimum query: two intervals of the same power-of-two width cover any range.
    """
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _MULTIPLIER
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    sizes = upper - lower + 1
    range_minima = np.empty(len(lower), np.uint64)
    width = 1
    min_size, max_size = sizes.min(), sizes.max()
    while width <= max_size:
        if 2 * width > min_size:
            selected = (
                slice(None) if width <= min_size else np.flatnonzero(sizes >= width)
            )
            range_minima[selected] = np.minimum(
                minima[lower[selected]], minima[upper[selected] - (width - 1)]
            )
        minima = np.minimum(minima[:-width], minima[width:])
        width = 2 * width
    return (range_minima & _POSITION_MASK).view(np.int64)


def _merge_split_runs(runs: np.ndarray) -> np.ndarray:
    """Merge runs that were split at a chunk boundary."""
    run_heads = np.flatnonzero(np.diff(runs[:2], prepend=-1).any(axis=0))
    return np.vstack(
        [runs[:3, run_heads], runs[3:, np.append(run_heads[1:], runs.shape[1]) - 1]]
    )


def _build_segments(
    data: np.ndarray, offsets: np.ndarray, runs: np.ndarray
) -> tuple[np.ndarray, dict]:
    anchors, seed_ends, starts, last_starts, ends = runs
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    n_starts = last_starts - starts + 1
    view = memoryview(data)
    ends = np.minimum(ends, offsets[row_indices + 1])
    spans = zip(starts.tolist(), ends.tolist(), n_starts.tolist())
    digests = np.fromiter(
        (xxh3_128_digest(view[start:end], n) for start, end, n in spans),
        "V16",
        len(starts),
    )
    heads = np.flatnonzero(
        np.append(
            True, (digests[1:] != digests[:-1]) | (row_indices[1:] != row_indices[:-1])
        )
    )
    tails = np.append(heads[1:], len(starts)) - 1
    positions = {
        "first": starts - offsets[row_indices],
        "n_starts": n_starts,
        "n_bytes": ends - starts,
    }
    positions = {
        name: values[heads]
        for name, values in (positions | {"anchor": anchors - starts}).items()
    }
    repeat_bounds = {
        "echo_first": starts[np.minimum(heads + 1, tails)],
        "echo_end": ends[tails],
    }
    repeat_bounds = {
        name: np.ma.array(values - offsets[row_indices[heads]], mask=heads == tails)
        for name, values in repeat_bounds.items()
    }
    seeds = (
        view[anchor:end]
        for anchor, end in zip(anchors[heads].tolist(), seed_ends[heads].tolist())
    )
    return row_indices[heads], {
        **{
            name: values.astype(np.int32)
            for name, values in (positions | repeat_bounds).items()
        },
        "bucket": np.fromiter(map(xxh3_64_intdigest, seeds), np.uint64).view(np.int64),
        "digest": pa.array(digests[heads].tolist(), pa.binary()),
    }
