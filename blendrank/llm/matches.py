"""Find long matches between the segments of each bucket using two suffix sorts.

All suffixes of a segment pass through its anchor, so they need not be sorted individually. Sorting the suffixes that
start at the anchors gives the longest common prefix (LCP) of any two segments from the anchor onwards. Doing the same
on the reversed text gives the match length before the anchor. Together they form the pair's longest match, which is
then checked against the length threshold.
"""

import numpy as np
import pyarrow as pa

from blendrank.llm.arrays import bytes_and_offsets, concat_ranges, start_offsets
from blendrank.llm.deep_shallow import KEY_BYTES, first_differing_bits, suffix_ranks
from blendrank.llm.windows import LengthThreshold


def find_long_matches(
    segments: pa.RecordBatch,
    bucket_sizes: np.ndarray,
    threshold: LengthThreshold,
    keep_first: bool,
) -> pa.RecordBatch:
    """Return the spans (``key``, ``first``, ``end``) covered by long matches; ``by_bytes`` flags the byte threshold being met.

    Segments must be grouped by bucket and ordered by position, and ``bucket_sizes`` must be bounded. With
    ``keep_first``, a match is reported only for the later of its two segments.
    """
    data, offsets = bytes_and_offsets(segments["bytes"])
    bytes_before = segments["anchor"].to_numpy()
    anchors = offsets[:-1] + bytes_before
    bytes_after = np.diff(offsets) - bytes_before
    n_earlier = concat_ranges(0, bucket_sizes)
    pairs = np.array(
        [
            np.arange(len(anchors)).repeat(n_earlier),
            concat_ranges(start_offsets(bucket_sizes).repeat(bucket_sizes), n_earlier),
        ]
    )
    lcp_before = _common_prefix_lengths(
        data[::-1], len(data) - anchors, bytes_before, bucket_sizes, pairs
    )
    lcp_after = _common_prefix_lengths(data, anchors, bytes_after, bucket_sizes, pairs)

    # Adjacent segments overlap, so a match must start at a suffix owned by each of its two segments.
    is_owned = lcp_before > (bytes_before - segments["n_starts"].to_numpy())[pairs].max(
        axis=0
    )
    is_long = (
        threshold.ends(data)[anchors[pairs[0]] - lcp_before]
        <= anchors[pairs[0]] + lcp_after
    )
    pairs, lcp_before, lcp_after = (
        values[..., is_owned & is_long] for values in (pairs, lcp_before, lcp_after)
    )

    # All matches of a segment contain its anchor, so those with the same by_bytes value merge into one span.
    extents = np.zeros((2, 2, len(anchors)), np.int64)
    by_bytes = (lcp_before + lcp_after >= threshold.n_bytes).astype(np.int64)
    for duplicate_indices in pairs[:1] if keep_first else pairs:
        for extent, lcp in zip(extents, (lcp_before, lcp_after)):
            np.maximum.at(
                extent.ravel(), by_bytes * len(anchors) + duplicate_indices, lcp
            )
    match_types, segment_indices = np.nonzero(extents[1])
    bounds = (segments["first"].to_numpy() + bytes_before)[segment_indices] + extents[
        :, match_types, segment_indices
    ] * [[-1], [1]]
    columns = [
        segments["key"].take(segment_indices),
        *bounds.astype(np.int32),
        match_types == 1,
    ]
    return pa.record_batch(columns, ["key", "first", "end", "by_bytes"])


def _common_prefix_lengths(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bucket_sizes: np.ndarray,
    pairs: np.ndarray,
) -> np.ndarray:
    """Return the LCP length of each pair of strings, as a range minimum over the LCPs of neighbours in sorted order."""
    depth = int(lengths.max(initial=KEY_BYTES))
    data = np.pad(data, (0, depth))
    order = np.argsort(suffix_ranks(data, starts, bucket_sizes, depth))
    adjacent_lcp = (
        first_differing_bits(data, starts[order[:-1]], starts[order[1:]], depth) // 8
    )
    lcp_windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(adjacent_lcp, (0, bucket_sizes.max())), bucket_sizes.max()
    )
    ranks_a, ranks_b = np.argsort(order)[pairs]
    lcp = np.minimum.accumulate(lcp_windows, axis=1)[
        np.minimum(ranks_a, ranks_b), np.abs(ranks_a - ranks_b) - 1
    ]
    return np.minimum(lcp, lengths[pairs].min(axis=0))
