"""Link 64-bit fingerprints within a Hamming distance threshold using anchor-point covering.

Based on Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014). The anchors
are the codewords of a covering code. Each fingerprint emits a build row for the anchor that covers it and a probe row
for every anchor within the covering radius plus the threshold. By the triangle inequality, it is therefore compared
with every build row within the threshold.

No 64-bit code has few enough anchors in such a Hamming ball. The threshold is therefore split between the two halves
of the fingerprint, so that a close pair satisfies it on at least one, and each half is covered by the perfect Hamming
code of length 31: radius 1, with 2 ** 26 anchors. At distance 4, a fingerprint emits about 172 probe rows and is
compared with one in 390,000 unrelated fingerprints. Distances are always measured on all 64 bits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from blendrank.llm.arrays import bounded_slices, concat_ranges
from blendrank.llm.frames import stage
from blendrank.operators.partitions import repartition_for_fanout

CODE_BITS = 31
COVERING_RADIUS = 1

# Above this distance, each fingerprint would emit several thousand probe rows.
MAX_DISTANCE = 6

# Ratio of probe rows to build rows in a tile, since an anchor has many more probe rows.
_PROBES_PER_BUILD_ROW = 16
_PAIRS_PER_STEP = 1 << 20
_EDGES_PER_MERGE = 1 << 20


def link_close_fingerprints(
    fingerprints: DataFrame, max_distance: int, build_rows_per_tile: int = 2048
) -> DataFrame:
    """Return edges (``one``, ``other``) between distinct ``fingerprint`` values that connect all close pairs.

    Each task emits a spanning forest of the pairs it finds, which has the same connected components. An anchor with
    far more than ``build_rows_per_tile`` build rows, or with many probe rows, is split into tiles across several tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be 0 to {MAX_DISTANCE} bits")
    replicas = _replicate_to_anchors(
        repartition_for_fanout(fingerprints.select("fingerprint"), "fingerprint"),
        max_distance,
    )
    replicas_with_grid = replicas.join(
        _plan_tile_grids(fingerprints, max_distance, build_rows_per_tile),
        "anchor",
        "left",
    ).fillna(1)
    # Hash the build side to rows of the anchor's grid and the probe side to columns, so each pair is compared once.
    fanout_expr = "explode(sequence(0L, if(visits, n_rows, n_columns) - 1)) AS crossing"
    bucket_expr = "pmod(xxhash64(fingerprint, anchor), if(visits, n_columns, n_rows))"
    tile_expr = f"if(visits, crossing * n_columns + {bucket_expr}, {bucket_expr} * n_columns + crossing)"
    keyed_replicas = replicas_with_grid.selectExpr("*", fanout_expr).selectExpr(
        f"shiftleft(anchor, 31) + 2 * {tile_expr} + INT(visits) AS seat", "fingerprint"
    )
    partitioned = keyed_replicas.repartition(
        shiftright("seat", 1)
    ).sortWithinPartitions("seat")
    forests = stage(
        partitioned.mapInArrow(
            lambda batches: _compare_within_tiles(batches, max_distance),
            "one BIGINT, other BIGINT",
        )
    )
    return forests.coalesce(forests.count() // _EDGES_PER_MERGE + 1).mapInArrow(
        _merge_forests, forests.schema
    )


def flips_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of up to ``radius`` bits that map a word with that syndrome to an anchor.

    A word's syndrome is the XOR of the 1-based positions of its set bits, and anchors have syndrome 0. The mask for
    the nearest anchor comes first.
    """
    masks = [[] for _ in range(CODE_BITS + 1)]
    for n_bits in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), n_bits):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return masks


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit each fingerprint's build and probe rows, keyed by ``anchor``. ``visits`` is true for probe rows."""
    parity_masks = [
        sum(1 << position for position in range(CODE_BITS) if (position + 1) >> bit & 1)
        for bit in range(5)
    ]
    syndrome_expr = " + ".join(
        f"bit_count(word & {mask}) % 2 * {1 << bit}"
        for bit, mask in enumerate(parity_masks)
    )

    def replicate_half(half: int, threshold: int) -> DataFrame:
        masks_by_syndrome = flips_by_syndrome(COVERING_RADIUS + threshold)
        lookup_sql = ", ".join(
            f"array({masks[0]}, {', '.join(map(str, masks))})"
            for masks in masks_by_syndrome
        )
        words = fingerprints.selectExpr(
            "*",
            f"shiftright(fingerprint, {32 * half}) & {(1 << CODE_BITS) - 1} AS word",
        )
        exploded = words.selectExpr(
            "*", f"posexplode(array({lookup_sql})[{syndrome_expr}]) AS (turn, flip)"
        )
        return exploded.selectExpr(
            f"(word ^ flip) + {half << CODE_BITS} AS anchor",
            "turn > 0 AS visits",
            "fingerprint",
        )

    # A pair that exceeds both thresholds differs in more than max_distance bits.
    thresholds = enumerate([max_distance // 2, (max_distance - 1) // 2])
    return reduce(
        DataFrame.union,
        [
            replicate_half(half, threshold)
            for half, threshold in thresholds
            if threshold >= 0
        ],
    )


def _plan_tile_grids(
    fingerprints: DataFrame, max_distance: int, build_rows_per_tile: int
) -> DataFrame:
    """Return the skewed anchors with the ``n_rows`` and ``n_columns`` of their tile grids.

    Sizes are estimated from a sample of the fingerprints. They affect only load balancing, not which pairs are found.
    """
    sample_modulus = max(1, build_rows_per_tile // 64)
    sample = fingerprints.select("fingerprint").filter(
        f"pmod(xxhash64(fingerprint), {sample_modulus}) = 0"
    )
    grids = (
        _replicate_to_anchors(
            repartition_for_fanout(sample, "fingerprint"), max_distance
        )
        .groupBy("anchor")
        .agg(
            expr(
                f"1 + count_if(NOT visits) * {sample_modulus} DIV {build_rows_per_tile} AS n_rows"
            ),
            expr(
                f"1 + count_if(visits) * {sample_modulus} DIV {build_rows_per_tile * _PROBES_PER_BUILD_ROW} AS n_columns"
            ),
        )
    )
    return stage(grids.filter("n_rows * n_columns > 1"))


def _compare_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare probe rows with their tile's build rows, which sort first. Only one tile is buffered across batches."""
    build_tile_ids = build_fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tile_ids, is_probe = np.divmod(batch["seat"].to_numpy(), 2)
        fingerprints = batch["fingerprint"].to_numpy()
        is_build = is_probe == 0
        carryover_mask = build_tile_ids == tile_ids[0]
        build_tile_ids = np.append(build_tile_ids[carryover_mask], tile_ids[is_build])
        build_fingerprints = np.append(
            build_fingerprints[carryover_mask], fingerprints[is_build]
        )
        starts = np.searchsorted(build_tile_ids, tile_ids, "left")
        n_candidates = (
            np.searchsorted(build_tile_ids, tile_ids, "right") - starts
        ) * is_probe
        edges = np.empty((2, 0), np.int64)
        for chunk in bounded_slices(n_candidates, _PAIRS_PER_STEP):
            left = build_fingerprints[concat_ranges(starts[chunk], n_candidates[chunk])]
            right = np.repeat(fingerprints[chunk], n_candidates[chunk])
            # Both fingerprints of a close pair probe each other, so one direction is enough.
            is_close = (left < right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            edges = spanning_forest(
                np.hstack([edges, [left[is_close], right[is_close]]])
            )
        yield pa.record_batch({"one": edges[0], "other": edges[1]})


def _merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the small per-anchor forests, a bounded number of edges at a time, to shorten their paths."""
    for first_batch in batches:
        buffered, n_edges = [first_batch], first_batch.num_rows
        while n_edges < _EDGES_PER_MERGE and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_edges += batch.num_rows
        edges = spanning_forest(
            np.stack(
                [column.to_numpy() for column in pa.concat_batches(buffered).columns]
            )
        )
        yield pa.record_batch({"one": edges[0], "other": edges[1]})


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges that link each node directly to the minimum node of its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[root], nodes])[:, root != node_indices]
