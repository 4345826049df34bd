"""An exact Levenshtein distance join that uses blocking to avoid comparing all pairs.

When a string is split into segments, d edits affect at most d of them. The rest appear unchanged in the edited
string, shifted by any preceding insertions and deletions. Each combination of intact segments is therefore a
blocking key, and only strings that share a key are compared. This extends the partition filter of Li et al.,
"Pass-Join" (2011), from one segment to most of the string, so a common first name alone does not produce a candidate
pair. The number of keys per string does not depend on its length.
"""

import json
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, from_json, length, levenshtein, lit

from blendrank.functions.quoting import quoted
from blendrank.operators.partitions import repartition_for_fanout

# The change in length, followed by the index and shift of each intact segment.
Alignment = tuple[int, ...]


def edit_distance_join(
    probes: DataFrame, candidates: DataFrame, max_distance: int, n_segments: int = 8
) -> DataFrame:
    """Return all pairs from ``probes`` and ``candidates`` within ``max_distance``, with their ``distance``.

    Each input must be one column of distinct strings, and the column names must differ. A probe generates about
    eight times as many keys as a candidate, so pass the smaller side as ``probes``. Increasing ``n_segments`` gives
    more keys and fewer comparisons.
    """
    if not 0 <= max_distance < n_segments:
        raise ValueError(
            "max_distance must be at least 0 and less than the number of segments"
        )
    (probe_col,), (candidate_col,) = probes.columns, candidates.columns
    unshifted_alignments = [
        (0, *(value for segment in intact for value in (segment, 0)))
        for intact in combinations(range(n_segments), n_segments - max_distance)
    ]
    probe_keys = _with_blocking_keys(
        probes, _alignments(max_distance, n_segments), n_segments
    )
    # Force a sort-merge join: Spark estimates size before the explode and would broadcast an oversized side.
    matches = probe_keys.join(
        _with_blocking_keys(candidates, unshifted_alignments, n_segments).hint("merge"),
        "_key",
    )
    candidate_pairs = matches.select(probe_col, candidate_col).distinct()
    distance = levenshtein(probe_col, candidate_col, max_distance)
    return candidate_pairs.withColumn("distance", distance).filter(col("distance") >= 0)


def _alignments(max_distance: int, n_segments: int) -> list[Alignment]:
    """List the possible alignments after ``max_distance`` edits, each changing a segment's length by -1, 0 or 1."""
    alignments = set()
    for edits in combinations_with_replacement(
        product(range(n_segments), (-1, 0, 1)), max_distance
    ):
        edited = {segment for segment, _ in edits}
        intact = [segment for segment in range(n_segments) if segment not in edited][
            : n_segments - max_distance
        ]
        alignment = [sum(delta for _, delta in edits)]
        for segment in intact:
            alignment += [
                segment,
                sum(
                    delta for edited_segment, delta in edits if edited_segment < segment
                ),
            ]
        alignments.add(tuple(alignment))
    return sorted(alignments)


def _with_blocking_keys(
    texts: DataFrame, alignments: list[Alignment], n_segments: int
) -> DataFrame:
    """Return one row per string and alignment, keyed by a hash of the candidate's length and intact segments."""
    (text_col,) = texts.columns
    alignment_array = from_json(lit(json.dumps(alignments)), "array<array<int>>")
    candidate_length = "(_length - _alignment[0])"
    key_parts = [candidate_length]
    for i in range(1, len(alignments[0]), 2):
        segment, shift = f"_alignment[{i}]", f"_alignment[{i + 1}]"
        start, end = (
            f"INT({candidate_length} * ({segment} + {offset}) DIV {n_segments})"
            for offset in (0, 1)
        )
        key_parts += [
            segment,
            f"substring({quoted(text_col)}, {start} + {shift} + 1, {end} - {start})",
        ]
    aligned = (
        repartition_for_fanout(texts)
        .withColumn("_length", length(text_col))
        .withColumn("_alignment", explode(alignment_array))
    )
    return aligned.selectExpr(
        quoted(text_col), f"xxhash64({', '.join(key_parts)}) AS _key"
    )
