"""Best-fit packing of documents into training sequences, using hierarchical residual packing.

Each group of items is packed independently with best-fit decreasing. Nearly full bins are final. The others become the
items of the next level, where they are repacked in fewer groups, until all remaining items fit in one group.
Only lengths pass through the levels; the tokens are shuffled once, to join them with their placements.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from blendrank.llm.arrays import to_binary_array, concat_ranges
from blendrank.llm.frames import stage, workspace
from blendrank.llm.tokens import EncodedBatch, Vocabulary, map_token_ids

SEQUENCE_LENGTH = 2048


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Split each document's token ids, followed by ``end_id``, into the fewest chunks of at most ``capacity`` tokens.

    The columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first chunk can be short. A null or empty text produces one
    chunk containing ``end_id``. Duplicate rows produce duplicate chunks, and null ids are kept.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")

    def split_into_chunks(batches: Iterator[EncodedBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in batches:
            n_chunks = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(doc_ids)), n_chunks)
            chunk_indices = concat_ranges(0, n_chunks)
            chunk_offsets = np.append(
                0,
                doc_offsets[doc_indices + 1]
                - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(token_ids.astype("<u4"), chunk_offsets),
                }
            )

    return map_token_ids(
        docs,
        vocabulary,
        end_id,
        split_into_chunks,
        "piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack(
    items: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    min_fill: float = 0.99,
    group_items: int = 50_000,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` that is contiguous from 0.

    A bin is final once its fill ratio reaches ``min_fill``, and a task packs about ``group_items`` items at a time.
    Every row is placed exactly once, including duplicates and rows of equal length. A null length counts as 0, and a
    length outside 0 to ``capacity`` raises an error. All columns are kept, except that an existing ``sequence_id`` or
    ``offset`` is replaced. Empty input produces empty output.
    """
    if group_items < 2:
        raise ValueError("a group takes at least two items")
    items = items.drop("sequence_id", "offset")
    items_with_ids = stage(
        items.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("item")
        )
    )
    with workspace() as keep:
        lengths = items_with_ids.select(
            "item", coalesce(col("row.length").cast("long"), lit(0)).alias("length")
        )
        placements = keep(
            _resolve_placements(
                list(_pack_levels(lengths, capacity, min_fill, group_items))
            )
        )
    # Force a sort-merge join: placements grow with the corpus, and their compressed size does not bound a broadcast's size.
    return items_with_ids.join(placements.hint("merge"), "item").select(
        "row.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pack_levels(
    items: DataFrame, capacity: int, min_fill: float, group_items: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per level, giving each ``item`` its ``bin``, its ``offset`` in the bin and the bin's ``fill``.

    A bin takes the id of its first item. Items are hash-partitioned into groups, so each gets the same length distribution.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        bins, offsets, fills = best_fit(group["length"].to_pylist(), capacity)
        return pa.table(
            {
                "item": group["item"],
                "bin": group["item"].take(bins),
                "offset": offsets,
                "fill": fills,
            }
        )

    n_items, prev_n_groups = items.count(), math.inf
    while True:
        n_groups = max(1, math.ceil(n_items / group_items))
        groups = items.withColumn(
            "group", pmod(xxhash64("item", lit(n_items)), lit(n_groups))
        ).groupBy("group")
        level = stage(
            groups.applyInArrow(
                pack_group, "item BIGINT, bin BIGINT, offset BIGINT, fill BIGINT"
            )
        )
        yield level
        if n_groups == 1:
            return
        # Once the group count stops halving, repack only bins that are at most half full. Each group leaves at most one.
        fill_threshold = (
            min_fill * capacity
            if 2 * n_groups <= prev_n_groups
            else min(min_fill * capacity, (capacity + 1) / 2)
        )
        underfull_bins = level.filter(
            (col("item") == col("bin")) & (col("fill") < fill_threshold)
        )
        items = underfull_bins.select("item", col("fill").alias("length"))
        n_items, prev_n_groups = items.count(), n_groups


def _resolve_placements(levels: Sequence[DataFrame]) -> DataFrame:
    """Propagate the final bins and offsets down the tree to the first level's items."""
    placements = levels[-1].drop("fill")
    for level in reversed(levels[:-1]):
        placements = level.join(
            placements.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        ).select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + coalesce("outer_offset", lit(0))).alias("offset"),
        )
    return placements


def best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that has room for it.

    Returns, per item, the index of its bin's first item, its offset in the bin and the bin's final fill.
    """
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = 0  # Bit r is set while some bin has exactly r free slots.
    bins, offsets, fills = [], [], {}
    for item, length in enumerate(lengths):
        if not 0 <= length <= capacity:
            raise ValueError(
                f"an item of length {length} fits no sequence of {capacity}"
            )
        bin_id, free_space = item, capacity
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        fills[bin_id] = capacity - free_space + length
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets, [fills[bin_id] for bin_id in bins]
