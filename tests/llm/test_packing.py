import math
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blendrank.llm import packing
from blendrank.llm.packing import assemble_sequences, best_fit, chunk_documents, pack
from tests.compare import assert_rows_equal
from tests.llm.brute_force import check_sequence_lengths, pieces
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
)


@given(st.lists(st.integers(0, 20), max_size=40))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bins, offsets = [], []
    for length in lengths:
        offsets.append(max((fill for fill in bins if fill + length <= 20), default=0))
        if offsets[-1] in bins:
            bins.remove(offsets[-1])
        bins.append(offsets[-1] + length)
    bin_ids, actual_offsets, actual_fills = best_fit(lengths, 20)
    assert actual_offsets == offsets
    assert sorted(dict(zip(bin_ids, actual_fills)).values()) == sorted(bins)


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        best_fit([21], 20)


def test_packed_sequences_preserve_document_tokens(spark, vocabulary, plain_ids):
    rows = [
        (1, generate_text(1, 20_000)),
        (2, " a" * 63),
        (3, " a" * 64),
        (4, " a" * 127),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack(
        chunk_documents(make_documents_df(spark, rows), vocabulary, capacity=64),
        capacity=64,
    )
    packed_rows = packed_df.collect()
    assert_rows_equal([chunk[:5] for chunk in packed_rows], pieces(rows, plain_ids, 64))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        check_sequence_lengths(packed_rows, 64)
    )
    assert all(
        sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in packed_rows
    )


def test_merges_underfilled_bins_across_groups(spark):
    rows = [(length, "stale") for length in [None, 0, *[1] * 1_000]]
    items_df = table(spark, rows, length=pa.int64(), offset=pa.string())
    packed_df = pack(items_df, capacity=500, group_items=10)
    assert packed_df.columns == [
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    packed_rows = packed_df.collect()
    assert (
        len(packed_rows) == len(rows)
        and len(check_sequence_lengths(packed_rows, 500)) <= 3
    )


def test_packing_is_near_optimal(spark):
    rng = random.Random(1)
    lengths = [min(2048, 1 + int(rng.lognormvariate(6, 1))) for _ in range(5_000)]
    packed_rows = pack(
        table(spark, list(zip(lengths)), length=pa.int64()), group_items=500
    ).collect()
    assert len(check_sequence_lengths(packed_rows, 2048)) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


def test_packing_terminates_when_no_bins_can_merge(spark):
    packed_rows = pack(
        table(spark, [(6,)] * 200, length=pa.int64()), capacity=10, group_items=10
    ).collect()
    assert check_sequence_lengths(packed_rows, 10) == [6] * 200


def test_repacks_half_empty_bins_until_one_group_remains(spark):
    lengths_df = spark.range(300).selectExpr(
        "id AS item", "if(id < 280, 90L, 20L) AS length"
    )
    *_, last_level_df = packing._pack_levels(
        lengths_df, capacity=100, min_fill=0.99, group_items=20
    )
    assert (
        last_level_df.count() <= 20
        and last_level_df.filter("item = bin AND fill <= 50").count() <= 1
    )


def test_no_documents(spark, vocabulary):
    assert (
        pack(chunk_documents(make_documents_df(spark, []), vocabulary)).collect() == []
    )
