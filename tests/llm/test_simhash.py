import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blendrank.llm.anchor_points import (
    flips_by_syndrome,
    link_close_fingerprints,
    spanning_forest,
)
from blendrank.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.compare import assert_rows_equal
from tests.llm.brute_force import (
    find_near_duplicate_pairs,
    find_connected_components,
    compute_simhash,
    to_signed_int64,
    assign_simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
    append_extra_columns,
)


@given(st.text("aB É\xa0\x1c\x85\t\n\v\f\r", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == compute_simhash(text)


def test_fingerprint_does_not_truncate_long_text():
    assert fingerprint(b"a " * 70_000 + b"b " * 80_000) == fingerprint(b"b b b b")


def test_anchors_form_a_perfect_code():
    assert [len(flips) for flips in flips_by_syndrome(1)] == [1] * 32


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=30))
def test_spanning_forest_preserves_connected_components(edges):
    forest = spanning_forest(np.array(edges, np.int64).reshape(-1, 2).T).T.tolist()
    assert find_connected_components(
        range(-9, 21), forest
    ) == find_connected_components(range(-9, 21), edges)


@pytest.mark.parametrize("max_distance, tile_residents", [(4, 2), (3, 2048)])
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, tile_residents
):
    rng = random.Random(5)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [flip_random_bits(centre, rng.randint(3, 5)) for centre in centres]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(2, 4)) for _ in range(150)
    ]
    values = {
        to_signed_int64(value)
        for value in [*centres, *neighbours, *dense_cluster, 0, 1 << 31 | 1 << 63]
    }
    fingerprints_df = table(
        spark, [(value,) for value in values], value=pa.int64()
    ).selectExpr("value AS fingerprint")
    edges = (
        link_close_fingerprints(fingerprints_df, max_distance, tile_residents)
        .distinct()
        .collect()
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_near_duplicate_pairs(values, max_distance)
    )


def test_groups_match_brute_force(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id % 6, 400) + " " + generate_text(doc_id, doc_id // 6),
        )
        for doc_id in range(60)
    ]
    rows += [
        (None, rows[7][1].upper()),
        (99, generate_text(99, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    expected = assign_simhash_groups(rows)
    assert (
        max(Counter(group_id for _, group_id in {row[1:] for row in expected}).values())
        > 3
    )
    assert_rows_equal(near_duplicate_groups(make_documents_df(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, text_shuffles
):
    rows = [
        (3, generate_text(1, 50)),
        (None, generate_text(1, 50)),
        (2, generate_text(1, 50) + "\n"),
        *EDGE_CASE_ROWS,
    ]
    expected = [rows[2], EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:5], *EDGE_CASE_ROWS[6:]]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert text_shuffles(deduplicated_df) == 1
    assert_rows_equal(deduplicated_df, append_extra_columns(expected))


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
