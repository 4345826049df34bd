import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blendrank.llm.feistel import Permutation
from blendrank.llm.token_shards import (
    iterate_slots,
    read_token_shards,
    shard_name,
    write_token_shards,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

ROWS = [
    *((number, generate_text(number, 5 * number)) for number in range(30)),
    (30, generate_text(30, 20_000)),
    *EDGE_CASE_ROWS,
]
SHARD_OPTIONS = {"key": "test", "sequence_length": 50, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("token shards")
    return shard_dir, write_token_shards(
        make_documents_df(spark, ROWS),
        str(shard_dir),
        vocabulary,
        passes=2,
        **SHARD_OPTIONS,
    )


def stored(shard_dir, layout) -> np.ndarray:
    shards = [
        np.fromfile(shard_dir / shard_name(shard), layout.dtype)
        for shard in range(layout.n_shards)
    ]
    assert {len(shard) for shard in shards[:-1]} == {50 * 100}
    return np.concatenate(shards).reshape(layout.n_sequences, 50)


@settings(deadline=None)
@given(st.integers(0, 3_000), st.text(max_size=4))
def test_permutation_is_invertible(size, key):
    permutation = Permutation(size, key)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutations_are_uncorrelated_across_keys_and_bounds_checked():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (Permutation(10**13, key).forward(indices) for key in "ab")
    assert (
        permuted_a.max() < 10**13
        and np.abs(np.corrcoef([indices, permuted_a, permuted_b]) - np.eye(3)).max()
        < 0.05
    )
    with pytest.raises(ValueError, match="permuted"):
        Permutation(5, "a").forward(np.array([5]))


def test_documents_round_trip_through_shards(spark, written, plain_ids):
    shard_dir, layout = written
    stream = stored(shard_dir, layout)[
        layout.order.forward(np.arange(layout.n_sequences))
    ].ravel()
    index = spark.read.parquet(str(shard_dir / "documents")).orderBy("start").collect()
    actual = [
        (doc_id, stream[start : start + n_tokens].tolist())
        for doc_id, start, n_tokens in index
    ]
    assert_rows_equal(actual, [(doc_id, plain_ids(text)) for doc_id, text in ROWS])
    assert [row.doc_id for row in index[:3]] == [None, 0, 1]
    assert (
        layout.n_tokens == sum(row.n_tokens for row in index)
        and not stream[layout.n_tokens :].any()
    )


def test_reading_resumes_at_any_slot(spark, written):
    shard_dir, layout = written
    remaining_sequences = stored(shard_dir, layout)[451:]
    assert np.array_equal(
        np.concatenate([ids for _, ids in iterate_slots(shard_dir.as_uri(), 451)]),
        remaining_sequences,
    )
    slots = (
        read_token_shards(spark, str(shard_dir), start=451).orderBy("slot").collect()
    )
    assert [row.ids for row in slots] == [ids.tobytes() for ids in remaining_sequences]
    assert slots[0][:4] == (451, 4, 51 * 100, layout.order.backward(np.array([451]))[0])


def test_shards_are_independent_of_input_partitioning(
    spark, vocabulary, written, tmp_path
):
    docs_df = make_documents_df(spark, ROWS[::-1]).repartition(5)
    layout = write_token_shards(
        docs_df, str(tmp_path), vocabulary, passes=1, **SHARD_OPTIONS
    )
    assert np.array_equal(stored(tmp_path, layout), stored(*written))


def test_empty_input_and_overwrite_protection(spark, vocabulary, tmp_path):
    assert (
        write_token_shards(
            make_documents_df(spark, []), str(tmp_path), vocabulary, "test"
        ).n_shards
        == 0
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_documents_df(spark, ROWS), str(tmp_path), vocabulary, "test"
        )
