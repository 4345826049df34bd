import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blendrank.llm import clustering
from blendrank.llm.clustering import assign_embeddings, cluster_embeddings
from blendrank.llm.queries import embedding_clusters
from blendrank.llm.subvectors import Segment, as_integers
from tests.builders import read_rows
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import table

VECTORS = st.lists(
    st.lists(st.sampled_from([-3.0, -0.0, 0.0, 1.0, 2.0**70]), min_size=6, max_size=6),
    min_size=1,
)


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def generate_vectors(n_vectors: int) -> list[tuple]:
    return list(
        enumerate(
            np.random.default_rng(1)
            .normal(0, 0.03, (n_vectors, 4))
            .astype(np.float32)
            .tolist()
        )
    )


@settings(deadline=None)
@given(VECTORS, VECTORS, st.sampled_from([1, 2, 3, 6]))
def test_dictionary_encoding_is_lossless_and_distances_are_exact(
    vectors, centroids, block_width
):
    segment = Segment.from_bytes(
        *Segment.encode(np.array(vectors), block_width).to_bytes(), block_width
    )
    assert segment.decode().tolist() == vectors
    assert len(segment.dictionaries[0]) == len(
        {tuple(vector[:block_width]) for vector in vectors}
    )
    sq_dists = [
        [
            sum((int(x) - int(y)) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        for vector in vectors
    ]
    nearest = zip(*segment.nearest(as_integers(np.array(centroids))))
    assert list(nearest) == [(row.index(min(row)), min(row)) for row in sq_dists]


def test_sample_embedding_clusters_match_brute_force(spark, medium_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(medium_dir, "embeddings")
    ]
    assert_rows_equal(
        embedding_clusters(spark, medium_dir), brute_force.assign_clusters(rows)
    )


def test_handles_invalid_rows_ties_and_duplicates_across_segments(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_SEGMENT_CELLS", 16 * 37)
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [0.0] * 5_000,
        [0, 0, 0, None],
        [0, 0, 0, np.nan],
        [0, 0, 0, -np.inf],
    ]
    rows = [
        *generate_vectors(300),
        *((1_000 + i, [0.25] * 4) for i in range(300)),
        *((2_000, vector) for vector in invalid_vectors),
    ]
    rows += [(None, [-0.5, 0.0, -0.0, 2.0**-20]), *generate_vectors(5), (3, [0.5] * 4)]
    result = cluster_embeddings(make_embeddings_df(spark, rows), dimensions=4)
    assert_rows_equal(result.report(), brute_force.assign_clusters(rows, dimensions=4))
    assert (
        result.members.select("cluster").distinct().count()
        < len(result.centroids)
        == 16
    )


def test_large_components_do_not_lose_precision(spark):
    rows = [
        *generate_vectors(20),
        (50, [2.0**24, 0, 0, 0]),
        (51, [2.0**100] * 4),
        (52, [-(2.0**127), 1, 1, 1]),
    ]
    report_df = cluster_embeddings(
        make_embeddings_df(spark, rows), n_clusters=3, dimensions=4
    ).report()
    assert_rows_equal(
        report_df, brute_force.assign_clusters(rows, n_clusters=3, dimensions=4)
    )


@pytest.mark.parametrize("n_vectors", [0, 3])
def test_fewer_vectors_than_clusters(spark, n_vectors):
    result = cluster_embeddings(
        make_embeddings_df(spark, generate_vectors(n_vectors)), dimensions=4
    )
    assert len(result.centroids) == n_vectors
    assert_rows_equal(
        result.report(),
        brute_force.assign_clusters(generate_vectors(n_vectors), dimensions=4),
    )


def test_block_width_must_divide_dimensions(spark):
    with pytest.raises(ValueError, match="divide"):
        cluster_embeddings(make_embeddings_df(spark, []), block_width=5)


def test_assigns_new_embeddings_to_nearest_centroid_in_batch_and_streaming(
    spark, tmp_path
):
    centroids = [[0, 0, 0, 0], [2, -2, 0, 1], [0, 0, 0, 0]]
    valid_rows = [*generate_vectors(200), *generate_vectors(2), (None, [0.5] * 4)]
    expected = []
    for vec_id, vector in valid_rows:
        sq_dists = [
            sum((int(np.floor(64 * x)) - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        expected.append((vec_id, sq_dists.index(min(sq_dists)), min(sq_dists)))
    new_df = make_embeddings_df(
        spark, [*valid_rows, (900, None), (901, [0.0]), (902, [0, 0, 0, np.nan])]
    )
    assert_rows_equal(
        assign_embeddings(
            new_df.selectExpr("*", "'x' AS cluster", "1 AS vector"), centroids
        ),
        expected,
    )
    assert assign_embeddings(make_embeddings_df(spark, []), centroids).collect() == []

    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "output", "progress")
    )
    new_df.write.parquet(input_dir)
    assigned_df = assign_embeddings(
        spark.readStream.schema(new_df.schema).parquet(input_dir), centroids
    )
    assigned_df.writeStream.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert_rows_equal(spark.read.parquet(output_dir), expected)


@pytest.mark.parametrize("centroids", [[], [[]], [[1, 2], [3]], [[1, 2, 3]]])
def test_rejects_invalid_centroid_shapes(spark, centroids):
    with pytest.raises(ValueError, match="centroids of one length"):
        assign_embeddings(make_embeddings_df(spark, []), centroids)
