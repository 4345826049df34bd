"""K-means (Lloyd's algorithm) on embeddings, in integer arithmetic so that results do not depend on partitioning.

Vectors are encoded once, within their partitions, into the segments of :mod:`blendrank.llm.subvectors`, and each
iteration reads only those segments. Dictionaries are local to a segment, so their size is bounded, and neither
dictionaries nor vectors are shuffled. Tasks exchange only one partial sum per cluster and dimension.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    forall,
    lit,
    sha2,
    size,
    transform,
)

from blendrank.llm.frames import stage, workspace
from blendrank.llm.subvectors import MAX_SEGMENT_ROWS, Segment, as_integers

# Maximum number of vector components, and of distances, per segment.
_SEGMENT_CELLS = 1 << 20

# Partial sums are shuffled as digits in this base, so results from billions of tasks can be added without overflow.
_DIGIT_BASE = 1 << 30

_MAX_LONG = (1 << 63) - 1


@dataclass(frozen=True)
class Clustering:
    """The final ``centroids``, and one row per vector with its ``vec_id``, ``cluster`` and squared ``distance``."""

    centroids: list[list[int]]
    members: DataFrame

    def report(self) -> DataFrame:
        """Return the members with ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` columns added.

        The inertias are the per-cluster and overall sums of the distances, and are null if they overflow a long.
        ``centroid_sha256`` is the digest of the centroid's comma-separated components.
        """
        exact_sum = F.sum(
            coalesce(col("distance").cast("decimal(20)"), expr(f"{_MAX_LONG + 1}BD"))
        )
        sums = {
            cluster: int(total)
            for cluster, total in self.members.groupBy("cluster")
            .agg(exact_sum)
            .collect()
        }
        digests = [
            hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
            for centroid in self.centroids
        ]

        def lookup_by_cluster(values: list[str], data_type: str) -> Column:
            return expr(
                f"try_cast(array({', '.join(map(repr, values))})[cluster] AS {data_type})"
            )

        return self.members.withColumns(
            {
                "cluster_inertia": lookup_by_cluster(
                    [str(sums.get(i, 0)) for i in range(len(digests))], "BIGINT"
                ),
                "inertia": lit(str(sum(sums.values()))).try_cast("long"),
                "centroid_sha256": lookup_by_cluster(digests, "STRING"),
            }
        )


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int = 16,
    iterations: int = 3,
    dimensions: int = 64,
    scale: float = 64,
    seed: int = 1,
    block_width: int = 2,
) -> Clustering:
    """Cluster rows of ``vec_id`` and ``embedding``, quantizing each component x to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Null ids sort
    last, ties are broken by embedding, and fewer than ``n_clusters`` vectors yield fewer centroids. Each iteration
    assigns every vector to its nearest centroid (the lowest index on a tie) and updates each non-empty cluster's
    centroid to the mean of its vectors, rounded down. A final assignment pass follows the last iteration.

    An embedding is skipped if it is null, does not have exactly ``dimensions`` components, or contains a null or
    non-finite component. Rows are not deduplicated. The arithmetic is exact at any magnitude, but a distance that
    overflows a long is reported as null. Other columns are ignored, and empty input produces empty output.
    """
    if n_clusters < 1 or block_width < 1 or dimensions % block_width:
        raise ValueError(
            "there must be at least one cluster, and the blocks must divide the dimensions"
        )
    vectors = _scale_valid_vectors(embeddings, dimensions, scale)
    with workspace() as stage_result:
        centroids = _init_centroids(vectors, n_clusters, seed).reshape(-1, dimensions)
        segments = stage(
            encode_segments(vectors, block_width, _segment_rows(n_clusters, dimensions))
        )
        for _ in range(iterations):
            sums, counts = np.hsplit(
                _sum_cluster_totals(segments, centroids, block_width), [dimensions]
            )
            centroids = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
        return Clustering(
            centroids.tolist(),
            stage_result(_assign_clusters(segments, centroids, block_width)),
        )


def assign_embeddings(
    embeddings: DataFrame,
    centroids: Sequence[Sequence[int]],
    scale: float = 64,
    block_width: int = 2,
) -> DataFrame:
    """Assign embeddings to previously fitted centroids, returning ``vec_id``, ``cluster`` and ``distance``.

    This is a single scan with no shuffle or staged table, so it also supports streaming input. ``scale`` must match the
    value used for clustering. Ties, invalid or duplicate rows and empty input behave as in :func:`cluster_embeddings`.
    """
    matrix = np.array(centroids, object)
    if (
        matrix.ndim != 2
        or not matrix.size
        or block_width < 1
        or matrix.shape[1] % block_width
    ):
        raise ValueError(
            "there must be centroids of one length, and the blocks must divide it"
        )
    vectors = _scale_valid_vectors(embeddings, matrix.shape[1], scale)
    return _assign_clusters(
        encode_segments(vectors, block_width, _segment_rows(*matrix.shape)),
        matrix,
        block_width,
    )


def encode_segments(
    vectors: DataFrame, block_width: int, segment_rows: int
) -> DataFrame:
    """Floor the vectors and encode every ``segment_rows`` as a row of ``vec_ids``, ``codes`` and ``dictionaries``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, segment_rows):
            components = np.floor(batch["vector"].flatten().to_numpy()).reshape(
                len(batch), -1
            )
            codes, dictionaries = Segment.encode(components, block_width).to_bytes()
            vec_ids = pa.ListArray.from_arrays([0, len(batch)], batch["vec_id"])
            yield pa.record_batch(
                {"vec_ids": vec_ids, "codes": [codes], "dictionaries": [dictionaries]}
            )

    schema = f"vec_ids ARRAY<{dict(vectors.dtypes)['vec_id']}>, codes BINARY, dictionaries ARRAY<BINARY>"
    return vectors.mapInArrow(encode_batches, schema)


def _scale_valid_vectors(
    embeddings: DataFrame, dimensions: int, scale: float
) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    is_valid = (size("vector") == dimensions) & forall(
        "vector", lambda component: F.abs(component) < np.inf
    )
    return embeddings.select("vec_id", scaled.alias("vector")).filter(is_valid)


def _segment_rows(n_clusters: int, dimensions: int) -> int:
    return int(
        np.clip(_SEGMENT_CELLS // max(dimensions, n_clusters), 1, MAX_SEGMENT_ROWS)
    )


def _init_centroids(vectors: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sampled = (
        vectors.withColumn("draw", id_hash)
        .orderBy(asc_nulls_last("draw"), "vector")
        .limit(n_clusters)
    )
    return as_integers(np.floor([row.vector for row in sampled.collect()]))


def _sum_cluster_totals(
    segments: DataFrame, centroids: np.ndarray, block_width: int
) -> np.ndarray:
    """Sum :meth:`Segment.totals` over all segments."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            segment.totals(centroids)
            for batch in batches
            for segment in _decode_segments(batch, block_width)
        )
        remaining = sum(partials, totals).ravel()
        power = 0
        while len(cells := np.flatnonzero(remaining)):
            digits = (remaining + _DIGIT_BASE // 2) % _DIGIT_BASE - _DIGIT_BASE // 2
            yield pa.record_batch(
                {
                    "cell": cells,
                    "power": [power] * len(cells),
                    "digit": digits[cells].tolist(),
                }
            )
            remaining = (remaining - digits) // _DIGIT_BASE
            power = power + 1

    digits = segments.drop("vec_ids").mapInArrow(
        sum_partition, "cell BIGINT, power BIGINT, digit BIGINT"
    )
    for cell, power, digit in digits.groupBy("cell", "power").sum("digit").collect():
        totals.flat[cell] += digit * _DIGIT_BASE**power
    return totals


def _assign_clusters(
    segments: DataFrame, centroids: np.ndarray, block_width: int
) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_ids, segment in zip(
                batch["vec_ids"], _decode_segments(batch, block_width)
            ):
                clusters, distances = segment.nearest(centroids)
                long_distances = pa.array(
                    np.minimum(distances, _MAX_LONG).astype(np.int64),
                    mask=distances > _MAX_LONG,
                )
                cluster_ids = clusters.astype(np.int32)
                yield pa.record_batch(
                    {
                        "vec_id": vec_ids.values,
                        "cluster": cluster_ids,
                        "distance": long_distances,
                    }
                )

    id_type = segments.schema["vec_ids"].dataType.elementType.simpleString()
    return segments.mapInArrow(
        assign_batches, f"vec_id {id_type}, cluster INT, distance BIGINT"
    )


def _decode_segments(batch: pa.RecordBatch, block_width: int) -> Iterator[Segment]:
    for codes, dictionaries in zip(batch["codes"], batch["dictionaries"]):
        yield Segment.from_bytes(codes.as_py(), dictionaries.as_py(), block_width)


def _rebatch(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of ``n_rows``. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        *full_batches, last_batch = (
            rows[start : start + n_rows] for start in range(0, len(rows) + 1, n_rows)
        )
        yield from full_batches
        remainder = [last_batch] if len(last_batch) else []
    yield from remainder
