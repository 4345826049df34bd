"""Approximate nearest neighbour search for low-dimensional vectors.

Follows Zhang, Li and Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce" (2012): points are sorted
along several randomized Z-order curves and compared only within small contiguous blocks of each. Cost scales
linearly, and because blocks are split by row count, duplicate vectors cannot skew their size.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import BinaryType

from blendrank.functions import vectors
from blendrank.functions.vectors import nearest_in_block, z_order_keys
from blendrank.operators.joins import join_on
from blendrank.operators.ranking import with_ordinal
from blendrank.schemas import DOUBLE, INT, extend_schema
from blendrank.sources.scratch import materialize

cloudpickle.register_pickle_by_value(vectors)


def nearest_neighbours(
    rows: DataFrame,
    key: str,
    vector: str,
    by: str,
    n: int,
    n_curves: int = 4,
    block_size: int = 384,
) -> DataFrame:
    """Find the ``n`` nearest neighbours of each unique ``key`` in its ``by`` group, or all if there are fewer.

    Returns ``key``, ``by``, ``place`` (the 1-based rank), ``neighbour`` and the exact ``distance``. Groups smaller
    than two blocks are searched exactly; for larger groups, increasing ``n_curves`` improves recall.
    """
    if block_size <= n:
        raise ValueError(
            "a block must hold more points than there are neighbours to find"
        )
    points = materialize(rows.select(key, by, vector))

    def to_matrix(batch: pa.RecordBatch | pa.Table):
        return pc.list_flatten(batch[vector]).to_numpy().reshape(batch.num_rows, -1)

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve in range(n_curves):
                with_curve = batch.append_column(
                    "curve", pa.array([curve] * batch.num_rows, pa.int32())
                )
                yield with_curve.append_column(
                    "z",
                    pa.array(z_order_keys(to_matrix(batch), seed=curve), pa.binary()),
                )

    def search_block(block: pa.Table) -> pa.Table:
        query_indices, neighbour_indices, distances = nearest_in_block(
            to_matrix(block), n
        )
        pairs = (
            block.select([key, by])
            .take(query_indices)
            .append_column("neighbour", block[key].take(neighbour_indices))
        )
        return pairs.append_column("distance", pa.array(distances))

    with_z_keys = points.mapInArrow(
        add_z_order_keys, extend_schema(points.schema, curve=INT, z=BinaryType())
    )
    ordered = join_on(
        with_ordinal(with_z_keys, "ordinal", ["curve", by], ["z", key]),
        points.groupBy(by).count(),
        [by],
    )
    n_blocks = greatest(floor(col("count") / block_size), lit(1))
    block_id = floor((col("ordinal") + 0.5) / col("count") * n_blocks).alias("block")
    pair_schema = extend_schema(
        points.drop(vector).schema,
        neighbour=points.schema[key].dataType,
        distance=DOUBLE,
    )
    blocks = ordered.select(key, by, vector, "curve", block_id).groupBy(
        "curve", by, "block"
    )

    # The collected set is bounded: each key has at most n_curves * n candidates.
    nearest = F.slice(sort_array(collect_set(struct("distance", "neighbour"))), 1, n)
    return (
        blocks.applyInArrow(search_block, pair_schema)
        .groupBy(key, by)
        .agg(nearest.alias("nearest"))
        .select(key, by, posexplode("nearest").alias("at", "found"))
        .select(
            key, by, (col("at") + 1).alias("place"), "found.neighbour", "found.distance"
        )
    )
