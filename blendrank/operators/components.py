"""Connected components.

Alternates large-star and small-star steps, following Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The number of iterations is logarithmic in the path length, and no step collects a node's full
adjacency list.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from blendrank.operators.joins import join_on, salted_join
from blendrank.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted from the result.
    """
    src_col, dst_col = edges.columns
    parent_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    while True:
        parent_edges = materialize(_compress_paths_in_batches(parent_edges.distinct()))
        if _is_forest_of_stars(parent_edges):
            return parent_edges.distinct().withColumnRenamed("parent", "component")
        parent_edges = _small_star(_large_star(parent_edges))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = salted_join(
        edges, _min_parents(edges), {"parent": "node"}, spread_by=["node"], how="left"
    )
    return grandparents.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return join_on(edges, _min_parents(edges), ["node"]).select(
        child.alias("node"), col("least").alias("parent")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent, treating each parent as its own parent."""
    with_self_loops = edges.union(edges.select("parent", "parent"))
    conflict_flags = with_self_loops.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("disputed")
    )
    return conflict_flags.filter("disputed").isEmpty()


def _compress_paths_in_batches(edges: DataFrame) -> DataFrame:
    """Run union-find within each Arrow batch, as a combiner that reduces the number of iterations."""

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for batch in batches:
            parents.clear()
            for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parents[max_root] = min_root
            yield pa.record_batch(
                [list(parents), list(map(find_root, parents))], schema=batch.schema
            )

    return edges.mapInArrow(compress_paths, edges.schema)
