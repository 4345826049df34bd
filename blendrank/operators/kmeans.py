"""One-dimensional k-means, fitted for all groups at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    element_at,
    rint,
    when,
)

from blendrank.sources.scratch import materialize, materialize_iteration_state


def kmeans_1d(
    rows: DataFrame, value_col: str, by: str, k: int, max_iterations: int
) -> DataFrame:
    """Add each row's ``cluster``, numbered from 1 for the highest values, and the cluster mean as ``centre``.

    Uses Lloyd's algorithm with initial centroids evenly spaced over each group's range, so the result is
    deterministic. An empty cluster keeps its centroid. Each iteration is one aggregation that shuffles only ``k``
    sums per group and task. Neither ``value_col`` nor ``by`` may contain nulls.
    """
    if k < 1 or max_iterations < 1:
        raise ValueError("k and max_iterations must be at least 1")
    points = materialize(rows)
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    initial_centroids = array(
        *(max_value - (i + 0.5) * (max_value - min_value) / k for i in range(k))
    )
    state = materialize_iteration_state(
        points.groupBy(by).agg(initial_centroids.alias("means"))
    )

    nearest_cluster = _nearest_centre(value_col, k).alias("cluster")
    updated_centroids = array(
        *(
            coalesce(
                avg(when(col("cluster") == i + 1, col(value_col))), col("centres")[i]
            )
            for i in range(k)
        )
    ).alias("means")
    for _ in range(max_iterations):
        assigned = points.join(
            state.selectExpr(f"`{by}`", "means AS centres"), by
        ).select("*", nearest_cluster)
        state = materialize_iteration_state(
            assigned.groupBy(by, "centres").agg(updated_centroids)
        )
        if state.filter("means != centres").isEmpty():
            break
    clustered = points.join(state, by).select(*rows.columns, "means", nearest_cluster)
    return clustered.withColumn("centre", element_at("means", col("cluster"))).drop(
        "means"
    )


def _nearest_centre(value_col: str, k: int) -> Column:
    """Return the 1-based index of the nearest centroid.

    Distances are rounded to eight decimals, so ties reliably resolve to the first centroid.
    """
    distances = array(
        *(rint(F.abs(col(value_col) - col("centres")[i]) * 1e8) for i in range(k))
    )
    return array_position(distances, array_min(distances)).cast("int")
