"""Table-wide vector aggregation, for models that are fitted in full passes over the training data."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_in_tasks(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of ``size`` doubles that ``batch_fn`` returns for each batch of ``df``; zeros if ``df`` is empty.

    Per-task partial sums are merged in a shuffle, so the driver collects one vector regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(size))
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"place": indices, "value": partial_sum[indices]})

    indices, values = (
        df.mapInArrow(sum_partition, "place BIGINT, value DOUBLE")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[indices.to_numpy()] = values.to_numpy()
    return total
