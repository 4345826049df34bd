"""Partitioning and skew detection for workloads whose cost Spark cannot estimate from input size."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from blendrank.sources.scratch import materialize

# Maximum number of skewed key hashes embedded in the query plan. Larger sets are materialized as a table.
_MAX_HASHES_IN_PLAN = 20_000

# Minimum number of hash buckets for approximate skew detection.
_MIN_COUNTERS = 1 << 14


def estimate_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return an upper bound on the rows per key, used to decide whether groups need to be split.

    Only per-hash counts are shuffled. Hash collisions can raise the bound but never lower it.
    """
    if not keys:
        return rows.count()
    largest = rows.groupBy(xxhash64(*keys)).count().orderBy(desc("count")).first()
    return largest["count"] if largest else 0


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of all keys whose row count exceeds a threshold. Falsy if there are none.

    A key whose hash collides with a skewed key's is also treated as skewed, which affects performance but not
    results. ``largest`` is a bounded list of the most skewed keys and is broadcast. Any ``others`` are matched in a
    shuffle join, which they are too small to skew.
    """

    key_hash: Column
    largest: DataFrame | None = None
    others: DataFrame | None = None

    @classmethod
    def among(
        cls,
        rows: DataFrame,
        keys: Sequence[Column | str],
        more_than: int,
        weight: Column | int = 1,
    ) -> Self:
        return cls.by_hash(rows, xxhash64(*keys), more_than, weight)

    @classmethod
    def suspected(
        cls, rows: DataFrame, keys: Sequence[Column | str], more_than: int, n_rows: int
    ) -> Self:
        """Approximate :meth:`among` by counting per hash bucket instead of per key.

        There are enough buckets for ``n_rows`` to fill each to about a quarter of the threshold or less. No skewed
        key is missed, but other keys in the same bucket become false positives.
        """
        n_buckets = max(_MIN_COUNTERS, 4 * n_rows // more_than)
        return cls.by_hash(rows, pmod(xxhash64(*keys), lit(n_buckets)), more_than)

    @classmethod
    def by_hash(
        cls, rows: DataFrame, key_hash: Column, more_than: int, weight: Column | int = 1
    ) -> Self:
        """Find the ``key_hash`` values whose total ``weight`` exceeds ``more_than``."""
        sizes = rows.groupBy(key_hash.alias("_crowd")).agg(
            F.sum(lit(weight)).alias("_size")
        )
        skewed = sizes.filter(col("_size") > more_than)
        largest = (
            skewed.orderBy(desc("_size"))
            .limit(_MAX_HASHES_IN_PLAN)
            .select("_crowd")
            .toArrow()
        )
        if not largest.num_rows:
            return cls(key_hash)
        others = (
            materialize(skewed.select("_crowd"))
            if largest.num_rows == _MAX_HASHES_IN_PLAN
            else None
        )
        return cls(key_hash, rows.sparkSession.createDataFrame(largest), others)

    def __bool__(self) -> bool:
        return self.largest is not None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split any DataFrame that has the key columns into ``(non_skewed, skewed)`` rows."""

        def split_by_hashes(
            df: DataFrame, hashes: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            condition = self.key_hash == col("_crowd")
            return df.join(hashes, condition, "anti"), df.join(
                hashes, condition, "semi"
            )

        if self.largest is None:
            return rows, rows.filter("false")
        non_skewed, skewed = split_by_hashes(rows, broadcast(self.largest))
        if self.others is None:
            return non_skewed, skewed
        non_skewed, remaining_skewed = split_by_hashes(
            non_skewed, self.others.hint("merge")
        )
        return non_skewed, skewed.union(remaining_skewed)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if a scan has too few input splits. Large tables are not shuffled."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if rows.rdd.getNumPartitions() < n_cores * 0.75
        else rows
    )


def full_parallelism(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def salt(spark: SparkSession, *columns: str) -> Column:
    """Return a salt with one bucket per task, hashed from ``columns`` so it is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(full_parallelism(spark)))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism before a fan-out, since AQE would coalesce the small input into few tasks."""
    return rows.repartition(full_parallelism(rows.sparkSession), *keys)
