import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    expr,
    lit,
    sha2,
    shiftright,
    spark_partition_id,
)

from blendrank.operators import ranking
from blendrank.operators.ranking import value_rank_ranges, with_ranks, with_ordinal
from tests.builders import make_df
from tests.compare import assert_rows_equal

EXTREME_VALUES = [
    None,
    0.0,
    -0.0,
    5e-324,
    1e-9,
    -1e-9,
    1.7e308,
    -1.7e308,
    math.inf,
    -math.inf,
]


@pytest.fixture
def window_limit(request, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", request.param)


def parametrize_window_limits(**limits: int):
    return pytest.mark.parametrize(
        "window_limit", limits.values(), ids=limits.keys(), indirect=True
    )


def compute_average_rank(value, group_values, descending):
    if value is None:
        return None
    n_preceding = sum(
        other > value if descending else other < value
        for other in group_values
        if other is not None
    )
    return n_preceding + (group_values.count(value) + 1) / 2


@parametrize_window_limits(rows=1_000, distinct_values=200, bands=1)
@pytest.mark.parametrize("descending", [False, True])
def test_average_ranks_match_reference_implementation(spark, window_limit, descending):
    rng = random.Random(1)
    values = (
        EXTREME_VALUES * 3
        + [180.0] * 150
        + [round(rng.gauss(20, 15), 1) for _ in range(300)]
    )
    rows = [
        (i, rng.choice(["a", None]), rng.choice(["QB", "", None]), value)
        for i, value in enumerate(values)
    ]
    expected = [
        (
            i,
            compute_average_rank(
                value, [row[3] for row in rows if row[1] == group], descending
            ),
            (
                compute_average_rank(
                    value,
                    [row[3] for row in rows if row[1:3] == (group, subgroup)],
                    descending,
                )
                if subgroup is not None
                else None
            ),
        )
        for i, group, subgroup, value in rows
    ]
    df = make_df(
        spark, rows, "id INT, group STRING, part STRING, value DOUBLE"
    ).repartition(5)
    ranked_df = with_ranks(
        df, "value", {"overall": [], "in_part": ["part"]}, ["group"], descending
    )
    assert_rows_equal(ranked_df.select("id", "overall", "in_part"), expected)


@parametrize_window_limits(rows=1_000, bands=1)
@pytest.mark.parametrize(
    ("descending", "expected"), [(False, [2.0, 2.0, 1.0]), (True, [1.0, 1.0, 3.0])]
)
def test_nan_has_null_rank_and_ties_can_share_min_rank(
    spark, window_limit, descending, expected
):
    df = make_df(
        spark, list(enumerate([math.nan, 3.0, 3.0, -3.0])), "id INT, value DOUBLE"
    )
    ranked_df = with_ranks(
        df, "value", {"rank": []}, descending=descending, ties="first"
    )
    assert_rows_equal(ranked_df.select("id", "rank"), enumerate([None, *expected]))


@parametrize_window_limits(distinct_values=1_000, bands=1)
def test_value_rank_ranges(spark, window_limit):
    df = make_df(
        spark,
        [("a", value) for value in (9.0, 1.0, 9.0, None, 1.001)],
        "group STRING, value DOUBLE",
    )
    expected = [("a", 1.0, 1, 1, 4), ("a", 1.001, 2, 2, 4), ("a", 9.0, 3, 4, 4)]
    assert_rows_equal(value_rank_ranges(df, "value", ["group"]), expected)


@parametrize_window_limits(whole_groups=1_000, given_blocks=250, sampled_ranges=10)
def test_ordinals_follow_sort_order_within_each_group(spark, window_limit):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(-20, 60)) for _ in range(400)
    ] + [("a", 7)] * 200
    pages_by_group = defaultdict(list)
    for group, page in rows:
        pages_by_group[group].append(page)
    df = make_df(spark, rows, "group STRING, page INT").repartition(6)
    numbered_df = with_ordinal(df, "n", ["group"], ["page"], shiftright("page", 3))
    assert_rows_equal(
        numbered_df,
        [
            (group, page, n)
            for group in pages_by_group
            for n, page in enumerate(sorted(pages_by_group[group]))
        ],
    )


def test_ranking_distributes_tightly_clustered_values_across_partitions(spark):
    values_df = spark.range(600_000).selectExpr("100 + id / 1e9 AS value")
    rank_ranges_df = value_rank_ranges(values_df, "value", [])
    n_rank_mismatches = count_if(expr("first_place != rint((value - 100) * 1e9) + 1"))
    partition_stats = (
        rank_ranges_df.groupBy(spark_partition_id())
        .agg(count("*"), n_rank_mismatches)
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 600_000 and not any(
        row[2] for row in partition_stats
    )
    assert max(row[1] for row in partition_stats) <= ranking.MAX_WINDOW_ROWS


def test_row_numbering_distributes_skewed_key_across_partitions(spark):
    padding_col = sha2(F.hex("id"), 256).alias("text")
    skewed_df = spark.range(0, 400_000, numPartitions=8).select(
        lit(1).alias("page"), padding_col
    )
    numbered_df = with_ordinal(
        skewed_df.withColumn("date", lit(0)), "n", ["date"], ["page"], col("page")
    )
    assert_rows_equal(
        numbered_df.agg(F.min("n"), F.max("n"), countDistinct("n")),
        [(0, 399_999, 400_000)],
    )
    rows_per_partition = [
        row["count"]
        for row in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(rows_per_partition) <= 150_000
