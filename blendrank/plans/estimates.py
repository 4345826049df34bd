"""Approximate aggregations using mergeable sketches, whose size does not grow with snapshot size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    size,
    xxhash64,
)

from blendrank.functions.numbers import is_number, cast_number
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.joins import join_on
from blendrank.operators.reshape import union_batches
from blendrank.plans.lines import with_line

# A quantile's rank error is at most 1 / accuracy of the row count.
_QUANTILE_ACCURACY = 1_000

# 2 ** 14 registers give a standard error of 0.8% in 16 KB.
_SKETCH_SIZE_LOG2 = 14


def approx_adp_ranks(adp_raw: DataFrame, n_quantiles: int = 200) -> DataFrame:
    """Estimate each ADP value's overall rank to within ``0.5 / n_quantiles + 0.001`` of its date's row count.

    Each date is summarised by evenly spaced quantiles. The fraction of quantiles below a value approximates the
    fraction of rows below it, which avoids a sort.
    """
    values = adp_raw.filter(is_number("adp")).select(
        "date", cast_number("adp").alias("adp")
    )
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    summaries = values.groupBy("date").agg(
        count("*").alias("n_rows"),
        percentile_approx("adp", probabilities, _QUANTILE_ACCURACY).alias("quantiles"),
    )
    n_below = size(F.filter("quantiles", lambda quantile: quantile < col("adp")))
    n_equal = n_quantiles - size(array_remove("quantiles", col("adp")))
    estimate = (n_below + n_equal / 2) / n_quantiles * col("n_rows") + 0.5
    rank = least(greatest(estimate, lit(1.0)), "n_rows").alias("approx_rank")
    return join_on(values.distinct(), summaries, ["date"]).select(
        "date", "adp", "n_rows", rank
    )


def player_sketches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one HyperLogLog sketch of player names per table and date."""
    names = union_batches(
        *(
            add_constant_columns(df.select("date", "player"), table_name=name)
            for name, df in tables.items()
        )
    )
    # Hash names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("player"), _SKETCH_SIZE_LOG2).alias("sketch")
    return (
        names.filter(isnotnull("player"))
        .groupBy("table_name", "date")
        .agg(count("*").alias("n_rows"), sketch)
    )


def approx_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct player counts per table, using only the sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("table_name").orderBy("date")
    )
    return sketches.select(
        "table_name",
        "date",
        "n_rows",
        hll_sketch_estimate("sketch").alias("players_on_date"),
        hll_sketch_estimate(cumulative_sketch).alias("players_so_far"),
    )


def approx_line_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile lines per date and stat. Duplicate cards count once."""
    distinct_lines = (
        with_line(lines)
        .filter(col("line") != 0)
        .select("player", "date", "stat", "line")
        .distinct()
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    summaries = distinct_lines.groupBy("date", "stat").agg(
        count("*").alias("n_lines"),
        percentile_approx(
            "line", list(probabilities.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return summaries.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(probabilities)}
    ).drop("quantiles")
