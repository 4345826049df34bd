"""Data quality checks for extracted rows: invalid numbers, duplicates, outliers and freshness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    floor,
)

from blendrank.functions.dates import date_range, is_delayed
from blendrank.functions.numbers import has_invalid_number
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.joins import join_on, salted_join
from blendrank.operators.partitions import SkewedKeys
from blendrank.operators.ranking import value_rank_ranges
from blendrank.operators.reshape import union_batches
from blendrank.plans.lines import SERIES_KEY, filter_valid_lines, with_line
from blendrank.sources.scratch import materialize

# Approximate maximum number of distinct ids that one task aggregates.
IDS_PER_TASK = 500_000


def bad_number_report(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], strict: bool = False
) -> DataFrame:
    """Report each invalid value in a numeric column, with its row count and date range.

    ``tables`` maps a table name to its DataFrame and numeric columns. ``strict`` raises on the first invalid value.
    """
    unpivoted = [
        add_constant_columns(
            df.unpivot("date", list(columns), "column_name", "bad_text"),
            table_name=name,
        )
        for name, (df, columns) in tables.items()
    ]
    invalid = union_batches(*unpivoted).filter(has_invalid_number("bad_text"))
    if strict and (row := invalid.first()):
        raise ValueError(
            f"{row.table_name}.{row.column_name} holds {row.bad_text!r}, which is not a number"
        )
    return invalid.groupBy("table_name", "column_name", "bad_text").agg(
        count("*").alias("n_rows"), *date_range()
    )


def repeated_line_cells(lines: DataFrame) -> DataFrame:
    """Find (player, date, stat) keys with multiple cards, setting ``conflict`` if their numeric values differ."""
    keys = ["player", "date", "stat"]
    # Duplicates are rare, so find them by comparing min and max ids and run the costlier distinct counts only on those.
    duplicate_keys = (
        lines.groupBy(*keys)
        .agg((F.min("line_id") < F.max("line_id")).alias("repeated"))
        .filter("repeated")
    )
    cards = with_line(join_on(lines, materialize(duplicate_keys), keys, "semi"))
    value_counts = cards.groupBy(*keys, "line").agg(
        countDistinct("line_id").alias("n_rows")
    )
    return value_counts.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        count("line").alias("n_numbers"),
        F.min("line").alias("low"),
        F.max("line").alias("high"),
        (count("line") > 1).alias("conflict"),
    )


def outlier_lines(lines: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find lines more than ``factor`` times above or below the exact median for their player and stat."""
    line, median = col("line"), col("median_line")
    posted = (
        filter_valid_lines(lines)
        .filter(line > 0)
        .select("line_id", *SERIES_KEY, "date", "line")
    )
    # The median rank falls in one value's rank range for an odd count, and in one or two for an even count.
    median_rank = (col("n_places") + 1) / 2
    covers_median = (col("first_place") <= ceil(median_rank)) & (
        col("last_place") >= floor(median_rank)
    )
    rank_ranges = value_rank_ranges(posted.drop("date").distinct(), "line", SERIES_KEY)
    medians = (
        rank_ranges.filter(covers_median)
        .groupBy(*SERIES_KEY)
        .agg(avg(line).alias("median_line"))
    )
    is_outlier = (line > median * factor) | (line < median / factor)
    outliers = salted_join(
        posted, materialize(medians), SERIES_KEY, spread_by=["line_id"]
    ).filter(is_outlier)
    return outliers.select(*posted.columns, median).distinct()


def feed_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each table's latest date, missed days, duplicates and late rows. Its first column must be its id."""
    deliveries = [
        add_constant_columns(
            df.select(
                col(df.columns[0]).alias("id"), "date", is_delayed().alias("late")
            ),
            table_name=name,
        )
        for name, df in tables.items()
    ]
    # Duplicates share a date, so the per-date distinct id counts can be summed.
    per_date = (
        _deliveries_per_id(union_batches(*deliveries))
        .groupBy("table_name", "date")
        .agg(
            F.sum("rows").alias("rows"),
            count("id").alias("ids"),
            F.sum("late").alias("late"),
        )
    )
    return per_date.groupBy("table_name").agg(
        F.max("date").alias("latest_date"),
        count("*").alias("n_dates"),
        (datediff(F.max("date"), F.min("date")) + 1 - count("*")).alias(
            "n_missed_days"
        ),
        F.sum("rows").alias("n_rows"),
        (F.sum("rows") - F.sum("ids")).alias("n_copies"),
        F.sum("late").alias("n_late"),
    )


def _deliveries_per_id(deliveries: DataFrame) -> DataFrame:
    """Count the total ``rows`` and ``late`` rows per id.

    Ids are small and nearly all distinct, so partitions sized by bytes would each hold many millions. Partitions are
    sized by row count instead. Only skewed ids, with enough duplicates to fill a task, get map-side aggregation.
    """
    n_rows = deliveries.count()
    unskewed, skewed = SkewedKeys.suspected(
        deliveries, ["id"], IDS_PER_TASK, n_rows
    ).split(deliveries)
    n_partitions = max(
        deliveries.sparkSession.sparkContext.defaultParallelism,
        -(-n_rows // IDS_PER_TASK),
    )
    subsets = unskewed.repartition(n_partitions, "id"), skewed
    counts = count("*").alias("rows"), count_if("late").alias("late")
    return union_batches(
        *(subset.groupBy("table_name", "date", "id").agg(*counts) for subset in subsets)
    )
