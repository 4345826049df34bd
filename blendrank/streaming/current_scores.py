"""Update each player's blended score from streams of prop lines and baseline rows."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from blendrank.football import LABELS, LEAGUES, STATS
from blendrank.functions.scoring import score
from blendrank.plans.lines import filter_valid_lines
from blendrank.plans.projections import filter_complete_baseline
from blendrank.schemas import DOUBLE, INT, TEXT, schema
from blendrank.sources.keyed import KeyedTable
from blendrank.streaming.runner import start_job

CURRENT_SCORES = schema(
    player=TEXT,
    team=TEXT,
    position=TEXT,
    n_lines=INT,
    **{f"points_{league}": DOUBLE for league in LEAGUES},
)


def get_current_scores_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/current_scores", CURRENT_SCORES, "player")


def start_current_scores(
    lines: DataFrame, baseline: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Score every player with a complete baseline row, overriding each stat with its latest prop line, if any.

    The streams are unioned rather than joined, so state stays at one row per player however long the query runs.
    Each micro-batch upserts only the players that changed.
    """
    table = get_current_scores_table(lines.sparkSession, output)

    def handle_batch(updates_df: DataFrame, _batch_id: int) -> None:
        # Rewrite replayed batches instead of skipping them: Spark commits state only when the batch is consumed.
        table.update(updates_df)

    return start_job(
        _compute_scores(_get_latest_inputs(lines, baseline)),
        handle_batch,
        output,
        "current_scores",
        interval,
        "update",
    )


def _get_latest_inputs(lines: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return each player's latest ``baseline`` row and latest line per stat, as structs that sort chronologically."""
    lines_df = filter_valid_lines(lines).filter(col("line") != 0)
    lines_df = lines_df.select(
        "player", "stat", struct("date", "captured_at", "line_id", "line").alias("card")
    )
    baseline_df = filter_complete_baseline(baseline).select(
        "player",
        struct("date", "captured_at", "row_id", "team", "position", *STATS).alias(
            "baseline"
        ),
    )
    latest_line_cols = [
        F.max(when(col("stat") == label, col("card"))).alias(stat)
        for stat, label in LABELS.items()
    ]
    combined_df = lines_df.unionByName(baseline_df, allowMissingColumns=True).filter(
        isnotnull("player")
    )
    return combined_df.groupBy("player").agg(
        F.max("baseline").alias("baseline"), *latest_line_cols
    )


def _compute_scores(latest_df: DataFrame) -> DataFrame:
    blended_df = latest_df.filter(isnotnull("baseline")).select(
        "player",
        "baseline.team",
        "baseline.position",
        reduce(add, (isnotnull(stat).cast("int") for stat in STATS)).alias("n_lines"),
        *(coalesce(f"{stat}.line", f"baseline.{stat}").alias(stat) for stat in STATS),
    )
    return blended_df.withColumns(
        {f"points_{league}": score(weights) for league, weights in LEAGUES.items()}
    ).drop(*STATS)
