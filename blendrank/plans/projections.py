"""Blended projections: use sportsbook lines where available, fall back to the baseline, and score per league."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from blendrank.concurrency import run_concurrently
from blendrank.football import (
    PLAYER_DATE_KEY,
    PLAYER_KEY,
    LABELS,
    LEAGUES,
    STATS,
    DATE_KEY,
    Leagues,
)
from blendrank.functions.numbers import (
    invalid_number_reason,
    has_invalid_number,
    cast_number,
)
from blendrank.functions.scoring import score
from blendrank.functions.text import normalize_name
from blendrank.operators.columns import (
    add_suffix,
    blend,
    drop_suffixed,
    select_columns,
    add_constant_columns,
)
from blendrank.operators.joins import (
    join_suffixed,
    left_join_by_hash,
    left_join_grid_salted,
    left_join_skewed,
    merge_join,
    salted_join,
    suffix_shared,
)
from blendrank.operators.partitions import SkewedKeys
from blendrank.operators.views import latest_date, filter_dates
from blendrank.plans.captures import line_cards, extract_list_rows
from blendrank.plans.lines import pivot_lines
from blendrank.schemas import build_projections_history_schema
from blendrank.sources.quarantine import Quarantine
from blendrank.sources.scratch import materialize

# Skew threshold: a player with more baseline rows than this on one date may produce too many pairs for one task.
MAX_PLAIN_REPEATS = 100


def filter_valid_baseline(
    baseline: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Keep baseline rows whose stats are all numeric or null. Rejected rows go to ``quarantine``, if given."""
    if quarantine:
        quarantine.add("row", baseline, invalid_number_reason(STATS))
    return baseline.filter(~has_invalid_number(*STATS))


def cast_baseline(
    baseline: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return the valid baseline rows with their stats cast to double."""
    return filter_valid_baseline(baseline, quarantine).withColumns(
        {stat: cast_number(stat) for stat in STATS}
    )


def filter_complete_baseline(baseline: DataFrame) -> DataFrame:
    """Return the typed baseline rows in which all eight stats are non-null."""
    return cast_baseline(baseline.dropna(subset=list(STATS)))


def join_lines(
    typed_baseline: DataFrame, wide_lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join baseline rows (``_espn``) to lines (``_vegas``) on exact player name and date."""
    return join_suffixed(
        typed_baseline, wide_lines, ["player", "date"], how, ("_espn", "_vegas")
    )


def blend_stats(joined: DataFrame) -> DataFrame:
    """Add an unsuffixed column per stat, holding the line or, if the line is 0, the baseline value."""
    return blend(joined, STATS, primary="_vegas", fallback="_espn")


def blends(typed_baseline: DataFrame, wide_lines: DataFrame) -> DataFrame:
    """Return blended stats for each baseline row that has a card with the same player name and date."""
    return drop_suffixed(
        blend_stats(join_lines(typed_baseline, wide_lines)), STATS, ("_espn", "_vegas")
    )


def with_scores(
    rows: DataFrame, forecast: str, leagues: Leagues = LEAGUES, suffix: str = ""
) -> DataFrame:
    """Add ``<forecast>_projections_<league>`` for every league, computed from the stat columns ending in ``suffix``."""
    return rows.withColumns(
        {
            f"{forecast}_projections_{league}": score(weights, suffix)
            for league, weights in leagues.items()
        }
    )


def find_skewed_players(baseline: DataFrame) -> SkewedKeys:
    """Find the skewed (player, date) keys whose rows must be distributed across tasks.

    Periods in names are ignored so that the summary can reuse the keys.
    """
    keys = [normalize_name("player"), "date"]
    candidates = SkewedKeys.suspected(
        baseline, keys, MAX_PLAIN_REPEATS, baseline.count()
    )
    return (
        SkewedKeys.among(candidates.split(baseline)[1], keys, MAX_PLAIN_REPEATS)
        if candidates
        else candidates
    )


def pair_with_blends(
    own: DataFrame, blended: DataFrame, crowds: SkewedKeys
) -> DataFrame:
    """Left join baseline rows (``_espn``) to blends (``_dk``) on player, team, position and date."""
    return left_join_skewed(
        *suffix_shared(own, blended, PLAYER_DATE_KEY, ("_espn", "_dk")),
        PLAYER_DATE_KEY,
        crowds,
        merge_join,
    )


def build_projections(
    lines: DataFrame,
    baseline: DataFrame,
    leagues: Leagues = LEAGUES,
    quarantine: Quarantine | None = None,
    crowds: SkewedKeys | None = None,
    by: Sequence[str] = DATE_KEY,
) -> DataFrame:
    """Build the projections history from string-typed cards and baseline rows, joined on player and ``by``.

    Players without cards have null blended columns, and players with only cards are dropped. The lists have no ids to
    distinguish duplicates or same-name players, so k rows with the same player, team, position and date produce k * k
    rows. Pass a precomputed :func:`find_skewed_players` result as ``crowds`` to skip skew detection.
    """
    typed_baseline, wide_lines, crowds = run_concurrently(
        baseline.sparkSession,
        lambda: select_columns(
            cast_baseline(baseline, quarantine), [*PLAYER_KEY, *by, *STATS]
        ),
        lambda: pivot_lines(lines, quarantine, by=by),
        lambda: find_skewed_players(baseline) if crowds is None else crowds,
    )
    if crowds:
        unskewed, skewed = crowds.split(typed_baseline)
        paired = _pair_unskewed(unskewed, wide_lines, by).unionByName(
            _pair_skewed(skewed, wide_lines, by)
        )
    else:
        paired = _pair_unskewed(typed_baseline, wide_lines, by)
    scored = with_scores(
        with_scores(paired, "espn", leagues, "_espn"), "vegas", leagues, "_dk"
    )
    return select_columns(
        scored,
        list(dict.fromkeys([*build_projections_history_schema(leagues).names, *by])),
    )


def _pair_unskewed(
    typed_baseline: DataFrame, wide_lines: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the equivalent of :func:`pair_with_blends` for unskewed players.

    The join to the lines already co-locates rows with the same key, so duplicates are paired without another shuffle.
    """
    lines = wide_lines.select("player", *by, struct(*STATS).alias("line"))
    joined = left_join_by_hash(typed_baseline, lines, ["player", *by], "player_day")
    blend_fields = ", ".join(
        f"if(line.{stat} = 0, {stat}, line.{stat}) AS {stat}_dk" for stat in STATS
    )
    blend_list = expr(f"collect_list(if(line IS NULL, NULL, struct({blend_fields})))")
    with_blends = joined.withColumn(
        "blends", blend_list.over(Window.partitionBy("player_day", *PLAYER_KEY, *by))
    )
    return with_blends.selectExpr(
        *PLAYER_KEY,
        *by,
        *(f"{stat} AS {stat}_espn" for stat in STATS),
        "inline_outer(blends)",
    )


def _pair_skewed(
    typed_baseline: DataFrame, wide_lines: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the equivalent of :func:`pair_with_blends` for skewed players, salting joins to avoid hot partitions."""
    baseline = add_suffix(materialize(typed_baseline), STATS, "_espn")
    lines = add_suffix(wide_lines, STATS, "_vegas").hint("merge")
    blended = blend_stats(
        salted_join(baseline, lines, ["player", *by], spread_by=baseline.columns)
    )
    join_keys = [*PLAYER_KEY, *by]
    return left_join_grid_salted(
        baseline,
        add_suffix(blended.select(*join_keys, *STATS), STATS, "_dk"),
        join_keys,
    )


def unpaired_projections(
    lines: DataFrame, baseline: DataFrame, only_blended: bool = False
) -> DataFrame:
    """Build projections like :func:`build_projections`, but match each baseline row to its own blend only.

    Both forecasts have the same values as in the history, without the fan-out from duplicates. Reports derive the
    paired results from this output. ``only_blended`` excludes players without cards.
    """
    joined = join_lines(
        cast_baseline(baseline), pivot_lines(lines), "inner" if only_blended else "left"
    )
    scored = with_scores(
        with_scores(blend_stats(joined), "espn", suffix="_espn"), "vegas"
    )
    return select_columns(
        add_suffix(scored, STATS, "_dk"), build_projections_history_schema().names
    )


def min_projection_pairs(unpaired: DataFrame) -> DataFrame:
    """Return the minimum :func:`build_projections` row per key by combining its minimum baseline and minimum blend."""
    value_columns = [name for name in unpaired.columns if name not in PLAYER_DATE_KEY]
    baseline_columns = [name for name in value_columns if "espn" in name]
    columns_by_side = {
        "own": baseline_columns,
        "blend": [name for name in value_columns if name not in baseline_columns],
    }
    minimums = unpaired.groupBy(*PLAYER_DATE_KEY).agg(
        *(F.min(struct(*names)).alias(side) for side, names in columns_by_side.items())
    )
    return select_columns(
        minimums.select(*PLAYER_DATE_KEY, "own.*", "blend.*"), unpaired.columns
    )


def players_with_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct (player, date) pairs that have a card for a known stat and therefore get a blend."""
    return (
        lines.filter(col("stat").isin(*LABELS.values()))
        .select("player", "date")
        .distinct()
    )


def projection_counts(lines: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute ``n_projections``, the :func:`build_projections` row count per player, team, position and date."""
    baseline_counts = filter_valid_baseline(baseline).groupBy(*PLAYER_DATE_KEY).count()
    joined = merge_join(
        baseline_counts,
        add_constant_columns(players_with_lines(lines), carded=True),
        ["player", "date"],
        "left",
    )
    return joined.selectExpr(
        *PLAYER_DATE_KEY, "if(carded, count * count, count) AS n_projections"
    )


def latest_inputs(lines: DataFrame, baseline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Filter both inputs to the history's latest snapshot date so that only that snapshot is built."""
    snapshot_date = latest_date(baseline, usable=~has_invalid_number(*STATS))
    return filter_dates(lines, [snapshot_date]), filter_dates(baseline, [snapshot_date])


def projections_from_pages(
    parsed: DataFrame,
    quarantine: Quarantine | None = None,
    leagues: Leagues = LEAGUES,
    by: Sequence[str] = DATE_KEY,
) -> DataFrame:
    """Build the projections history from parsed sportsbook and baseline pages."""
    lines = line_cards(parsed, quarantine, by)
    baseline = extract_list_rows(parsed, "baseline", quarantine, by)
    return build_projections(lines, baseline, leagues, quarantine, by=by)
