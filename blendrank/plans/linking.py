"""Entity resolution: link sportsbook cards and list rows to roster ids.

Matching runs once per distinct *mention*: a name plus its row's attributes (team and position for list rows, stat
and value for cards). The roster is aggregated into an index keyed by name and attribute, and each mention is joined
to it on a few lookup keys, with the most specific match taking priority. Mentions are never joined to individual
roster entries, so common names cause no join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    struct,
    substring_index,
    trim,
    when,
)

from blendrank.concurrency import run_concurrently
from blendrank.football import PLAYER_KEY, STATS
from blendrank.functions.numbers import parse_number
from blendrank.functions.text import loose_name_key, normalize_team
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.edit_distance import edit_distance_join
from blendrank.operators.joins import join_on
from blendrank.operators.partitions import repartition_for_fanout
from blendrank.operators.reshape import first_per_key, union_batches
from blendrank.sources.scratch import materialize

# The positions that can have a line for each stat.
_PASSERS = ("QB",)
_RUSHERS = ("QB", "RB", "WR")
_RECEIVERS = ("RB", "WR", "TE")
POSITIONS_BY_STAT = {
    "pass_tds": _PASSERS,
    "pass_yards": _PASSERS,
    "ints": _PASSERS,
    "rush_yards": _RUSHERS,
    "rush_tds": _RUSHERS,
    "receptions": _RECEIVERS,
    "rec_yards": _RECEIVERS,
    "rec_tds": _RECEIVERS,
}

_MENTION_KEY = (*PLAYER_KEY, "stat", "value")


def link_players(
    lines: DataFrame,
    baseline: DataFrame,
    adp_raw: DataFrame,
    roster: DataFrame,
    max_typos: int = 2,
    max_typo_share: float = 0.25,
) -> DataFrame:
    """Return one row per input row, with its ``gsis_id`` and the rule that matched it.

    ``matched_on`` is ``team_and_position``, ``position``, ``team``, ``kind_of_stat``, ``projected_figure`` or
    ``name``. Ids are never guessed: ``ambiguous`` and ``unmatched`` rows get null. ``respelled`` flags links that
    required a typo correction. Every unknown name is fuzzy matched within an edit distance of ``max_typos``. The
    closest match is rejected on a tie, or if the distance exceeds ``max_typo_share`` of the longer name's length.
    """
    cards = add_constant_columns(
        lines.withColumnRenamed("line_id", "row_id"), table_name="prop_lines"
    )
    list_rows = union_batches(
        add_constant_columns(
            baseline.select("row_id", "date", *PLAYER_KEY), table_name="baseline_raw"
        ),
        add_constant_columns(
            adp_raw.select("row_id", "date", *PLAYER_KEY), table_name="adp_raw"
        ),
    )
    rows = cards.unionByName(list_rows, allowMissingColumns=True)

    roster_entries = roster.select(
        loose_name_key("display_name").alias("key"),
        col("team_abbr").alias("team"),
        "position",
        "status",
        "gsis_id",
    )
    valid_roster, mentions = run_concurrently(
        roster.sparkSession,
        lambda: materialize(roster_entries).filter(
            isnotnull("gsis_id") & (col("key") != "")
        ),
        lambda: materialize(
            rows.select(*_MENTION_KEY)
            .distinct()
            .withColumn("key", loose_name_key("player"))
        ),
    )
    corrected = _with_typos_corrected(mentions, valid_roster, max_typos, max_typo_share)
    links = materialize(_match_mentions(corrected, _build_roster_index(valid_roster)))
    links = materialize(_disambiguate_by_baseline(links, baseline))

    linked = join_on(rows, links, _MENTION_KEY, "left").fillna(
        {"matched_on": "unmatched", "respelled": False}
    )
    return linked.select(
        "table_name",
        "row_id",
        "date",
        *PLAYER_KEY,
        "stat",
        "gsis_id",
        "matched_on",
        "respelled",
    )


def _unique_min_by(column: str, order_by: str) -> Column:
    """Aggregate to the value of ``column`` with the minimum ``order_by``, or null if distinct values tie."""
    first = F.min(struct(order_by, column))[column]
    last = F.max(struct(-col(order_by), column))[column]
    return when(first == last, first).alias(column)


def _match_attributes() -> dict[str, Column]:
    """Return the match attributes of a list row or roster entry, most specific first. Missing ones are null."""
    team = nullif(normalize_team(trim("team")), lit(""))
    main_position = nullif(trim(substring_index("position", ",", 1)), lit(""))
    return {
        "team_and_position": concat(team, lit("/"), main_position),
        "position": main_position,
        "team": team,
    }


def _build_lookup_keys(attributes: list[tuple[str, Column]]) -> Column:
    return array(
        *(
            struct(lit(rule).alias("matched_on"), value.alias("trait"))
            for rule, value in attributes
        )
    )


def _build_roster_index(roster: DataFrame) -> DataFrame:
    """Map each name and attribute to a player id, or null if ambiguous. Retired players are only a fallback."""
    attributes = _match_attributes()
    stats = [
        when(attributes["position"].isin(*positions), stat)
        for stat, positions in POSITIONS_BY_STAT.items()
    ]
    lookup_keys = _build_lookup_keys(
        [
            *attributes.items(),
            *(("kind_of_stat", stat) for stat in stats),
            ("name", lit("")),
        ]
    )
    retired = col("status").eqNullSafe("RET").cast("int").alias("retired")
    entries = (
        repartition_for_fanout(roster)
        .select("key", "gsis_id", retired, inline(lookup_keys))
        .filter(isnotnull("trait"))
    )
    return entries.groupBy("key", "matched_on", "trait").agg(
        _unique_min_by("gsis_id", "retired")
    )


def _with_typos_corrected(
    mentions: DataFrame, roster: DataFrame, max_typos: int, max_typo_share: float
) -> DataFrame:
    """Replace each key missing from the roster with its unique closest roster key within the edit distance limits."""
    roster_keys = roster.select(col("key").alias("known")).distinct()
    unmatched = (
        mentions.filter(col("key") != "")
        .groupBy("key")
        .agg(bool_or(isnull("stat")).alias("listed"))
    )
    unmatched = materialize(join_on(unmatched, roster_keys, {"key": "known"}, "anti"))
    candidates = edit_distance_join(unmatched.select("key"), roster_keys, max_typos)
    candidates = candidates.filter(
        col("distance") <= max_typo_share * greatest(length("key"), length("known"))
    )
    corrections = (
        candidates.groupBy("key")
        .agg(_unique_min_by("known", "distance"))
        .join(unmatched, "key")
    )
    # A card name that also appears in the lists is not a typo: the player is just missing from the roster.
    should_correct = isnotnull("known") & (isnull("stat") | ~col("listed"))
    key = when(should_correct, col("known")).otherwise(col("key"))
    joined = join_on(mentions, corrections, ["key"], "left")
    return joined.select(
        *_MENTION_KEY, key.alias("key"), should_correct.alias("respelled")
    )


def _match_mentions(mentions: DataFrame, index: DataFrame) -> DataFrame:
    """Join mentions to the roster index and keep the highest-priority match for each."""
    attributes = _match_attributes()
    is_uncorrected = ~col("respelled")
    lookup_keys = _build_lookup_keys(
        [
            ("team_and_position", attributes["team_and_position"]),
            ("position", when(is_uncorrected, attributes["position"])),
            ("team", when(is_uncorrected, attributes["team"])),
            ("kind_of_stat", lower("stat")),
            ("name", when(is_uncorrected & attributes["position"].isNull(), "")),
        ]
    )
    lookups = mentions.select(
        "*", posexplode(lookup_keys).alias("priority", "question")
    ).select("*", "question.*")
    matches = lookups.join(index, ["key", "matched_on", "trait"]).drop(
        "question", "trait"
    )
    matched_on = when(isnull("gsis_id"), "ambiguous").otherwise(col("matched_on"))
    return (
        first_per_key(matches, _MENTION_KEY, ["priority"])
        .drop("priority")
        .withColumn("matched_on", matched_on)
    )


def _disambiguate_by_baseline(links: DataFrame, baseline: DataFrame) -> DataFrame:
    """Resolve each ambiguous card to the candidate whose mean baseline projection is closest to its line."""
    ambiguous = links.filter(isnull("gsis_id") & isnotnull("stat")).select(
        *_MENTION_KEY, "key"
    )
    same_name_players = (
        links.filter(isnotnull("gsis_id") & isnull("stat"))
        .join(ambiguous.select("key").distinct(), "key")
        .select(*PLAYER_KEY, "key", "gsis_id")
    )
    baseline_means = (
        join_on(baseline, materialize(same_name_players), PLAYER_KEY)
        .unpivot(["key", "gsis_id"], list(STATS), "kind", "text")
        .groupBy("key", "kind", "gsis_id")
        .agg(avg(parse_number("text")).alias("figure"))
    )
    # A name has at most one linked id per team and position, which bounds the number of candidates per card.
    candidates = ambiguous.withColumn("kind", lower("stat")).join(
        baseline_means, ["key", "kind"]
    )
    resolved = (
        candidates.withColumn("miss", F.abs(parse_number("value") - col("figure")))
        .filter(isnotnull("miss"))
        .groupBy(*_MENTION_KEY)
        .agg(_unique_min_by("gsis_id", "miss").alias("nearest_id"))
    )
    return join_on(links, resolved, _MENTION_KEY, "left").select(
        *_MENTION_KEY,
        coalesce("gsis_id", "nearest_id").alias("gsis_id"),
        when(isnotnull("nearest_id"), "projected_figure")
        .otherwise(col("matched_on"))
        .alias("matched_on"),
        "respelled",
    )
