"""Data skew tests: plans that split hot keys must preserve results and distribute rows across tasks."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from blendrank import schemas
from blendrank.football import STARTER_SLOTS, STATS
from blendrank.operators import joins, partitions, ranking
from blendrank.operators.joins import left_join_skewed
from blendrank.operators.partitions import estimate_max_group_size
from blendrank.plans import accuracy, projections, row_audits
from blendrank.queries import sql
from blendrank.queries.catalog import QUERIES
from blendrank.sources.scratch import materialize
from tests import builders as b
from tests.compare import assert_rows_equal


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the skew thresholds so that nearly every key in the test tables is treated as hot."""
    monkeypatch.setattr(joins, "TILE_ROWS", 2)
    monkeypatch.setattr(projections, "MAX_PLAIN_REPEATS", 1)
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 2)


def test_max_group_size_includes_null_keys(spark):
    df = b.make_df(spark, [(None, 1)] * 3 + [("a", 1), ("a", 2)], "name STRING, n INT")
    assert [
        estimate_max_group_size(df, keys) for keys in (["name", "n"], ["n"], [])
    ] == [3, 4, 5]
    assert estimate_max_group_size(df.filter("false"), ["name"]) == 0


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("max_in_plan", [1, 1_000])
def test_skew_join_emits_each_pair_once(spark, monkeypatch, max_in_plan):
    monkeypatch.setattr(partitions, "_MAX_HASHES_IN_PLAN", max_in_plan)
    # (left, right) row counts for each join key.
    sizes = {
        "both": (9, 7),
        "left": (9, 1),
        "right": (1, 9),
        "only left": (9, 0),
        "only right": (0, 9),
        None: (3, 3),
    }
    sizes |= {"few": (1, 1), "alone": (1, 0)}
    left, right = (
        [(key, i // 2) for key, counts in sizes.items() for i in range(counts[side])]
        for side in (0, 1)
    )
    expected = [
        (key, x, y)
        for key, x in left
        for y in [y for right_key, y in right if right_key == key] or [None]
    ]
    input_dfs = b.make_df(spark, left, "key STRING, x INT"), b.make_df(
        spark, right, "key STRING, y INT"
    )
    assert_rows_equal(left_join_skewed(*input_dfs, ["key"]), expected)


@pytest.mark.usefixtures("tiny_limits")
def test_skew_join_splits_any_number_of_hot_keys(spark):
    left_df, right_df = (
        spark.range(1_500 * n).selectExpr("id % 1500 AS key", f"id AS side_{n}")
        for n in (2, 3)
    )
    plain_join_row_counts = []

    def plain_join_spy(left, right, on, how):
        plain_join_row_counts.append(left.count() + right.count())
        return joins.join_on(left, right, on, how)

    assert (
        left_join_skewed(left_df, right_df, ["key"], plain_join=plain_join_spy)
        .distinct()
        .count()
        == 1_500 * 6
    )
    assert plain_join_row_counts == [0]


@pytest.fixture
def plain_session(spark):
    """A session with automatic broadcast joins and AQE (including its skew handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_max_task_row_fraction(df) -> float:
    rows_per_task = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(rows_per_task) / sum(rows_per_task)


def test_median_join_distributes_hot_key_across_tasks(plain_session, monkeypatch):
    max_fractions = []

    def salted_join_spy(*args, **kwargs):
        joined_df = joins.salted_join(*args, **kwargs)
        max_fractions.append(get_max_task_row_fraction(joined_df))
        return joined_df

    monkeypatch.setattr(row_audits, "salted_join", salted_join_spy)
    cards = [b.line("Ann", "Ints", "9" if i else "90") for i in range(2_000)]
    outliers_df = row_audits.outlier_lines(
        b.make_df(plain_session, cards, schemas.PROP_LINES)
    )
    assert_rows_equal(outliers_df.select("line", "median_line"), [(90.0, 9.0)])
    assert len(max_fractions) == 1 and max_fractions[0] < 0.55


@pytest.mark.parametrize(("n_rows", "n_totals"), [(4_000, 3), (3, 8_000)])
def test_actual_points_join_distributes_hot_key_across_tasks(
    plain_session, n_rows, n_totals
):
    key_exprs = ["'Ann' AS player", "'Buf' AS team", "'WR' AS position"]
    score_exprs = [
        "DATE '2025-08-01' AS date",
        "id AS espn_projections_l1",
        "id AS vegas_projections_l1",
    ]
    totals_df = plain_session.range(n_totals).selectExpr(
        "id AS result_id", *key_exprs, *(f"id AS {stat}" for stat in STATS)
    )
    joined_df = accuracy.join_actual_points(
        plain_session.range(n_rows).selectExpr(*key_exprs, *score_exprs), totals_df
    )
    assert (
        joined_df.count() == n_rows * n_totals
        and get_max_task_row_fraction(joined_df) < 0.55
    )


def test_projections_avoid_skew_for_player_with_many_teams(plain_session, monkeypatch):
    max_fractions = []

    def materialize_spy(df):
        max_fractions.append(get_max_task_row_fraction(df))
        return materialize(df)

    for module in (joins, projections):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    key_exprs = [
        "if(id < 9000, 'Ann', STRING(id)) AS player",
        "STRING(id) AS team",
        "'WR' AS position",
    ]
    stat_exprs = [f"'1' AS {stat}" for stat in STATS]
    baseline_df = plain_session.range(10_000, numPartitions=8).selectExpr(
        *key_exprs, "DATE '2025-08-01' AS date", *stat_exprs
    )
    lines_df = b.make_df(
        plain_session, [b.line("Ann", "Ints", "7")], schemas.PROP_LINES
    )
    history_df = projections.build_projections(lines_df, baseline_df)
    assert_rows_equal(
        history_df.groupBy("ints_dk").count(), [(7.0, 9_000), (None, 1_000)]
    )
    assert (
        max_fractions
        and max(*max_fractions, get_max_task_row_fraction(history_df)) < 0.55
    )


def test_reports_avoid_join_fanout_on_hot_key(spark, tmp_path):
    # A player with 50,000 distinct rows would fan out to 2.5 billion history rows.
    n = 50_000
    yards = random.Random(6).sample(range(n), n)
    data_dir = b.write_tables(
        tmp_path,
        baseline_raw=[
            b.make_baseline_row("Ann", {"rec_yards": str(yardage)}) for yardage in yards
        ],
        prop_lines=[b.line("Ann", "Ints", "0")],
        adp_raw=[b.adp_row("Ann", "1")],
        season_results=[
            {"result_id": 1, "player": "Ann", "team": "Buf", "position": "WR"}
            | dict.fromkeys(STATS, 0)
        ],
        league_rules=[
            {"league_id": 1, "league_name": "Made up", "teams": 1}
            | dict.fromkeys(STARTER_SLOTS.values(), 1)
            | {f"w_{stat}": 1.0 for stat in STATS}
        ],
    )
    expected = {
        ("summary_fanout_audit", "n_summary"): n * n,
        ("forecast_accuracy", "n_blend_closer"): n * (n - 1) // 2,
        ("learn_blend_weights", "n_examples"): n * (n - 1),
        ("score_all_leagues", "points"): n - 1,
    }
    for (name, column), value in expected.items():
        assert [row[column] for row in QUERIES[name](spark, data_dir).collect()] == [
            value
        ], name


def test_feed_freshness_repartitions_by_id_count_and_counts_hot_keys(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(row_audits, "IDS_PER_TASK", 100)
    n_tasks = spark.sparkContext.defaultParallelism + 5
    cards = [b.line("Ann", "Ints", "1") for _ in range(100 * (n_tasks - 4))]
    cards += cards[:100] + [b.line("Ann", "Ints", "1", on=3, delay_hours=2)] * 300
    report_df = row_audits.feed_freshness(
        {"cards": b.make_df(spark, cards, schemas.PROP_LINES)}
    )
    report_df.explain()
    assert f"{n_tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_rows_equal(report_df, [("cards", b.day(3), 2, 1, 100 * n_tasks, 399, 300)])
