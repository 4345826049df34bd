"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from blendrank.plans.captures import parse_captures
from blendrank.plans.dashboard import board
from blendrank.plans.projections import projection_counts
from blendrank.queries.catalog import QUERIES
from blendrank.sources.tables import Tables
from tests.builders import adp_row, make_baseline_row, line, write_tables
from tests.compare import assert_rows_equal


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "name",
    [
        "player_summary",
        "best_available_by_pick",
        "carry_forward_lines",
        "suggest_name_matches",
        "capture_completeness",
    ],
)
def test_joins_are_equi_joins(spark, small_dir, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        plan_of(QUERIES[name](spark, small_dir)),
    )


def test_board_pushes_down_date_filter_to_every_scan(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["projections_board"](spark, small_dir))
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == 2 and all(
        "EqualTo(date," in filters for filters in pushed_filters
    )
    assert "loaded_at" not in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize(("name", "n_joins", "n_shuffles"), [("player_summary", 2, 6)])
def test_duplicate_rows_are_paired_without_extra_shuffle(
    spark, small_dir, plan_of, name, n_joins, n_shuffles
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert (plan.count(") SortMergeJoin"), plan.count(") Exchange")) == (
        n_joins,
        n_shuffles,
    )
    assert re.search(
        r"Window.*\n.*Sort.*\n.*Project.*\n.*SortMergeJoin LeftOuter", plan
    )


def test_stored_board_prunes_to_one_partition(spark, small_dir, plan_of):
    assert re.search(
        r"PartitionFilters: .*date#\d+ = 2025",
        plan_of(board(QUERIES["scan_history"](spark, small_dir))),
    )


def test_html_is_not_shuffled_when_scan_has_enough_splits(
    spark, small_dir, tmp_path, plan_of
):
    captures_df = Tables(spark, small_dir).page_captures
    n_files = spark.sparkContext.defaultParallelism * 2
    captures_df.repartition(n_files).write.parquet(
        str(tmp_path / "page_captures.parquet")
    )
    plan = plan_of(parse_captures(Tables(spark, str(tmp_path)).page_captures))
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert "html" not in shuffle_input and len(re.findall(r"\) MapInArrow", plan)) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        QUERIES["best_available_by_pick"](spark, small_dir)
    )


def test_duplicate_keys_are_counted_without_join_explosion(spark, tmp_path):
    rows_by_table = {
        "baseline_raw": [make_baseline_row("Ann")] * 100_000,
        "prop_lines": [line("Ann", "Ints", "1")],
    }
    tables = Tables(spark, write_tables(tmp_path, **rows_by_table))
    assert_rows_equal(
        projection_counts(tables.prop_lines, tables.baseline_raw).select(
            "n_projections"
        ),
        [(10**10,)],
    )
    assert_rows_equal(
        QUERIES["draft_sheet"](spark, tables.folder).select("points_l1"), [(-2.0,)]
    )
