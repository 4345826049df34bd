"""Tests for column, join, reshape and view operator options and errors not covered by the query tests."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from blendrank.operators import views
from blendrank.operators.columns import blend, cast_columns, lowercase_columns
from blendrank.operators.joins import join_on, join_suffixed, left_join_by_hash
from blendrank.operators.reshape import first_per_key, last_per_key, pivot_unique
from blendrank.plans.row_audits import bad_number_report
from blendrank.sources.quarantine import Quarantine, read_quarantine
from tests.builders import day, make_df
from tests.compare import assert_rows_equal


def test_strict_cast_reports_failing_column_and_lenient_cast_returns_null(spark):
    df = make_df(
        spark,
        [("1.5", "2025-08-01"), ("1e3", "soon"), (None, None)],
        "yards STRING, date STRING",
    )
    column_types = {"yards": "double", "date": "date", "absent": "double"}
    assert_rows_equal(
        cast_columns(df, column_types, strict=False),
        [(1.5, day(1)), (None, None), (None, None)],
    )
    with pytest.raises(ValueError, match="absent"):
        cast_columns(df, column_types)
    with pytest.raises(PySparkException, match="column yards .*1e3"):
        cast_columns(df, {"yards": "double"}).collect()


def test_join_key_hash_collisions_do_not_cause_false_matches(spark):
    # Spark's hash skips nulls, so the first two keys collide.
    left_df = make_df(
        spark,
        [("Ann", None), (None, "Ann"), (None, None)],
        "player STRING, team STRING",
    )
    right_df = make_df(
        spark, [("Ann", None, 1), (None, None, 2)], "player STRING, team STRING, n INT"
    )
    joined_df = left_join_by_hash(left_df, right_df, ["player", "team"], "hash")
    assert joined_df.select("hash").distinct().count() == 2
    assert_rows_equal(
        joined_df.drop("hash"), [("Ann", None, 1), (None, "Ann", None), (None, None, 2)]
    )


def test_strict_number_report_raises_on_invalid_value(spark):
    df = make_df(
        spark,
        [("1", "--", day(1)), (None, "2", day(1))],
        "ints STRING, yards STRING, date DATE",
    )
    assert_rows_equal(bad_number_report({"list": (df, ["ints"])}, strict=True), [])
    with pytest.raises(ValueError, match="list.yards holds '--'"):
        bad_number_report({"list": (df, ["ints", "yards"])}, strict=True)


def test_blend_falls_back_only_on_sentinel_value(spark):
    df = make_df(
        spark, [(-1.0, 5.0), (0.0, 5.0), (None, 5.0)], "x_a DOUBLE, x_b DOUBLE"
    )
    assert_rows_equal(
        blend(df, ["x"], "_a", "_b", sentinel=-1).select("x_a", "x"),
        [(-1.0, 5.0), (0.0, 0.0), (None, None)],
    )


def test_lowercase_columns_preserves_spaces(spark):
    assert lowercase_columns(make_df(spark, [], "`Overall Rank` DOUBLE")).columns == [
        "overall rank"
    ]


def test_join_is_null_safe_and_fans_out_on_duplicate_keys(spark):
    df = make_df(
        spark,
        [(None, 1, "a"), (None, 1, "b"), ("", 1, "c")],
        "name STRING, n INT, v STRING",
    )
    joined_df = join_suffixed(df, df, ["name", "n"], "inner", ("_l", "_r"))
    assert joined_df.columns == ["name", "n", "v_l", "v_r"]
    assert_rows_equal(
        joined_df.select("v_l", "v_r"),
        [("a", "a"), ("a", "b"), ("b", "a"), ("b", "b"), ("c", "c")],
    )


@pytest.mark.parametrize("number_type", ["INT", "BIGINT"])
def test_join_keys_match_by_value_across_column_names_and_types(spark, number_type):
    left_df = make_df(spark, [(1, 0.0), (2, 1.0)], "n INT, x DOUBLE")
    right_df = make_df(
        spark, [(1, -0.0, "found")], f"number {number_type}, y DOUBLE, v STRING"
    )
    assert_rows_equal(
        join_on(left_df, right_df, {"n": "number", "x": "y"}, "left"),
        [(1, 0.0, "found"), (2, 1.0, None)],
    )


def test_pivot_quarantines_conflicts_or_raises_in_strict_mode(spark, tmp_path):
    rows = [
        ("a", "X", 1.0),
        ("a", "X", 1.0),
        ("a", "X", None),
        ("b", "X", 0.0),
        ("b", "X", 2.0),
        ("c", "Other", 1.0),
    ]
    pivot_args = (
        make_df(spark, rows, "key STRING, label STRING, v DOUBLE"),
        ["key"],
        "label",
        "v",
        {"x": "X", "y": "Y"},
    )
    with Quarantine(str(tmp_path / "refused")) as quarantine:
        assert_rows_equal(
            pivot_unique(*pivot_args, quarantine), [("a", 1.0, None), ("b", None, None)]
        )
    (quarantined_row,) = read_quarantine(spark, str(tmp_path / "refused")).collect()
    assert json.loads(quarantined_row.record) == {
        "key": "b",
        "label": "X",
        "low": 0.0,
        "high": 2.0,
    }
    with pytest.raises(PySparkException, match='conflicting values for {"key":"b"}'):
        pivot_unique(*pivot_args, strict=True).count()


def test_deduplication_keeps_entire_first_or_last_row_per_key(spark):
    rows = [("z", None, 1), (None, None, 2), ("b", "k", None), ("a", "k", 5)]
    df = make_df(spark, rows, "v STRING, key STRING, n INT")
    assert_rows_equal(
        first_per_key(df, ["key"], ["n"]), [("z", None, 1), ("b", "k", None)]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["n"]), [(None, None, 2), ("a", "k", 5)]
    )


def test_latest_date_can_skip_unusable_snapshots(spark):
    df = make_df(
        spark,
        [(day(1), True), (day(2), True), (day(3), False)],
        "date DATE, usable BOOLEAN",
    )
    assert views.latest_date(df) == day(3)
    assert views.latest_date(df, col("usable")) == day(2)
    assert views.latest_snapshot(df, lit(False)).isEmpty()


def test_pagination_returns_each_row_once_in_sort_order(spark):
    sorted_rows = [
        ("a", 0.3),
        ("b", 0.1 + 0.2),
        ("b", 0.1 + 0.2),
        (None, 0.3),
        ("c", 0.2),
        ("a", None),
        ("b", None),
    ]
    df = make_df(spark, sorted_rows[::-1], "name STRING, points DOUBLE").repartition(3)
    pages = [
        views.sorted_page(df, ["-points"], page, page_size=2).collect()
        for page in range(1, 6)
    ]
    assert [tuple(row) for page in pages for row in page] == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]
    with pytest.raises(ValueError, match="choose from"):
        views.sorted_page(df, ["-score"])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("WR j.", ["A.J. Ash"]),
        ("ashwr", []),
        ("12.5", ["Ajax Añez"]),
        ("anez", []),
        ("%", []),
    ],
)
def test_search(spark, text, expected):
    board_rows = [("A.J. Ash", "WR", 3.0), ("Ajax Añez", None, 12.5)]
    df = make_df(spark, board_rows, "player STRING, position STRING, adp DOUBLE")
    assert [row.player for row in views.search(df, text).collect()] == expected
