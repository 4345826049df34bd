from collections import defaultdict

import numpy as np
import pytest

from blendrank.football import LEAGUES
from blendrank.operators.kmeans import kmeans_1d
from blendrank.operators.neighbours import nearest_neighbours
from blendrank.queries import draft, sql
from tests import brute_force
from tests.builders import make_baseline_row, make_df, write_tables
from tests.compare import assert_rows_equal, connect_duckdb


def test_kmeans_with_many_groups_ties_and_iteration_limit(spark):
    groups = {
        group: [0.0, 1.0, 1.0, 2.0, 3.0, 3.0 + group % 9] for group in range(1_100)
    } | {-1: [5.0, 5.0]}
    df = make_df(
        spark,
        [(group, value) for group, values in groups.items() for value in values],
        "g INT, x DOUBLE",
    )
    expected = [
        (group, value, *cluster)
        for group, values in groups.items()
        for value, cluster in zip(values, brute_force.kmeans(values, 3, 2))
    ]
    assert_rows_equal(kmeans_1d(df, "x", "g", k=3, max_iterations=2), expected)


def check_neighbour_recall(result_df, vectors: dict, groups: dict, n: int = 5) -> float:
    """Validate the result's structure and distances, and return its recall against an exact search."""
    matrices = {
        group: np.asfortranarray(
            [vectors[key] for key in groups if groups[key] == group]
        )
        for group in set(groups.values())
    }
    neighbours, hits = defaultdict(list), []
    for key, _rank, neighbour, distance in sorted(result_df.collect()):
        assert neighbour != key and groups[neighbour] == groups[key]
        assert distance == pytest.approx(
            np.linalg.norm(vectors[key] - vectors[neighbour])
        )
        neighbours[key].append((distance, neighbour))
    for key, group in groups.items():
        exact_distances = np.sort(
            np.linalg.norm(matrices[group] - vectors[key], axis=1)
        )[1 : n + 1]
        assert neighbours[key] == sorted(set(neighbours[key])) and len(
            neighbours[key]
        ) == len(exact_distances)
        hits += [
            distance <= exact_distances[-1] + 1e-9 for distance, _ in neighbours[key]
        ]
    return np.mean(hits)


def test_neighbour_recall_across_blocks_with_many_duplicate_vectors(spark):
    random_vectors = np.random.default_rng(5).normal(size=(20_000, 3)) * 40
    vectors = dict(enumerate(np.vstack([random_vectors, np.zeros((2_000, 3))])))
    groups = dict.fromkeys(vectors, "many") | {0: "alone", 1: "few", 2: "few", 3: "few"}
    points = [(key, groups[key], list(vector)) for key, vector in vectors.items()]
    df = make_df(spark, points, "id INT, g STRING, v ARRAY<DOUBLE>")
    result_df = nearest_neighbours(df, "id", "v", "g", n=5).select(
        "id", "place", "neighbour", "distance"
    )
    assert check_neighbour_recall(result_df, vectors, groups) > 0.97


def test_similar_players_has_high_recall(spark, large_dir):
    baseline_pdf = (
        connect_duckdb(large_dir).sql(sql.definition("numbered_baseline")).df()
    )
    latest_pdf = baseline_pdf[baseline_pdf.date == baseline_pdf.date.max()].dropna(
        subset=["player", "position", *LEAGUES["l1"]]
    )
    players_pdf = latest_pdf.sort_values(["captured_at", "row_id"]).drop_duplicates(
        "player", keep="last"
    )
    points = players_pdf[list(LEAGUES["l1"])].to_numpy() * np.abs(
        list(LEAGUES["l1"].values())
    )
    result_df = draft.similar_players(spark, large_dir).drop("position")
    vectors = dict(zip(players_pdf.player, points))
    positions = dict(zip(players_pdf.player, players_pdf.position))
    assert check_neighbour_recall(result_df, vectors, positions) > 0.97


def test_similar_players_uses_latest_complete_row_per_player(spark, tmp_path):
    baseline = [
        make_baseline_row("Ann", {"rec_tds": "9"}, on=2),
        make_baseline_row("Ann", {"rec_tds": "0.5"}, on=2, minute=5),
        make_baseline_row("Ann", {"rec_tds": None}, on=2, minute=9),
        make_baseline_row("Bo", {"ints": " 2 "}, on=2),
        make_baseline_row("Alone", on=2, position="K"),
        make_baseline_row("Unplaced", on=2, position=None),
        make_baseline_row(None, on=2),
        make_baseline_row("Gone", on=1),
    ]
    result_df = draft.similar_players(
        spark, write_tables(tmp_path, baseline_raw=baseline * 2)
    )
    assert_rows_equal(
        result_df, [("Ann", 1, "WR", "Bo", 5.0), ("Bo", 1, "WR", "Ann", 5.0)]
    )
