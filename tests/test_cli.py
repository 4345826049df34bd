import json

import pytest

from blendrank.cli import main
from blendrank.queries.catalog import QUERIES
from blendrank.sources.tables import Tables
from blendrank.streaming.monitors import get_runs_table
from tests import builders as b
from tests.compare import assert_rows_equal


def run(command: str, *args: object) -> None:
    main([*command.split(), *map(str, args)])


def test_list_prints_every_query(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_accepts_parameters_and_saves_result(spark, tmp_path):
    data_dir = b.write_tables(
        tmp_path, adp_raw=[b.adp_row("Ann", "2"), b.adp_row("Bo", "1")]
    )
    parameters = json.dumps({"columns": ["player", "overall_rank"]})
    run(
        "query adp_board",
        "--tables",
        data_dir,
        "--parameters",
        parameters,
        "--save",
        tmp_path / "result",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")), [("Ann", 2.0), ("Bo", 1.0)]
    )


def test_query_accepts_json_selectors(spark, tmp_path):
    data_dir = b.write_tables(
        tmp_path,
        pages=[{"page_id": 1, "html": "<p class='x y'><b>1</b><b title=T>2</b></p>"}],
    )
    layout = {
        "card": {"tag": "p", "css_class": "y"},
        "fields": {"figure": {"tag": "b", "title": "T"}},
    }
    options = (
        "--tables",
        data_dir,
        "--parameters",
        json.dumps({"layout": layout}),
        "--save",
        tmp_path / "result",
    )
    run("query extract_cards_by_selector", *options)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), [(1, 0, "2")])


def test_reconcile_maintain_and_serve_end_to_end(spark, tmp_path, capsys):
    inputs = {
        "page_captures": [b.make_capture("adp", b.render_adp_page())],
        "players": [b.make_roster_entry("Player 3", "ID-3")],
    }
    tables = Tables(spark, b.write_tables(tmp_path, **inputs))
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    run("reconcile", "--captures", tables.path("page_captures"), *warehouse_args)
    run("runs", *warehouse_args)
    assert f"|{b.day(1)}|1|1|0|50|0|1275.0|NULL|" in capsys.readouterr().out.replace(
        " ", ""
    )
    run(
        "maintain", "--roster", tables.path("players"), "--batch-no", 1, *warehouse_args
    )
    lookup_args = (
        "--parameters",
        json.dumps({"players": ["Player 3"]}),
        "--save",
        tmp_path / "ids",
    )
    run("serve lookup_player_ids", *lookup_args, *warehouse_args)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "ids")), [("Player 3", 1, "ID-3")]
    )


def test_status_fails_for_date_with_all_source_pages_rejected(spark, tmp_path, capsys):
    pages = [
        b.make_capture("adp", b.render_adp_page()),
        b.make_capture("baseline", "<h1>New look"),
    ]
    captures_path = Tables(spark, b.write_tables(tmp_path, page_captures=pages)).path(
        "page_captures"
    )
    run("ingest", "--captures", captures_path, "--warehouse", tmp_path / "warehouse")
    with pytest.raises(
        SystemExit, match=f"^no rows are stored for projections on {b.day(1)}$"
    ):
        run("status", "--warehouse", tmp_path / "warehouse", "--dates", b.day(1))
    assert "short page: 0 matches of player" in capsys.readouterr().out


def test_stream_stops_after_processing_available_files(spark, awkward_dir, tmp_path):
    adp_df = Tables(spark, awkward_dir).adp_raw
    adp_df.write.parquet(str(tmp_path / "inbox"))
    run("stream run-sessions", tmp_path / "inbox", "--output", tmp_path / "live")
    assert (
        sum(
            row.n_rows
            for row in get_runs_table(spark, str(tmp_path / "live")).read().collect()
        )
        == adp_df.count()
    )
