"""Test that table writes use few shuffles and produce the same rows as the unoptimized joins."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from blendrank import schemas
from blendrank.jobs.backfill import backfill
from blendrank.jobs.dashboard_tables import DashboardTables
from blendrank.jobs.refresh import publish_dashboard
from blendrank.plans import stored_summary
from blendrank.plans.dashboard import player_summary
from blendrank.plans.identity import roster_entries
from blendrank.sources.tables import Tables
from blendrank.sources.warehouse import Warehouse
from blendrank.streaming import line_alerts
from blendrank.streaming.runner import read_parquet_stream
from tests import builders as b
from tests.compare import assert_rows_equal


@pytest.fixture
def shuffles(monkeypatch):
    """Return a function that lists the number of shuffles in the physical plan of each write to a table so far."""
    original_parquet = DataFrameWriter.parquet
    counts = defaultdict(list)

    def spy_parquet(writer, path, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        counts[path].append(len(re.findall(r"\bExchange ", plan)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return lambda table: [
        count for path in counts if table in path.split("/") for count in counts[path]
    ]


@pytest.fixture(scope="module")
def stored(spark, awkward_dir, tmp_path_factory):
    """Return the ADP history, projections history and roster, with some scores made inconsistent with their stats."""
    tables = Tables(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    backfill(tables, warehouse)
    altered_score = expr(
        "CASE pmod(hash(player, date), 4) WHEN 0 THEN 7.25D WHEN 1 THEN NULL ELSE espn_projections_l1 END"
    )
    return (
        warehouse.adp.read(),
        warehouse.projections.read().withColumn("espn_projections_l1", altered_score),
        tables.players,
    )


def make_list_df(spark, schema, *days: int):
    rows = [
        {
            "index": 0,
            "player": "Ann",
            "team": "Buf",
            "position": "WR",
            "date": b.day(on),
        }
        for on in days
    ]
    return b.make_df(spark, rows, schema)


@pytest.mark.parametrize("crowd_rows", [2, 100_000])
def test_summary_by_name_matches_unoptimized_joins(stored, monkeypatch, crowd_rows):
    monkeypatch.setattr(stored_summary, "MIN_CROWD_ROWS", crowd_rows)
    monkeypatch.setattr(stored_summary, "MAX_CROWD_ROWS", crowd_rows)
    summary_df = stored_summary.summary_by_name(
        *stored[:2], roster_entries(stored[2])
    ).drop("was_listed")
    expected_df = player_summary(*stored)
    assert summary_df.dtypes == expected_df.dtypes
    assert_rows_equal(summary_df, expected_df.collect())


def test_apply_batch_shuffles_summary_once(spark, tmp_path, shuffles):
    tables = DashboardTables(Warehouse(spark, str(tmp_path)))
    snapshots = (
        make_list_df(spark, schema, 1, 2)
        for schema in (schemas.ADP_HISTORY, schemas.PROJECTIONS_HISTORY)
    )
    tables.apply_batch(
        1,
        *snapshots,
        b.make_df(spark, [b.make_roster_entry("Ann", "1")], schemas.PLAYERS),
        arranged=True,
    )
    assert (shuffles("nfl_adp"), shuffles("nfl_projections"), shuffles("summary")) == (
        [0],
        [0],
        [1],
    )
    assert_rows_equal(
        tables.summary().select("date", "gsis_id"), [(b.day(1), "1"), (b.day(2), "1")]
    )


def test_directory_uses_next_row_when_first_is_removed_before_publish(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adp.append(make_list_df(spark, schemas.ADP_HISTORY, 1, 2))
    with monkeypatch.context() as patch:
        patch.setattr(DashboardTables, "_publish_directory", lambda tables: None)
        DashboardTables(warehouse).update()
    warehouse.adp.replace(make_list_df(spark, schemas.ADP_HISTORY), [b.day(1)])
    DashboardTables(warehouse).update()
    assert_rows_equal(
        DashboardTables(warehouse).player_directory().select("player", "date"),
        [("Ann", b.day(2))],
    )


def test_backfill_writes_histories_without_extra_shuffle(spark, tmp_path, shuffles):
    rows_by_table = {
        "adp_raw": [b.adp_row("Ann", "1")],
        "baseline_raw": [b.make_baseline_row("Ann")],
    }
    tables = Tables(
        spark,
        b.write_tables(
            tmp_path, prop_lines=[b.line("Ann", "Ints", "3")], **rows_by_table
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    backfill(tables, warehouse)
    assert (shuffles("nfl_adp"), shuffles("nfl_projections")) == ([1], [2])
    assert_rows_equal(
        warehouse.projections.read().select("player", "ints_dk"), [("Ann", 3.0)]
    )


def test_refresh_shuffles_summary_once(stored, tmp_path, shuffles):
    published_tables = publish_dashboard(*stored, str(tmp_path))
    assert shuffles("player_summary") == [1]
    assert_rows_equal(
        published_tables["player_summary"].read(), player_summary(*stored).collect()
    )


def test_line_alerts_shuffle_micro_batch_and_stored_lines_once_each(
    spark, tmp_path, shuffles
):
    (tmp_path / "inbox").mkdir()
    latest_lines = [
        b.line("Ann", "Ints", "10"),
        b.line("Ann", "Ints", "20", on=2, minute=5),
    ]
    for batch_id, lines in enumerate(
        [latest_lines, [b.line("Ann", "Ints", "30", on=2), *latest_lines[:1]]]
    ):
        pq.write_table(
            b.make_arrow_table(lines, schemas.PROP_LINES),
            tmp_path / "inbox" / f"{batch_id}.parquet",
        )
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), schemas.PROP_LINES, 1
    )
    output_path = str(tmp_path / "output")
    line_alerts.start_line_alerts(stream_df, output_path).awaitTermination()
    # The second shuffle only repartitions the alerts by date.
    assert (shuffles("daily_lines"), shuffles("line_move_alerts")) == ([1, 1], [2, 2])
    assert_rows_equal(
        line_alerts.get_alerts_table(spark, output_path).read(),
        [("Ann", "Ints", b.day(2), 20.0, b.day(1), 10.0)],
    )
