"""Test snapshot tables, versioned tables, the quarantine and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull, lit, raise_error, when

from blendrank.concurrency import run_concurrently
from blendrank.schemas import DATE, INT, TEXT, schema
from blendrank.sources import files
from blendrank.sources.history import History
from blendrank.sources.quarantine import Quarantine, read_quarantine, filter_valid_rows
from blendrank.sources.scratch import (
    materialize,
    materialize_iteration_state,
    get_shared_folder,
    short_lived_tables,
)
from blendrank.sources.versioned import VersionedTable
from tests.builders import day, make_df
from tests.compare import assert_rows_equal

SNAPSHOT_SCHEMA = schema(player=TEXT, date=DATE, place=INT)
ROWS = [("a", day(1), 1), ("a", day(2), 1), (None, day(2), 2), ("a", day(3), 1)]


def inject_task_failure(df):
    return df.withColumn("place", raise_error(lit("task lost")).cast("int"))


@pytest.fixture
def history(spark, tmp_path):
    return History(spark, str(tmp_path / "history"), SNAPSHOT_SCHEMA)


def test_append_creates_table_and_preserves_duplicates(spark, history):
    assert history.read().schema == SNAPSHOT_SCHEMA and history.read().isEmpty()
    history.append(make_df(spark, ROWS, SNAPSHOT_SCHEMA))
    initial_files = set(history.read().inputFiles())
    history.append(make_df(spark, ROWS[-1:], SNAPSHOT_SCHEMA))
    assert_rows_equal(history.read(), ROWS + ROWS[-1:])
    assert_rows_equal(history.read([day(2)]), ROWS[1:3])
    assert initial_files < set(history.read().inputFiles())


@pytest.mark.parametrize(
    "new_rows", [[("b", day(2), 9), ("b", day(4), 9)], []], ids=["some rows", "no rows"]
)
def test_replace_overwrites_or_clears_only_target_partitions(spark, history, new_rows):
    history.append(make_df(spark, ROWS, SNAPSHOT_SCHEMA))
    (unaffected_file,) = [
        path for path in history.read().inputFiles() if str(day(1)) in path
    ]
    history.replace(
        materialize(make_df(spark, [*new_rows, ("b", day(1), 9)], SNAPSHOT_SCHEMA)),
        [day(2), day(3), day(4)],
    )
    assert_rows_equal(history.read(), ROWS[:1] + new_rows)
    assert unaffected_file in history.read().inputFiles()
    assert history.dates() == [row[1] for row in ROWS[:1] + new_rows]
    history.append(make_df(spark, ROWS[-1:], SNAPSHOT_SCHEMA))
    assert_rows_equal(history.read([day(3)]), ROWS[-1:])
    assert history.read([]).isEmpty()


def test_failed_replace_preserves_existing_snapshots(spark, history):
    history.append(make_df(spark, ROWS, SNAPSHOT_SCHEMA))
    with pytest.raises(Exception, match="task lost"):
        history.replace(inject_task_failure(history.read()), [day(2)])
    assert_rows_equal(history.read(), ROWS)


def test_write_without_commit_marker_is_not_visible(spark, history, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "touch", raise_connection_error)
        history.append(make_df(spark, ROWS, SNAPSHOT_SCHEMA), batch_id=0)
    assert history.dates() == [] and history.read().isEmpty()
    for _ in range(2):
        history.append(make_df(spark, ROWS, SNAPSHOT_SCHEMA), batch_id=0)
    assert_rows_equal(history.read(), ROWS)


def test_replace_does_not_delete_files_from_earlier_runs(spark, history):
    History(spark, history.path, SNAPSHOT_SCHEMA).append(
        make_df(spark, ROWS[:1], SNAPSHOT_SCHEMA)
    )
    (existing_file,) = history.read().inputFiles()
    for place in range(4):
        history.replace(make_df(spark, [("b", day(1), place)], SNAPSHOT_SCHEMA))
    assert_rows_equal(history.read(), [("b", day(1), 3)])
    assert files.exists(spark, existing_file)
    assert_rows_equal(
        spark.read.parquet(*history.superseded()).select("player", "place"),
        [("a", 1), ("b", 2)],
    )


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SNAPSHOT_SCHEMA)
    assert table.read().isEmpty()
    table.publish(make_df(spark, ROWS, SNAPSHOT_SCHEMA))
    with pytest.raises(Exception, match="task lost"):
        table.publish(inject_task_failure(table.read()))
    assert_rows_equal(table.read(), ROWS)
    table.publish(table.read().filter("place = 2"))
    assert_rows_equal(
        VersionedTable(spark, str(tmp_path), SNAPSHOT_SCHEMA).read(), ROWS[2:3]
    )


def test_publish_skips_current_and_older_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SNAPSHOT_SCHEMA)
    for version, rows in ((10, ROWS), (10, []), (9, [])):
        table.publish(make_df(spark, rows, SNAPSHOT_SCHEMA), version)
    assert table.version() == 10
    assert_rows_equal(table.read(), ROWS)


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    df = make_df(spark, ROWS, SNAPSHOT_SCHEMA)
    VersionedTable(spark, str(tmp_path), SNAPSHOT_SCHEMA).publish(df)
    reopened_table = VersionedTable(
        spark, str(tmp_path), SNAPSHOT_SCHEMA, versions_kept=2
    )
    for _ in range(4):
        reopened_table.publish(df)
    assert sorted(
        int(folder.name[1:].split("-")[0]) for folder in tmp_path.iterdir()
    ) == [0, 3, 4]


def test_rerun_does_not_duplicate_quarantined_rows(spark, tmp_path):
    path = str(tmp_path / "refused")
    for run in ("monday", "monday", "tuesday"):
        with Quarantine(path, run) as quarantine:
            valid_df = filter_valid_rows(
                make_df(spark, ROWS, SNAPSHOT_SCHEMA),
                "row",
                when(isnull("player"), "no name"),
                quarantine,
            )
    assert valid_df.count() == 3
    expected = [("monday", "no name", day(2)), ("tuesday", "no name", day(2))]
    assert_rows_equal(
        read_quarantine(spark, path).select("run", "reason", "date"), expected
    )
    with Quarantine(path, "monday") as quarantine:
        filter_valid_rows(
            valid_df, "row", when(isnull("player"), "no name"), quarantine
        )
    assert_rows_equal(
        read_quarantine(spark, path).select("run", "reason", "date"), expected[1:]
    )


def test_iteration_state_above_row_limit_is_written_to_shared_folder(spark):
    small_df, large_df = (
        materialize_iteration_state(spark.range(n), max_local_rows=5) for n in (5, 6)
    )
    assert (small_df.count(), large_df.count()) == (5, 6)
    assert not small_df.inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in large_df.inputFiles()[0]


def test_short_lived_tables_are_deleted_on_context_exit(spark):
    def write_scratch_file() -> str:
        return materialize(spark.range(1)).inputFiles()[0]

    with short_lived_tables():
        scoped_files = run_concurrently(spark, write_scratch_file, write_scratch_file)
    assert [
        files.exists(spark, path) for path in (*scoped_files, write_scratch_file())
    ] == [False, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
