"""Collect, blend, score and rank football forecasts on Spark."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blendrank import schemas
from blendrank.jobs import repairs, runs, status
from blendrank.jobs.backfill import backfill
from blendrank.jobs.compaction import compact
from blendrank.jobs.dashboard_tables import DashboardTables
from blendrank.jobs.export import export_histories, load_from_database
from blendrank.jobs.ingest import read_captures, resume, run_daily_ingest
from blendrank.jobs.mirror import mirror_histories
from blendrank.jobs.refresh import refresh_dashboard
from blendrank.jobs.serve import REQUESTS, StoredDashboard
from blendrank.jobs.verify import MISMATCH_CONDITION, verify
from blendrank.queries.catalog import QUERIES
from blendrank.session import get_session
from blendrank.sources.database import SqlDatabase
from blendrank.sources.roster import read_roster
from blendrank.sources.scratch import materialize_iteration_state
from blendrank.sources.tables import Tables
from blendrank.sources.warehouse import HISTORY_TABLES, Warehouse
from blendrank.streaming import (
    adp_board,
    clean_lines,
    current_scores,
    line_alerts,
    monitors,
    page_ingest,
)
from blendrank.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

# Each streaming job with the schemas of the folders that it watches.
STREAMS = {
    "page-ingest": (page_ingest.start_page_ingest, [schemas.PAGE_CAPTURES]),
    "live-warehouse": (page_ingest.start_live_warehouse, [schemas.PAGE_CAPTURES]),
    "clean-lines": (clean_lines.start_clean_lines, [schemas.PROP_LINES]),
    "current-scores": (
        current_scores.start_current_scores,
        [schemas.PROP_LINES, schemas.BASELINE_RAW],
    ),
    "adp-board": (adp_board.start_adp_board, [schemas.ADP_RAW]),
    "line-alerts": (line_alerts.start_line_alerts, [schemas.PROP_LINES]),
    "capture-monitor": (monitors.start_capture_monitor, [schemas.PROP_LINES]),
    "run-sessions": (monitors.start_run_sessions, [schemas.ADP_RAW]),
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load saved pages into both histories."""
    run_daily_ingest(
        spark, args.captures, args.warehouse, args.dates, args.format, args.replace
    )


def _add_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append collection runs to both histories, also on dates that they hold already."""
    captures = read_captures(spark, args.captures, args.dates, args.format)
    warehouse = Warehouse(spark, args.warehouse)
    if args.run_no:
        runs.add_run(captures, warehouse, args.run_no)
    elif args.format == "html":
        raise SystemExit(
            "files do not say when they were captured, so they need --run-no"
        )
    else:
        runs.ingest_runs(captures, warehouse)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one delivery of pages run by run, and repair the stored runs that its late pages belong to."""
    captures = read_captures(spark, args.captures, args.dates, args.format)
    runs.reconcile(
        captures, Warehouse(spark, args.warehouse), args.run_no, args.replace
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish the loads that were cut off and place held-back pages, from the warehouse alone."""
    resume(Warehouse(spark, args.warehouse), args.dates)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hold every table against what it was made from. Fails if a row is missing, changed or doubled."""
    balances = materialize_iteration_state(
        verify(Warehouse(spark, args.warehouse), args.dates)
    )
    faults = balances.filter(MISMATCH_CONDITION)
    if n_faults := faults.count():
        faults.orderBy(faults["date"].desc(), "table").show(args.rows, truncate=False)
        raise SystemExit(
            f"{n_faults} of {balances.count()} snapshots differ from what they were made from"
        )
    log.info("all %d snapshots agree with what they were made from", balances.count())


def _runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the newest runs of the ledger, with their captures and stored rows."""
    totals = status.run_totals(Warehouse(spark, args.warehouse), args.dates)
    totals.orderBy(totals["date"].desc(), "run_no").show(args.rows, truncate=False)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load both histories from extracted rows."""
    backfill(Tables(spark, args.tables), Warehouse(spark, args.warehouse))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the dates that had second runs or late rows."""
    tables = Tables(spark, args.tables)
    warehouse = Warehouse(spark, args.warehouse)
    replaced = repairs.replace_rerun_snapshots(tables.adp_raw, warehouse)
    restated = repairs.restate_late_projections(
        tables.prop_lines, tables.baseline_raw, warehouse, args.loaded_since
    )
    log.info(
        "replaced %d ADP snapshots and restated %d projection snapshots",
        len(replaced),
        len(restated),
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the newest stored and refused records. Fails if a history lacks one of the given dates."""
    warehouse = Warehouse(spark, args.warehouse)
    for report in (
        status.snapshot_totals(warehouse, args.dates),
        status.quarantine_counts(warehouse, args.dates),
    ):
        report.orderBy(report["date"].desc(), *report.columns).show(
            args.rows, truncate=False
        )
    if missing := status.find_missing_snapshots(warehouse, args.dates or []):
        raise SystemExit(
            "no rows are stored for "
            + ", ".join(f"{name} on {date}" for name, date in missing)
        )


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of replaced snapshots, which are no longer read and may be deleted."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (
        *map(warehouse.history, HISTORY_TABLES),
        runs.RunLedger(warehouse),
        DashboardTables(warehouse),
    ):
        for folder in table.superseded():
            print(folder)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the snapshots that lie in several pieces."""
    for name in HISTORY_TABLES:
        dates = compact(
            Warehouse(spark, args.warehouse).history(name), args.target_mb << 20
        )
        log.info("%s: compacted %d dates", name, len(dates))


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored player summary and directory up to date with the histories and the roster."""
    tables = DashboardTables(Warehouse(spark, args.warehouse))
    if args.batch_no is None:
        tables.update(_roster(spark, args))
    else:
        tables.apply_batch(args.batch_no, new_entries=_roster(spark, args))


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a request of the dashboard from the warehouse."""
    stored = StoredDashboard(Warehouse(spark, args.warehouse), _roster(spark, args))
    _show_or_save(stored.answer(args.request, **args.parameters), args)


def _roster(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return read_roster(spark, args.roster, args.roster_format) if args.roster else None


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard's tables."""
    refresh_dashboard(
        spark, args.warehouse, args.roster, args.output, args.roster_format
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append snapshots of both histories to a SQL database."""
    warehouse = Warehouse(spark, args.warehouse)
    histories = {
        name: warehouse.history(name).read(args.dates) for name in HISTORY_TABLES
    }
    export_histories(spark, histories, _load_database(args.connection))


def _mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy new and changed snapshots to a SQL database, each exactly once."""
    mirror_histories(
        Warehouse(spark, args.warehouse), _load_database(args.connection), args.replace
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load both histories from a SQL database."""
    load_from_database(
        _load_database(args.connection), Warehouse(spark, args.warehouse)
    )


def _load_database(connection_file: str) -> SqlDatabase:
    options = json.loads(Path(connection_file).read_text(encoding="utf-8"))
    return SqlDatabase(options.pop("url"), options)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in its folders."""
    start, inputs = STREAMS[args.job]
    if len(args.inboxes) != len(inputs):
        raise SystemExit(
            f"{args.job} watches {len(inputs)} folder(s), not {len(args.inboxes)}"
        )
    streams = [
        read_parquet_stream(spark, folder, schema)
        for folder, schema in zip(args.inboxes, inputs)
    ]
    start(*streams, args.output, args.interval).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show or save its result."""
    _show_or_save(QUERIES[args.name](spark, args.tables, **args.parameters), args)


def _show_or_save(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blendrank", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        run: Callable[[SparkSession, argparse.Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        return added

    dates = {
        "nargs": "+",
        "type": dt.date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "default: all dates",
    }

    ingest, add_run, reconcile = (
        command(load, "captures", "warehouse")
        for load in (_ingest, _add_run, _reconcile)
    )
    for load in (ingest, reconcile):
        load.add_argument(
            "--replace",
            action="store_true",
            help="parse known pages again, and replace any stored rows",
        )
    for load in (add_run, reconcile):
        load.add_argument(
            "--run-no",
            type=int,
            help="default: tell the runs apart by the pauses between them",
        )
    for load in (ingest, add_run, reconcile):
        load.add_argument("--dates", **dates)
        load.add_argument("--format", choices=["parquet", "html"], default="parquet")

    command(_resume, "warehouse").add_argument("--dates", **dates)

    command(_backfill, "tables", "warehouse")

    repair = command(_repair, "tables", "warehouse")
    repair.add_argument(
        "--loaded-since",
        type=dt.date.fromisoformat,
        help="ignore late rows loaded before this day",
    )

    for check in (
        command(_status, "warehouse"),
        command(_runs, "warehouse"),
        command(_verify, "warehouse"),
    ):
        check.add_argument("--dates", **dates)
        check.add_argument("--rows", type=int, default=20, help="rows to show")

    command(_superseded, "warehouse")

    command(_compact, "warehouse").add_argument(
        "--target-mb", type=int, default=128, help="size of the new files"
    )

    maintain = command(_maintain, "warehouse")
    serve = command(_serve, "warehouse")
    maintain.add_argument(
        "--batch-no",
        type=int,
        help="add the roster's entries to the stored ones, once per number",
    )
    serve.add_argument("request", choices=REQUESTS)
    for view in (maintain, serve):
        view.add_argument(
            "--roster",
            metavar="PATH",
            help="default: the roster that was last given to maintain",
        )
    for view in (maintain, serve, command(_refresh, "warehouse", "roster", "output")):
        view.add_argument(
            "--roster-format", choices=["parquet", "csv"], default="parquet"
        )

    export = command(_export, "warehouse")
    export.add_argument("--dates", **dates)
    mirror = command(_mirror, "warehouse")
    mirror.add_argument(
        "--replace",
        action="store_true",
        help="also replace dates whose rows came from elsewhere",
    )
    for transfer in (export, mirror, command(_import, "warehouse")):
        transfer.add_argument(
            "--connection",
            required=True,
            help="JSON file with the JDBC url, user and password",
        )

    stream = command(_stream, "output")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "inboxes",
        nargs="+",
        help="for current-scores: the cards, then the baseline rows",
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; default: stop when all waiting files are done",
    )

    query = command(_query, "tables")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    for report in (query, serve):
        report.add_argument(
            "--parameters",
            type=json.loads,
            default={},
            help="keyword arguments, as a JSON object",
        )
        report.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        report.add_argument("--rows", type=int, default=20, help="rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<29}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("blendrank").setLevel(logging.INFO)
    args.run(get_session(args.master), args)
