"""Non-Spark reference for collection runs: sessionize captures in Python, then build each run separately with SQL."""

import datetime as dt
from pathlib import Path

from blendrank.queries import sql
from tests import brute_force
from tests.builders import write_tables
from tests.compare import connect_duckdb


def group_pages_by_run(captures: list[dict]) -> dict[tuple[dt.date, int], list[dict]]:
    runs, latest_run_by_date = {}, {}
    for page in sorted(
        {page["capture_id"]: page for page in captures}.values(),
        key=lambda page: page["captured_at"],
    ):
        run_no, last_captured_at = latest_run_by_date.get(
            page["date"], (0, dt.datetime.min)
        )
        run_no += page["captured_at"] - last_captured_at > dt.timedelta(hours=2)
        latest_run_by_date[page["date"]] = run_no, page["captured_at"]
        runs.setdefault((page["date"], run_no), []).append(page)
    return runs


def build_run_histories(captures: list[dict], data_dir: Path) -> dict[str, list[dict]]:
    """Build the ADP and projections histories, adding ``run_no`` to each row."""
    histories = {"adp": [], "projections": []}
    for (_, run_no), pages in group_pages_by_run(captures).items():
        with connect_duckdb(
            write_tables(data_dir, **brute_force.extract_tables(pages))
        ) as connection:
            for name, rows in histories.items():
                result = connection.sql(sql.definition(f"build_{name}"))
                rows += [
                    dict(zip(result.columns, row), run_no=run_no)
                    for row in result.fetchall()
                ]
    return histories


def compute_run_totals(
    captures: list[dict], histories: dict[str, list[dict]]
) -> list[tuple]:
    totals = []
    for run_key, pages in group_pages_by_run(captures).items():
        metrics = [
            [
                row[column]
                for row in histories[name]
                if (row["date"], row["run_no"]) == run_key
            ]
            for name, column in (
                ("adp", "position_rank"),
                ("projections", "vegas_projections_l1"),
            )
        ]
        non_null_metrics = (
            [value for value in values if value is not None] for values in metrics
        )
        duration_seconds = (
            pages[-1]["captured_at"] - pages[0]["captured_at"]
        ) // dt.timedelta(seconds=1)
        totals.append(
            (
                *run_key,
                len(pages),
                duration_seconds,
                *map(len, metrics),
                *(sum(metric) if metric else None for metric in non_null_metrics),
            )
        )
    return totals
