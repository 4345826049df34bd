"""Test data builders for rows, HTML pages and input tables. All names, values and markup are synthetic."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blendrank import schemas
from blendrank.football import STATS

SCHEMAS = {
    "page_captures": schemas.PAGE_CAPTURES,
    "prop_lines": schemas.PROP_LINES,
    "adp_raw": schemas.ADP_RAW,
    "baseline_raw": schemas.BASELINE_RAW,
    "players": schemas.PLAYERS,
    "season_results": schemas.SEASON_RESULTS,
    "league_rules": schemas.LEAGUE_RULES,
    "pages": schemas.PAGES,
}
CARD_CLASS = "sportsbook-event-accordion__wrapper expanded"

# CSS class fragment and title attribute that identify each cell in the ADP and baseline lists.
_CELLS = {
    "adp": ("sortedAscending adp", "Average pick"),
    "pass_tds": ("stat-td", "TD Pass"),
    "pass_yards": ("stat-yds", "Passing Yards"),
    "ints": ("stat-int", "Interceptions Thrown"),
    "rush_yards": ("stat-yds", "Rushing Yards"),
    "rush_tds": ("stat-td", "TD Rush"),
    "receptions": ("stat-rec", "Each reception"),
    "rec_yards": ("stat-yds", "Receiving Yards"),
    "rec_tds": ("stat-td", "TD Reception"),
    "return_yards": ("stat-yds", "Return Yards"),
}

_id_counter = count(1)


def day(day_of_month: int) -> dt.date:
    return dt.date(2025, 8, day_of_month)


def _make_ingestion_fields(on: int, minute: float = 0, delay_hours: float = 0) -> dict:
    captured_at = dt.datetime(2025, 8, on, 8) + dt.timedelta(minutes=minute)
    return {
        "date": day(on),
        "captured_at": captured_at,
        "loaded_at": captured_at + dt.timedelta(hours=delay_hours),
    }


def line(player, stat, value, on=1, **timing) -> dict:
    return {
        "line_id": next(_id_counter),
        "player": player,
        "stat": stat,
        "value": value,
        **_make_ingestion_fields(on, **timing),
    }


def adp_row(
    player, adp, on=1, team="Buf", position="WR", page_no=1, row_no=0, **timing
) -> dict:
    fields = {"player": player, "team": team, "position": position, "adp": adp}
    return {
        "row_id": next(_id_counter),
        "page_no": page_no,
        "row_no": row_no,
        **fields,
        **_make_ingestion_fields(on, **timing),
    }


def make_baseline_row(
    player, stats: Mapping | None = None, on=1, team="Buf", position="WR", **timing
) -> dict:
    fields = {
        "player": player,
        "team": team,
        "position": position,
        **dict.fromkeys(STATS, "0"),
        **(stats or {}),
    }
    return {
        "row_id": next(_id_counter),
        **fields,
        **_make_ingestion_fields(on, **timing),
    }


def make_roster_entry(
    name, gsis_id, team="BUF", position="WR", status="ACT", **extra_fields
) -> dict:
    return dict(
        display_name=name,
        team_abbr=team,
        position=position,
        gsis_id=gsis_id,
        status=status,
        **extra_fields,
    )


def make_capture(source, html, on=1, page_key=None, page_no=1, **timing) -> dict:
    metadata = {
        "source": source,
        "page_key": page_key or f"page {page_no}",
        "page_no": page_no,
    }
    return {
        "capture_id": next(_id_counter),
        **metadata,
        "html": html,
        **_make_ingestion_fields(on, **timing),
    }


def card(player: str | None, *labels: str, css_class: str = CARD_CLASS) -> str:
    link = "" if player is None else f'<a href="/e/1">{player}</a>'
    cells = "".join(
        f'<div class="sportsbook-outcome-cell__label-line-container">{label}</div>'
        for label in labels
    )
    return f'<div class="{css_class}">{link}{cells}</div>'


def render_list_page(rows: Iterable[Mapping[str, str]]) -> str:
    def render_row(row: Mapping[str, str]) -> str:
        cells = "".join(
            f'<td><div class="jsx-2810852873 table--cell {cell_class} tar sortable" title="{title}">{row[field]}</div>'
            for field, (cell_class, title) in _CELLS.items()
            if field in row
        )
        return (
            f'<tr><td><img src="x"><a class="AnchorLink link clr-link pointer">{row["player"]}</a>'
            f'<span class="playerinfo__playerteam muted">{row.get("team", "Buf")}</span>'
            f'<span class="playerinfo__playerpos ttu">{row.get("position", "WR")}</span>{cells}</tr>'
        )

    return f"<html><body><table>{''.join(map(render_row, rows))}</table></body></html>"


def render_adp_page(n_rows: int = 50) -> str:
    return render_list_page(
        {"player": f"Player {i}", "adp": f"{i // 2 + 1}.5"} for i in range(n_rows)
    )


def render_baseline_page(n_rows: int = 50) -> str:
    rows = (
        {"player": f"Player {i}", **dict.fromkeys(STATS, str(i)), "return_yards": "9"}
        for i in range(n_rows)
    )
    return render_list_page(rows)


def make_arrow_table(rows: Sequence[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Sequence, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, struct_type), struct_type)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
