"""Schema definitions for the input and history tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from blendrank.football import PLAYER_KEY, LEAGUES, STARTER_SLOTS, STATS

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``base`` with ``columns`` appended."""
    return StructType([*base, *schema(**columns)])


_IDENTITY = dict.fromkeys(PLAYER_KEY, TEXT)
_INGESTION_FIELDS = {"date": DATE, "captured_at": TIMESTAMP, "loaded_at": TIMESTAMP}

PAGE_CAPTURES = schema(
    capture_id=LONG,
    source=TEXT,
    page_key=TEXT,
    page_no=INT,
    html=TEXT,
    **_INGESTION_FIELDS,
)
PROP_LINES = schema(
    line_id=LONG, player=TEXT, stat=TEXT, value=TEXT, **_INGESTION_FIELDS
)
ADP_RAW = schema(
    row_id=LONG, page_no=INT, row_no=INT, **_IDENTITY, adp=TEXT, **_INGESTION_FIELDS
)
BASELINE_RAW = schema(
    row_id=LONG, **_IDENTITY, **dict.fromkeys(STATS, TEXT), **_INGESTION_FIELDS
)
PLAYERS = schema(
    display_name=TEXT,
    team_abbr=TEXT,
    position=TEXT,
    gsis_id=TEXT,
    status=TEXT,
    birth_date=DATE,
    bio=TEXT,
    updated_at=TIMESTAMP,
)
SEASON_RESULTS = schema(
    result_id=LONG, **_IDENTITY, games=INT, **dict.fromkeys(STATS, INT)
)
LEAGUE_RULES = schema(
    league_id=LONG,
    league_name=TEXT,
    teams=INT,
    **dict.fromkeys(STARTER_SLOTS.values(), INT),
    **{f"w_{stat}": DOUBLE for stat in STATS},
)
PAGES = schema(page_id=LONG, url=TEXT, html=TEXT)

ADP_HISTORY = schema(
    index=LONG,
    **_IDENTITY,
    adp=DOUBLE,
    date=DATE,
    position_rank=DOUBLE,
    overall_rank=DOUBLE,
)

# Column order of the blended stats in the projections history table.
_BLENDED_STATS = (
    "pass_tds",
    "pass_yards",
    "ints",
    "rec_tds",
    "rec_yards",
    "receptions",
    "rush_tds",
    "rush_yards",
)


def build_projections_history_schema(
    leagues: Iterable[str] = tuple(LEAGUES),
) -> StructType:
    """Build a schema of baseline stats (``_espn``) and scores, then blended stats (``_dk``) and scores (``vegas_``)."""
    return schema(
        **_IDENTITY,
        **{f"{stat}_espn": DOUBLE for stat in STATS},
        date=DATE,
        **{f"espn_projections_{league}": DOUBLE for league in leagues},
        **{f"{stat}_dk": DOUBLE for stat in _BLENDED_STATS},
        **{f"vegas_projections_{league}": DOUBLE for league in leagues},
    )


PROJECTIONS_HISTORY = build_projections_history_schema()

PLAYER_SUMMARY = extend_schema(
    ADP_HISTORY,
    **{
        name: DOUBLE
        for name in PROJECTIONS_HISTORY.names
        if name not in ADP_HISTORY.names
    },
    gsis_id=TEXT,
)

# Capture columns followed by run columns. ``is_numbered`` is true if the caller supplied the run number.
RUN_LEDGER = schema(
    capture_id=LONG,
    source=TEXT,
    date=DATE,
    captured_at=TIMESTAMP,
    run_id=LONG,
    run_no=INT,
    is_numbered=BOOLEAN,
    first=TIMESTAMP,
    last=TIMESTAMP,
)
