"""I/O for the external roster, which is supplied as Parquet or CSV."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from blendrank.schemas import PLAYERS, TEXT, schema

JOIN_COLUMNS = ("display_name", "team_abbr", "position", "gsis_id")

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_roster_csv(roster_df: DataFrame, path: str) -> None:
    """Write all columns as CSV with a header. Nulls are written as empty fields and empty strings as ``""``."""
    roster_df.write.options(**_CSV_OPTIONS).csv(path)


def read_roster(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the four roster columns used in joins, raising an error if any is missing."""
    if file_format == "csv":
        return _read_csv(spark, path).select(*JOIN_COLUMNS)
    if file_format != "parquet":
        raise ValueError(f"a roster is 'parquet' or 'csv', not {file_format!r}")
    _require_join_columns(spark.read.parquet(path).columns, path)
    return spark.read.schema(PLAYERS).parquet(path).select(*JOIN_COLUMNS)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    header = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns
    _require_join_columns(header, path)
    csv_schema = schema(
        **{
            name: PLAYERS[name].dataType if name in PLAYERS.names else TEXT
            for name in header
        }
    )
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=csv_schema,
        multiLine=True,
        mode="FAILFAST",
        # The header above comes from a single file, so have Spark validate every file's header.
        enforceSchema=False,
        # The default nullValue would also read "" as null, so use a sentinel that appears in no file.
        nullValue=uuid.uuid4().hex,
    )


def _require_join_columns(columns: list[str], path: str) -> None:
    missing = [name for name in JOIN_COLUMNS if name not in columns]
    if missing:
        raise ValueError(f"the roster at {path} lacks {', '.join(missing)}")
