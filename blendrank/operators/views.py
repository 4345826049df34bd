"""Dashboard query helpers: latest snapshot, entity lookup, text search and pagination."""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    lit,
    when,
)

from blendrank.functions.dates import is_in_dates
from blendrank.functions.numbers import round_for_comparison
from blendrank.functions.text import matches_words
from blendrank.operators.columns import select_columns


def snapshot_dates(df: DataFrame) -> list[dt.date]:
    """Return the distinct dates in ascending order. Safe to collect, as there is at most one value per day."""
    return sorted(
        row.date
        for row in df.select("date").filter(isnotnull("date")).distinct().collect()
    )


def filter_dates(df: DataFrame, dates: Collection[dt.date | None]) -> DataFrame:
    """Filter to the given dates. Literals allow partition pruning and predicate pushdown to row groups."""
    return df.filter(is_in_dates(dates))


def latest_date(df: DataFrame, usable: Column | None = None) -> dt.date | None:
    """Return the latest date, optionally among rows matching ``usable``, or None if there is none.

    The latest snapshot almost always has a matching row, so it is checked before filtering the full history.
    """
    max_date = df.agg(F.max("date")).first()[0]
    if usable is None or not filter_dates(df, [max_date]).filter(usable).isEmpty():
        return max_date
    return latest_date(df.filter(usable))


def latest_snapshot(df: DataFrame, usable: Column | None = None) -> DataFrame:
    """Return all rows for the table's :func:`latest_date`. Entities absent on that date are not included."""
    return filter_dates(df, [latest_date(df, usable)])


def filter_entity(
    df: DataFrame, key: str, value: object, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from the rows where ``key`` equals ``value``."""
    return select_columns(df.filter(col(key) == lit(value)), columns)


def head_per_page(df: DataFrame, pages: int, rows_per_page: int) -> DataFrame:
    """Return the first ``rows_per_page`` rows of each of the first ``pages`` pages, by source position."""
    return df.filter(
        col("page_no").between(1, pages) & col("row_no").between(0, rows_per_page - 1)
    )


def search(
    df: DataFrame, query: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return rows containing every word of ``query``, ignoring case. Searches all columns by default."""
    return df.filter(matches_words(query, columns or df.columns))


def search_many(
    df: DataFrame, queries: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Run several searches in one scan. Returns one row per query and match, with the query in ``search_text``."""
    matches = array(*(when(matches_words(query, columns), query) for query in queries))
    return df.select(explode(array_compact(matches)).alias("search_text"), "*")


def sorted_page(
    df: DataFrame, order_by: Sequence[str], page: int = 1, page_size: int = 10
) -> DataFrame:
    """Return one page of sorted rows, with the 1-based overall row number in ``place``.

    A leading ``-`` sorts a column in descending order. Nulls come last, doubles are compared to six decimals and
    the remaining columns break ties, so that pages never overlap. Each task keeps only its top N rows.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    types = dict(df.dtypes)
    descending = {key.removeprefix("-"): key.startswith("-") for key in order_by}
    select_columns(df, list(descending))

    def sort_key(name: str) -> Column:
        key = round_for_comparison(name) if types[name] == "double" else col(name)
        return key.desc_nulls_last() if descending.get(name) else key.asc_nulls_last()

    order = [
        *map(sort_key, dict.fromkeys([*descending, *types])),
        *(name for name in types if types[name] == "double"),
    ]
    offset = (page - 1) * page_size
    page_rows = df.orderBy(*order).offset(offset).limit(page_size)
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long") + offset
    return page_rows.select(row_number.alias("place"), "*")
