"""Column-level DataFrame transformations that preserve all rows and require no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit, raise_error, when

from blendrank.functions.numbers import parse_number
from blendrank.functions.quoting import literal, quoted


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns in the given order. Unknown columns raise an error that lists the available ones."""
    unknown = [name for name in columns if name not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; choose from {df.columns}")
    return df if list(columns) == df.columns else df.selectExpr(*map(quoted, columns))


def add_constant_columns(df: DataFrame, **values: object) -> DataFrame:
    """Add literal columns, such as the run date."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast columns using a name-to-type mapping. Strings are cast to double only if they are plain numbers.

    In strict mode, an invalid value fails the job with an error naming its column, regardless of ANSI mode.
    Otherwise, invalid values become null and missing columns are skipped.
    """
    source_types = dict(df.dtypes)
    missing = [name for name in types if name not in source_types]
    if strict and missing:
        raise ValueError(f"cannot cast absent columns: {', '.join(missing)}")

    def cast_column(name: str, dtype: str) -> Column:
        col = (
            parse_number(name)
            if (source_types[name], dtype) == ("string", "double")
            else F.col(name).try_cast(dtype)
        )
        if not strict:
            return col
        error_message = concat(
            lit(f"column {name} holds a value that is no {dtype}: "),
            F.col(name).cast("string"),
        )
        return coalesce(col, when(F.col(name).isNotNull(), raise_error(error_message)))

    return df.withColumns(
        {
            name: cast_column(name, dtype)
            for name, dtype in types.items()
            if name in source_types
        }
    )


def fill_missing(
    df: DataFrame, columns: Sequence[str], value: float = 0.0
) -> DataFrame:
    """Replace nulls in the given numeric columns with ``value``."""
    return df.fillna(value, list(columns))


def blend(
    df: DataFrame,
    columns: Sequence[str],
    primary: str,
    fallback: str,
    sentinel: float = 0.0,
) -> DataFrame:
    """Add each column from ``<column><primary>``, using ``<column><fallback>`` where it equals the sentinel.

    Only the sentinel is treated as missing: a null primary value stays null.
    """

    def blend_column(name: str) -> Column:
        primary_col = quoted(name + primary)
        fallback_col = quoted(name + fallback)
        return expr(
            f"if({primary_col} = {literal(float(sentinel))}, {fallback_col}, {primary_col})"
        )

    return df.withColumns({name: blend_column(name) for name in columns})


def add_suffix(df: DataFrame, columns: Sequence[str], suffix: str) -> DataFrame:
    return df.toDF(*(name + suffix if name in columns else name for name in df.columns))


def drop_suffixed(
    df: DataFrame, columns: Sequence[str], suffixes: Sequence[str]
) -> DataFrame:
    return df.drop(*(name + suffix for name in columns for suffix in suffixes))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names, preserving whitespace."""
    return df.toDF(*(name.lower() for name in df.columns))
