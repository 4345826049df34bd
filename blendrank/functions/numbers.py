"""Validate and parse numbers in scraped text.

A valid number is an optional sign and ASCII digits with at most one decimal point, optionally surrounded by Unicode
whitespace. Spark's cast is more lenient (it accepts ``NaN``, ``1e3`` and ``1d``), so strings are validated first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    when,
)

from blendrank.functions.quoting import literal, quoted

_NUMBER = r"\s*+[+-]?+(?>[0-9]++\.?+[0-9]*+|\.[0-9]++)\s*+"


def _matches_numbers_sql(expr: str, n: int = 1) -> str:
    """Build a SQL predicate that checks whether ``expr`` is exactly ``n`` semicolon-separated numbers."""
    return rf"{expr} RLIKE r'(?U)\A{';'.join([_NUMBER] * n)}\z'"


def is_number(column: str) -> Column:
    """Check whether the string is a valid number. Returns null for null input."""
    return F.expr(_matches_numbers_sql(quoted(column)))


def has_invalid_number(*columns: str) -> Column:
    """Check whether any column is non-null and non-numeric, using a single regex match. Never returns null."""
    exprs = ", ".join(f"coalesce({quoted(column)}, '0')" for column in columns)
    return F.expr(
        "NOT "
        + _matches_numbers_sql(
            f"concat_ws(';', {exprs})" if len(columns) > 1 else exprs, len(columns)
        )
    )


def invalid_number_reason(columns: Sequence[str]) -> Column:
    """Return an error message naming the first non-null, non-numeric column, or null if there is none."""
    cases = [
        f"WHEN NOT {_matches_numbers_sql(quoted(name))} THEN {literal(f'{name} is not a number')}"
        for name in columns
    ]
    return when(has_invalid_number(*columns), F.expr(f"CASE {' '.join(cases)} END"))


def cast_number(column: str) -> Column:
    """Cast a string that is already known to be numeric or null to a double.

    The plain cast handles everything except numbers padded with non-ASCII whitespace, so the regex fallback rarely runs.
    """
    return F.expr(_cast_number_sql(quoted(column)))


def parse_number(column: str) -> Column:
    """Parse the string as a double, returning null if it is not a valid number."""
    return F.expr(
        f"if({_matches_numbers_sql(quoted(column))}, {_cast_number_sql(quoted(column))}, NULL)"
    )


def _cast_number_sql(expr: str) -> str:
    return f"coalesce(try_cast({expr} AS DOUBLE), try_cast(regexp_extract({expr}, '[-+.0-9]+', 0) AS DOUBLE))"


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimal places, so that sums differing only by floating-point error compare as equal."""
    return F.round(value, 6)


def correlation(x: str, y: str) -> Column:
    """Compute Pearson's r as an aggregate.

    Returns null if either column is constant, a case where Spark's ``corr`` fails in ANSI mode.
    """
    paired_x = when(isnotnull(y), col(x))
    paired_y = when(isnotnull(x), col(y))
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    return when(both_vary, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))
