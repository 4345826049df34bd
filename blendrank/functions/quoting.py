"""Quote identifiers and literals for use in SQL expressions.

Expressions that repeat for every stat are built as SQL strings. This takes one JVM call instead of one per
operator, which would add about half a second of planning time for every wide table.
"""

from collections.abc import Iterable


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(map(quoted, columns))


def literal(value: str | bool | int | float) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"DOUBLE('{value!r}')" if isinstance(value, float) else str(value)
