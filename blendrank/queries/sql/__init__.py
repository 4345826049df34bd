"""What each query must return, stated in plain DuckDB SQL over the input tables. The tests compare the two.

A file may select from another file's result by that file's name.
"""

import re
from importlib.resources import files

_DEFINITIONS = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
    for entry in files(__name__).iterdir()
    if entry.name.endswith(".sql")
}


def defined_names() -> list[str]:
    return sorted(_DEFINITIONS)


def definition(name: str) -> str:
    """The self-contained statement for one result."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(statement: str) -> str:
    """``statement`` with the results that it selects from, directly or not, as common table expressions."""
    needed: dict[str, str] = {}

    def visit(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _DEFINITIONS and name not in needed:
                visit(_DEFINITIONS[name])
                needed[name] = f"{name} AS (\n{_DEFINITIONS[name]}\n)"

    visit(statement)
    expressions = ",\n".join(needed.values())
    return (
        f"WITH {expressions}\nSELECT * FROM (\n{statement}\n)" if needed else statement
    )
