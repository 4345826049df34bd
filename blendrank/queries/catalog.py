"""Registry of all built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blendrank.queries import (
    audits,
    dashboard,
    draft,
    estimates,
    histories,
    ingest,
    market,
    models,
    names,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        histories,
        dashboard,
        draft,
        market,
        audits,
        names,
        estimates,
        models,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
