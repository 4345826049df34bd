"""Column expressions for snapshot dates and late-arriving rows."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def is_in_dates(dates: Collection[dt.date | None]) -> Column:
    """Check whether the row's ``date`` is in ``dates``. None (the max date of an empty table) matches nothing."""
    date_literals = ", ".join(
        f"DATE '{date.isoformat()}'" for date in dates if date is not None
    )
    return expr(f"`date` IN ({date_literals})" if date_literals else "false")


def date_range() -> list[Column]:
    """Return aggregate expressions for a group's ``first_date`` and ``last_date``."""
    return [F.min("date").alias("first_date"), F.max("date").alias("last_date")]


def is_delayed() -> Column:
    """Check whether the row was loaded more than an hour after its page was captured."""
    return expr("loaded_at > captured_at + INTERVAL 1 HOUR")


def is_loaded_after_snapshot_date() -> Column:
    """Check whether the row was loaded on a later calendar day than its snapshot date."""
    return expr("CAST(loaded_at AS DATE) > `date`")
