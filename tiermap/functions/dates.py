"""Parsing helpers for run dates and observation dates."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_AND_OPTIONAL_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def calendar_date(value: Column) -> Column:
    """Convert a date, timestamp or string column to a date in the session time zone."""
    return F.to_date(value)


def written_date(text: Column) -> Column:
    """Parse a 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' string as a date; return null for anything else."""
    return F.when(text.rlike(_DATE_AND_OPTIONAL_TIME), text.try_cast("date"))


def run_date_or_today(value: str | datetime.date | None = None) -> str:
    """Return the given date as 'YYYY-MM-DD', defaulting to today.

    Jobs resolve the run date once, so all steps use the same date even if the run crosses midnight.
    An invalid date raises ValueError before it can become part of a path.
    """
    run_date = (
        datetime.date.today()
        if value is None
        else datetime.date.fromisoformat(str(value))
    )
    return run_date.isoformat()
