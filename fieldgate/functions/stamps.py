"""Functions a spec can name to compute a new field.

The only one is current_timestamp, the processing time of the run.  A run
fixes one timestamp up front and passes it in as `run_ts`, so every row and
every write of that run carries the same value; without a run timestamp the
column falls back to Spark's current_timestamp(), fixed per query.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENT_TIMESTAMP = "current_timestamp"


def _current_timestamp(run_ts: datetime | None) -> Column:
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


FIELD_FUNCTIONS: dict[str, Callable[[datetime | None], Column]] = {
    CURRENT_TIMESTAMP: _current_timestamp,
}


class UnknownFunction(ValueError):
    """A new field names a function that does not exist."""


def function_column(name: str, run_ts: datetime | None = None) -> Column:
    try:
        return FIELD_FUNCTIONS[name](run_ts)
    except KeyError:
        raise UnknownFunction(f"unknown function {name!r}; known: {sorted(FIELD_FUNCTIONS)}") from None


def new_run_ts() -> datetime:
    """A run timestamp taken now, in UTC with microseconds."""
    return datetime.now(timezone.utc)


def parse_run_ts(text: str | datetime | None) -> datetime | None:
    if text is None or isinstance(text, datetime):
        return text
    return datetime.fromisoformat(text.replace("Z", "+00:00"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
