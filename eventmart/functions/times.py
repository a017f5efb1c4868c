"""Parsing event dates and instants sent as JSON text. Needs a UTC session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full calendar date, as yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An ISO date-time: date, 'T' or a space, hours and minutes, optional seconds and fraction,
# optional zone (Z or an offset). Without a zone the time is UTC.
DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
# An order date: a full date, optionally followed by a time and zone.
DATE_OR_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)


def parse_instant(text: Column) -> Column:
    """ISO date-time text to a timestamp; NULL when the text is not a valid date-time."""
    return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp"))


def parse_event_date(text: Column) -> Column:
    """A date as is, or the UTC date of a date-time; NULL when the text is neither."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date")).when(
        text.rlike(DATETIME_PATTERN), F.to_date(text.try_cast("timestamp"))
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(ts)
