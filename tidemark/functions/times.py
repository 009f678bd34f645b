"""Reading event times out of text, and calendar days in UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.session import interval

# Readable forms: date and time with a space or T between them, an optional
# fraction of up to six digits, and an optional Z or +HH:MM / -HH:MM offset.
READABLE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_event_time(text: Column | str) -> Column:
    """Timestamp read from text in one of the readable forms, else NULL.

    A form without an offset is taken as UTC and an offset is converted to UTC,
    so the result does not depend on the session time zone. Bare numbers,
    impossible dates, other text and NULL give NULL; bad input never fails
    the query.
    """
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(READABLE_TIME), F.try_to_timestamp(zoned)).cast("timestamp")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp as ``yyyy-MM-dd`` text, independent of
    the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def day_of(text: Column | str) -> Column:
    """UTC calendar day of a time given as text, or NULL when it is unreadable."""
    return utc_day(parse_event_time(text))


def time_offset(ts: Column | str, within: str | int | float | timedelta = "10 seconds") -> Column:
    """Timestamp plus a fixed duration, exact to the microsecond."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts + interval(within)
