"""Parsing of zone-less posting times."""

from pyspark.sql import Column, functions as F

# Accepted layout: four-digit year, then month, day, hour, minute and second of
# one or two digits, separated by '-', '-', ' ', ':', ':' with nothing around, not even a line break.
CREATED_LAYOUT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_timestamp(col: str | Column = "created", layout: str = CREATED_LAYOUT) -> Column:
    """Parse text into ``TIMESTAMP_NTZ`` whole seconds, NULL for anything invalid.

    ``layout`` is a regular expression with six groups: year, month, day, hour,
    minute, second. The text must match it entirely and name a real calendar
    time (month 1-12, a day of that month, hour 0-23, minute and second 0-59).
    A value that is already a timestamp is cast and returned as it is.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = [F.regexp_extract(c, layout, i).cast("int") for i in range(1, 7)]
    year, month, day, hour, minute, second = parts
    valid = c.rlike(layout) & (minute < 60) & (second < 60)
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(valid, ts).cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, as BIGINT."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c)
