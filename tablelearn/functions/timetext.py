"""Parsing delivered date and clock text into wall-clock values, and hour labels.

Trip files carry the pickup and dropoff moments as four text columns.  Dates
are ``M/d/yyyy`` with one- or two-digit month and day; clocks are ``H:mm`` with
an optional ``:ss`` and a one- or two-digit hour.  Surrounding white space is
ignored.  Anything else -- impossible dates such as ``2/30/2017``, hours above
23, other layouts, empty text -- parses to NULL, never to an error.

All values are wall-clock: timestamps are ``timestamp_ntz`` and differences
are plain calendar arithmetic, so a daylight-saving change never shifts a
duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of date and clock text.  Texts are matched behind a bar, which no value that Spark
# can cast contains, so that text of another layout, which stays as it is, becomes NULL in the cast.
DATE_LAYOUT = r"\|\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*"
CLOCK_LAYOUT = r"\|\s*(\d{1,2}:\d{2}(?::\d{2})?)\s*"

# Time-of-day buckets over the pickup hour, bounds inclusive:
# (first hour, last hour, label).
TIME_OF_DAY_BUCKETS = [
    (4, 5, "Early Morning"),
    (6, 7, "Morning"),
    (8, 11, "Mid Morning"),
    (12, 13, "Noon"),
    (14, 16, "Afternoon"),
    (17, 19, "Evening"),
    (20, 23, "Night"),
    (0, 3, "Late Night"),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """``M/d/yyyy`` text to a DATE; NULL when absent, malformed or impossible."""
    return F.regexp_replace(F.concat(F.lit("|"), _col(c)), rf"^{DATE_LAYOUT}\z", "$3-$1-$2").try_cast("date")


def clock_seconds(c: str | Column) -> Column:
    """Seconds since midnight of ``H:mm[:ss]`` text; NULL when the text does not parse."""
    moment = F.regexp_replace(F.concat(F.lit("|"), _col(c)), rf"^{CLOCK_LAYOUT}\z", "1970-01-01 $1").try_cast("timestamp_ntz")
    return (moment - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("int")


def clock_hour(c: str | Column) -> Column:
    """Hour 0-23 of clock text, NULL when the text does not parse."""
    return hour_of_seconds(clock_seconds(c))


def hour_of_seconds(secs: str | Column) -> Column:
    return (_col(secs) / 3600).cast("int")


def wall_clock_ts(date_text: str | Column, clock_text: str | Column) -> Column:
    """Combine date and clock text into a ``timestamp_ntz`` (NULL if either fails).

    Each text is read once, so the expression stays cheap where Spark repeats it in a filter.
    """
    both = F.concat(F.lit("|"), _col(date_text), F.lit("|"), _col(clock_text))
    return F.regexp_replace(both, rf"^{DATE_LAYOUT}{CLOCK_LAYOUT}\z", "$3-$1-$2 $4").try_cast("timestamp_ntz")


def minutes_between_parts(start_day, start_secs, end_day, end_secs) -> Column:
    """Minutes between two (date, seconds) moments, by calendar arithmetic."""
    days = (F.unix_date(_col(end_day)) - F.unix_date(_col(start_day))).cast("long")
    return (days * 86400 + _col(end_secs) - _col(start_secs)).cast("double") / 60.0


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes between two ``timestamp_ntz`` moments, whatever the session's time zone; negative kept."""

    def seconds(moment: Column) -> Column:
        return F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)

    start, end = _col(start), _col(end)
    return minutes_between_parts(F.to_date(start), seconds(start), F.to_date(end), seconds(end))


def twelve_hour_label(hour: str | Column) -> Column:
    """Start label of the interval beginning at ``hour``: 0 -> '0 AM', 12 -> '12 PM', 13 -> '1 PM'."""
    h = _col(hour)
    return (
        F.when(h < 12, F.concat(h.cast("string"), F.lit(" AM")))
        .when(h == 12, F.lit("12 PM"))
        .when(h.isNotNull(), F.concat((h - 12).cast("string"), F.lit(" PM")))
    )


def next_hour_label(hour: str | Column) -> Column:
    """End label of the interval beginning at ``hour``: 0 -> '1 AM', 11 -> '12 PM', 23 -> '12 AM'."""
    h = _col(hour)
    return (
        F.when(h < 11, F.concat((h + 1).cast("string"), F.lit(" AM")))
        .when(h == 11, F.lit("12 PM"))
        .when(h <= 22, F.concat((h - 11).cast("string"), F.lit(" PM")))
        .when(h == 23, F.lit("12 AM"))
    )


def time_of_day(hour: str | Column, buckets=TIME_OF_DAY_BUCKETS) -> Column:
    """Bucket label of an hour; NULL hour (or one outside every bucket) gives NULL."""
    h = _col(hour)
    expr = None
    for lo, hi, label in buckets:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week of a date: 1 Monday ... 7 Sunday."""
    return F.weekday(_col(d)) + 1
