"""Typed values from text: post times and integer counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D2 = "[0-9]{2}"
_FRACTION = "(\\.[0-9]{1,6})?"
# 2026-01-05T08:09:10.123Z and 2026-01-05 08:09:10.123456 (both UTC).
ISO_TIME = (f"^[0-9]{{4}}-{_D2}-{_D2}(T{_D2}:{_D2}:{_D2}{_FRACTION}Z"
            f"| {_D2}:{_D2}:{_D2}{_FRACTION})\\z")
# Mon Jan 05 08:09:10 +0000 2026, with English abbreviations.
WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
LEGACY_TIME = f"^({WEEKDAYS}) ({MONTHS}) {_D2} {_D2}:{_D2}:{_D2} \\+0000 [0-9]{{4}}\\z"
INTEGER_TEXT = "^[+-]?[0-9]+\\z"


def _timestamp(year, month, day, hour, minute, second, fraction) -> Column:
    secs = F.concat(second, F.lit("."), F.rpad(F.coalesce(fraction, F.lit("")), 6, "0"))
    ts = F.try_make_timestamp(year.cast("int"), month.cast("int"), day.cast("int"),
                              hour.cast("int"), minute.cast("int"),
                              secs.cast("decimal(8,6)"), F.lit("UTC"))
    # make_timestamp rolls second 60 into the next minute; a post time may not.
    return F.when(second.cast("int") < 60, ts)


def parse_post_time(text: Column) -> Column:
    """A UTC timestamp from one of the three post time forms, else null.

    Impossible dates and times (month 13, hour 99) and any other text give null.
    """
    iso = _timestamp(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2),
                     F.substring(text, 12, 2), F.substring(text, 15, 2), F.substring(text, 18, 2),
                     F.nullif(F.regexp_extract(text, "\\.([0-9]{1,6})", 1), F.lit("")))
    month = ((F.instr(F.lit(MONTHS.replace("|", "")), F.substring(text, 5, 3)) + 2) / 3)
    legacy = _timestamp(F.substring(text, 27, 4), month, F.substring(text, 9, 2),
                        F.substring(text, 12, 2), F.substring(text, 15, 2),
                        F.substring(text, 18, 2), F.lit(None).cast("string"))
    return (F.when(text.rlike(ISO_TIME), iso)
            .when(text.rlike(LEGACY_TIME), legacy))


def parse_count(text: Column) -> Column:
    """A BIGINT from an optional sign and decimal digits that fit in 64 bits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
