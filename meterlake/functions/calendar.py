"""Time expressions on wall-clock (`timestamp_ntz`) trip times.

Everything stays in `timestamp_ntz`, so results never depend on the session time
zone and a daylight-saving change never shortens or lengthens a trip.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.schemas import SOURCE_FILE

FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"
# A month argument is exactly four digits, a hyphen and a month 01 to 12.
MONTH_CORE = r"[0-9]{4}-(0[1-9]|1[0-2])"
# Anchored for Spark (Java regex); \z also rejects a trailing line break.
MONTH_PATTERN = rf"^{MONTH_CORE}\z"
FILE_MONTH_PATTERN = r"([0-9]{4}-[0-9]{2})\.parquet$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minutes from pickup to dropoff, rounded to 2 places halves to even.

    The wall-clock difference of two `timestamp_ntz` values is a zone-free
    interval (unlike `timestamp_diff`, which goes through the session time
    zone and loses an hour across a daylight-saving gap). Its parts are summed
    to exact decimal seconds, so the rounding never depends on floating-point
    error. Zero and negative durations stay.
    """
    gap = _c(dropoff) - _c(pickup)
    whole_minutes = (F.extract(F.lit("DAY"), gap) * 24 + F.extract(F.lit("HOUR"), gap)) * 60 + F.extract(
        F.lit("MINUTE"), gap
    )
    seconds = whole_minutes.cast("decimal(20,0)") * 60 + F.extract(F.lit("SECOND"), gap)
    return F.bround(seconds / F.lit(60).cast("decimal(2,0)"), 2).cast("double")


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0 to 23 of the wall-clock time."""
    return F.hour(_c(ts)).cast("long")


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week, Monday 0 to Sunday 6."""
    return F.weekday(_c(ts)).cast("long")


def slot_start(ts: Column | str, minutes: int) -> Column:
    """Start of the wall-clock slot of `minutes` (a divisor of 60) that holds the time.

    `date_trunc` would go through the session time zone and move times in a daylight-saving gap.
    """
    c = _c(ts)
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c) % minutes, F.extract(F.lit("SECOND"), c))
    return c - past


def calendar_date(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def month_text(ts: Column | str) -> Column:
    """`YYYY-MM` of a wall-clock time."""
    return F.date_format(_c(ts), "yyyy-MM")


def valid_month(arg: Column | str) -> Column:
    """True only for an exact `YYYY-MM` with month 01 to 12; NULL and empty are invalid."""
    c = _c(arg)
    return F.coalesce(c.rlike(MONTH_PATTERN), F.lit(False))


def month_start(month: Column | str) -> Column:
    """First instant of a `YYYY-MM` month as `timestamp_ntz` (NULL when malformed)."""
    c = _c(month)
    return F.make_timestamp_ntz(
        F.substring(c, 1, 4).try_cast("int"),
        F.substring(c, 6, 2).try_cast("int"),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )


def next_month_start(month: Column | str) -> Column:
    """First instant of the month after a `YYYY-MM` month; December rolls the year."""
    return F.add_months(F.to_date(month_start(month)), 1).cast("timestamp_ntz")


def file_name_for(month: Column | str) -> Column:
    """Monthly file name for a `YYYY-MM` month."""
    return F.concat(F.lit(FILE_PREFIX), _c(month), F.lit(FILE_SUFFIX))


def file_name_for_month(month: str) -> str:
    return f"{FILE_PREFIX}{month}{FILE_SUFFIX}"


def month_of_file_name(name: str) -> str:
    """The `YYYY-MM` in a monthly file name (driver-side, for ledger metadata)."""
    m = re.search(FILE_MONTH_PATTERN, name)
    if not m:
        raise ValueError(f"not a monthly file name: {name!r}")
    return m.group(1)


def month_of_file(source_file: Column | str = SOURCE_FILE) -> Column:
    """The `YYYY-MM` a monthly file name claims to hold."""
    return F.regexp_extract(_c(source_file), FILE_MONTH_PATTERN, 1)


def month_key(month: Column | str) -> Column:
    """`year * 12 + month` of a `YYYY-MM` text; NULL when malformed."""
    c = _c(month)
    year = F.substring(c, 1, 4).try_cast("int")
    mon = F.substring(c, 6, 2).try_cast("int")
    return F.when((F.length(c) == 7) & mon.between(1, 12), year * 12 + mon)


def in_file_month(ts: Column | str, source_file: Column | str = SOURCE_FILE) -> Column:
    """True when the time lies in [first instant of the file's month, first instant
    of the next month); NULL when the time is NULL or the name has no month.

    Same as comparing with the month's bounds, but as one integer comparison of
    calendar months, so the per-row cost is a few arithmetic operations rather
    than building two timestamps for every row.
    """
    t = _c(ts)
    return (F.year(t) * 12 + F.month(t)) == month_key(month_of_file(source_file))
