"""Audit clock.

Load stamps (`_ingested_at`, `_transformed_at`, `_created_at`, ledger commit
times) come from one clock so tests can pin them. Stamps are UTC wall-clock
times, taken once on the driver per load and applied as literals, so every row
of one load carries the same value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


class Clock:
    """System clock in UTC."""

    def now(self) -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def stamp(self) -> Column:
        """The current UTC wall-clock time as a `timestamp_ntz` literal."""
        return ntz_literal(self.now())


class FixedClock(Clock):
    """A clock that starts at a given UTC time and advances one second per reading."""

    def __init__(self, start: dt.datetime, step: dt.timedelta = dt.timedelta(seconds=1)):
        self._t = start
        self._step = step

    def now(self) -> dt.datetime:
        t = self._t
        self._t = t + self._step
        return t


def ntz_literal(t: dt.datetime) -> Column:
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_instant(t: dt.datetime) -> dt.datetime:
    """A naive UTC time as an aware instant, for `timestamp` columns."""
    return t.replace(tzinfo=dt.timezone.utc)
