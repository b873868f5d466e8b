"""Code decoders and named bands, as plain CASE expressions (codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Meter vendor codes and their names; any other code or NULL is Unknown.
VENDOR_NAMES: dict[int, str] = {
    1: "Creative Mobile Technologies",
    2: "VeriFone",
}

# Payment type codes and their labels; any other code or NULL is Unknown.
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}

# Time-of-day bands by pickup hour (inclusive ranges); every other hour is Off Peak.
TIME_BANDS: tuple[tuple[int, int, str], ...] = (
    (7, 9, "Morning Rush"),
    (11, 14, "Lunch"),
    (17, 19, "Evening Rush"),
    (20, 23, "Late Night"),
)
OFF_PEAK = "Off Peak"
TIME_PERIODS: tuple[str, ...] = tuple(b[2] for b in TIME_BANDS) + (OFF_PEAK,)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode(code: Column | str, labels: dict[int, str], default: str = UNKNOWN) -> Column:
    c = _c(code)
    expr = None
    for k, v in labels.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise(default)


def vendor_name(code: Column | str) -> Column:
    return decode(code, VENDOR_NAMES)


def payment_label(code: Column | str) -> Column:
    return decode(code, PAYMENT_LABELS)


def time_period(hour: Column | str) -> Column:
    h = _c(hour)
    expr = None
    for lo, hi, name in TIME_BANDS:
        cond = h.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OFF_PEAK)
