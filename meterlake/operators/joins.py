"""Joins against small lookup sides with a checked size.

A delivery manifest or a load ledger has one row per file, not per trip, so it is
normally tiny. It is broadcast only after its row count is checked against a
bound; above the bound the join falls back to a shuffle join planned by Catalyst
(sort-merge, with AQE free to re-plan at runtime).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a lookup side only up to this many rows (a few MB for manifest rows).
MAX_BROADCAST_ROWS = 200_000


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Join `big` with a lookup side, broadcasting it only when it is proven small.

    `known_rows` is the lookup's exact row count when the caller already has it
    (a lookup built from a driver-side list); otherwise it is counted.
    """
    rows = known_rows if known_rows is not None else small.limit(max_rows + 1).count()
    if rows <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
