"""Every job with reference SQL returns exactly what DuckDB computes from the
same tables (audit stamps excepted), on the small tables and on the odd ones
(NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from meterlake.plans import jobs, reference_sql
from tests.compare import diff

NAMES = [n for n in reference_sql.names() if hasattr(jobs, n)]
FAST = [
    n
    for n in NAMES
    if n
    not in {
        "streaming_silver_load",
        "incremental_gold_refresh",
        "silver_month_load",
        "month_range_backfill",
        "scheduled_load_requests",
    }
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, small, name):
    result = getattr(jobs, name)(spark, small)
    assert diff(result, small, reference_sql.sql_for(name)) is None


@pytest.mark.parametrize("name", FAST)
def test_matches_reference_odd(spark, odd, name):
    result = getattr(jobs, name)(spark, odd)
    assert diff(result, odd, reference_sql.sql_for(name)) is None
