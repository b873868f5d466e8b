"""Validation of requested task runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import file_name_for, month_start, next_month_start, valid_month


def month_argument_check(requests: DataFrame) -> DataFrame:
    """Per request: whether `month_arg` is an exact `YYYY-MM` (no trimming) and, for
    valid ones, the monthly file name and the month's bounds."""
    ok = valid_month("month_arg")
    arg = F.col("month_arg")
    return requests.select(
        "request_id",
        "month_arg",
        ok.alias("valid"),
        F.when(ok, file_name_for(arg)).alias("file_name"),
        F.when(ok, month_start(arg)).alias("month_start"),
        F.when(ok, next_month_start(arg)).alias("next_month_start"),
    )
