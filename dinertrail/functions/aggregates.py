"""Aggregate expressions over groups of events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct, when, zeroifnull

from dinertrail.functions.times import timeline_sort_keys


def sum_engagement_msec() -> Column:
    """Sum ``engagement_time_msec``, returning 0 if there are no non-null values."""
    return zeroifnull(F.sum("engagement_time_msec"))


def sum_engagement_seconds(condition: Column) -> Column:
    """Sum engagement time in seconds over rows matching ``condition``, clamping a negative total to 0."""
    return greatest(
        F.sum(when(condition, col("engagement_time_msec").cast("double"))) / 1000,
        lit(0.0),
    )


def get_latest_non_null(value: Column) -> Column:
    """Return the last non-null ``value`` among stored events in timeline order."""
    return max_by(value, when(value.isNotNull(), struct(*timeline_sort_keys("row_id"))))
