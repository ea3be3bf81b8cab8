"""Calendar arithmetic that gives the same answer whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    unix_micros,
    weekday,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def floor_micros(micros: Column, unit: int) -> Column:
    """Cut epoch microseconds down to a multiple of ``unit``, also before 1970."""
    return micros - pmod(micros, lit(unit))


def utc_date(timestamp: Column | str) -> Column:
    """The date in UTC on which ``timestamp`` falls."""
    return date_from_unix_date(
        (floor_micros(unix_micros(timestamp), MICROS_PER_DAY) / MICROS_PER_DAY).cast(
            "int"
        )
    )


def week_start(date: Column | str) -> Column:
    """The Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def timeline_sort_keys(position: str) -> list[Column]:
    """Sort keys of a timeline: by ``datetime`` with untimed events last, ties broken by the ``position`` column."""
    return [
        coalesce(unix_micros("datetime"), lit(_MAX_TIMESTAMP_MICROS)),
        col(position),
    ]
