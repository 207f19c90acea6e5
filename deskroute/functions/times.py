"""Date and time arithmetic in UTC, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    get,
    lit,
    pmod,
    size,
    timestamp_micros,
    trunc,
    unix_micros,
)

from deskroute.functions.arrays import constant_array

HOUR = 3_600_000_000
DAY = 24 * HOUR


def periods_since_epoch(timestamp: Column | str, period_us: int) -> Column:
    """Count whole periods of ``period_us`` microseconds since the epoch (negative before it)."""
    micros = unix_micros(timestamp)
    return call_function("div", micros - pmod(micros, lit(period_us)), lit(period_us))


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_micros(periods_since_epoch(timestamp, HOUR) * HOUR)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    return trunc(utc_day(timestamp), "month")


def utc_quarter(timestamp: Column | str) -> Column:
    return trunc(utc_day(timestamp), "quarter")


def count_boundaries_reached(
    timestamp: Column | str, boundaries: Sequence[int]
) -> Column:
    """Count the ``boundaries``, given in epoch microseconds, at or before the timestamp."""
    micros = unix_micros(timestamp)
    return size(F.filter(constant_array(boundaries, "bigint"), lambda x: x <= micros))


def value_as_of(timestamp: Column | str, changes: Sequence[tuple[int, int]]) -> Column:
    """Return the value of the latest change at or before the timestamp, or null if there is none.

    ``changes`` contains ``(epoch microseconds, value)`` pairs in the order they take effect.
    """
    values = constant_array([value for _, value in changes], "bigint")
    return get(
        values, count_boundaries_reached(timestamp, [ts for ts, _ in changes]) - 1
    )
