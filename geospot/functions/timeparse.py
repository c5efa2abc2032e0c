"""Pickup-time parsing.

A valid pickup time is text that, once trimmed, has the exact shape
``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock and names a real instant, so 29 February
2009 and 24:00:00 are rejected rather than rolled over.  The shape check is a regular
expression; the calendar check is Spark's own cast, which returns null for impossible
dates.  The result is a ``TIMESTAMP_NTZ`` and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text shape of a pickup time: yyyy-MM-dd HH:mm:ss.
PICKUP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_pickup_time(text: Column | str) -> Column:
    """Parsed ``TIMESTAMP_NTZ``, or null when the text is not a valid pickup time."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PICKUP_TIME_PATTERN), trimmed.try_cast("timestamp_ntz"))


def time_reason(text: Column | str) -> Column:
    """Why a pickup time is invalid, or null when it is valid."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    return (
        F.when(text.isNull(), F.lit("null time"))
        .when(trimmed == "", F.lit("empty time"))
        .when(~trimmed.rlike(PICKUP_TIME_PATTERN), F.lit("not yyyy-MM-dd HH:mm:ss"))
        .when(trimmed.try_cast("timestamp_ntz").isNull(), F.lit("impossible date or time"))
    )


def wall_micros(ts: str) -> Column:
    """Microseconds of a ``TIMESTAMP_NTZ`` column since 1970, the same in every time zone."""
    seconds = f"CAST({ts} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND)"
    return F.expr(f"CAST(1000000 * CAST({seconds} AS DECIMAL(20, 6)) AS BIGINT)")


def from_wall_micros(micros: str) -> Column:
    """The ``TIMESTAMP_NTZ`` that ``wall_micros`` turned into ``micros``."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST({micros} AS DECIMAL(20, 0)) / 1000000)")
