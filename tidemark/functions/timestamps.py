"""Timestamp conversions used by the silver layer and the reports.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less ISO 8601 text accepted as an event time: a date, then ``T`` or a
# space, then a time with optional fraction. Anything else reads as null.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """ISO text to a timestamp in the session zone (UTC); junk, impossible dates and null give null."""
    t = _col(text)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp"))


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to the UTC instant; unlike ``from_unixtime`` it never folds two instants into one."""
    return F.timestamp_seconds(_col(seconds))


def as_instant(ts: Column | str) -> Column:
    """A zone-less wall time (``timestamp_ntz``, as feeds store ``arrived_at``) read as UTC."""
    return _col(ts).cast("timestamp")


def utc_instant(moment: dt.datetime) -> Column:
    """A zone-less datetime as a UTC instant. Passing it to Spark directly would read it in the driver's own zone."""
    return F.to_timestamp(F.lit(f"{moment.isoformat(sep=' ')}+00:00"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated toward zero (20 h over midnight is 0)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def month_start(ts: Column | str) -> Column:
    """First day of the (UTC) month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
