"""Calendar parts and elapsed time of zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_columns(ts: Column | str, with_weekday_hour: bool = True) -> dict[str, Column]:
    """Year, month and, optionally, weekday (1 = Sunday .. 7 = Saturday) and hour.

    On ``timestamp_ntz`` or date input the parts are those of the wall-clock
    value, independent of the session time zone.
    """
    t = _col(ts)
    parts = {"year": F.year(t), "month": F.month(t)}
    if with_weekday_hour:
        parts["day_of_week"] = F.dayofweek(t)
        parts["hour"] = F.hour(t)
    return parts


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; fractions of a second are dropped
    from each. Wall-clock arithmetic on ``timestamp_ntz``: no daylight-saving
    adjustment. NULL when either side is NULL; negative when end < start."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Elapsed wall-clock hours, unrounded: whole seconds / 3600."""
    return elapsed_seconds(start, end) / F.lit(SECONDS_PER_HOUR)
