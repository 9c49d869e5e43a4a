"""Calendar parts, calendar flags and cyclic encodings of a quarter-hour timestamp.

All expressions work on ``TIMESTAMP_NTZ`` columns and are pure calendar
arithmetic, so they do not depend on the session time zone and stay inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 15


def _c(ts: str | Column) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def day_of_week(ts: str | Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_c(ts))


def week_in_month(ts: str | Column) -> Column:
    """``(day - 1) div 7 + 1``: 1 to 5, whatever weekday the month starts on."""
    return ((F.dayofmonth(_c(ts)) - 1) / 7).cast("int") + 1


def fractional_hour(ts: str | Column) -> Column:
    t = _c(ts)
    return F.hour(t) + F.minute(t) / 60.0 + F.second(t) / 3600.0


def season_code(month: Column) -> Column:
    """December to February 1, March to May 2, June to August 3, else 4."""
    return (
        F.when(month.isin(12, 1, 2), 1)
        .when(month.isin(3, 4, 5), 2)
        .when(month.isin(6, 7, 8), 3)
        .otherwise(4)
    )


def calendar_columns(ts: str | Column = "ts") -> dict[str, Column]:
    """Calendar parts and flags, keyed by output column name.

    * ``week`` is the ISO-8601 week number; ``day_of_week`` counts from Monday 0.
    * ``is_winter_holiday`` covers 20 December to 5 January inclusive,
      ``is_summer_holiday`` all of August, ``is_august_15`` that one date.
    * ``night_shift`` is 1 when the hour is 18 or later or 3 or earlier.
    """
    t = _c(ts)
    month = F.month(t)
    day = F.dayofmonth(t)
    hour = F.hour(t)
    dow = day_of_week(t)
    return {
        "year": F.year(t),
        "month": month,
        "day": day,
        "hour": hour,
        "minute": F.minute(t),
        "week": F.weekofyear(t),
        "day_of_week": dow,
        "day_name": F.date_format(t, "EEEE"),
        "is_weekend": (dow >= 5).cast("int"),
        "is_winter_holiday": ((month == 12) & (day >= 20)) | ((month == 1) & (day <= 5)),
        "is_summer_holiday": month == 8,
        "is_august_15": (month == 8) & (day == 15),
        "season": season_code(month),
        "night_shift": (~hour.between(4, 17)).cast("int"),
        "week_in_month": week_in_month(t),
        "fractional_hour": fractional_hour(t),
    }


def cyclic_columns(ts: str | Column = "ts", day_basis: str = "month") -> dict[str, Column]:
    """Sine and cosine of ``2*pi*x/p`` for hour (24), day (365), minute (60), weekday (7).

    ``day_basis="month"`` feeds the day of the month into the 365-day cycle,
    which is how the model features are defined; ``"year"`` uses the
    day of the year instead.
    """
    t = _c(ts)
    if day_basis == "month":
        day = F.dayofmonth(t)
    elif day_basis == "year":
        day = F.dayofyear(t)
    else:
        raise ValueError(f"day_basis must be 'month' or 'year', not {day_basis!r}")
    parts = [
        ("hour", F.hour(t), 24),
        ("day_of_year", day, 365),
        ("minute", F.minute(t), 60),
        ("dow", day_of_week(t), 7),
    ]
    out: dict[str, Column] = {}
    for name, x, period in parts:
        angle = x * (2.0 * math.pi / period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out


def slot_number(ts: str | Column) -> Column:
    """Quarter hours since 1970-01-01 00:00, as a BIGINT.

    Computed from the calendar date and clock time, never from an epoch
    conversion, so a zone-less timestamp maps to the same slot in any session
    time zone.  Consecutive grid slots differ by exactly 1.
    """
    t = _c(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 96 + F.hour(t) * 4 + (F.minute(t) / SLOT_MINUTES).cast("int")


def shift_slots(ts: str | Column, slots: int | Column) -> Column:
    """``ts`` moved by a whole number of quarter hours (negative moves back)."""
    t = _c(ts)
    k = slots if isinstance(slots, Column) else F.lit(slots)
    return t + F.make_dt_interval(F.lit(0), F.lit(0), k * SLOT_MINUTES)


def timestamp_from_parts(
    year: str | Column = "year",
    month: str | Column = "month",
    day: str | Column = "day",
    hour: str | Column = "hour",
    minute: str | Column = "minute",
) -> Column:
    """Rebuild the zone-less timestamp from calendar part columns (null when they do not form one)."""
    return F.try_make_timestamp_ntz(_c(year), _c(month), _c(day), _c(hour), _c(minute), F.lit(0))
