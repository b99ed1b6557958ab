"""Calendar feature columns: date parts, weekends, month edges, holidays, campaigns.

All flags are 0/1 integers and every date range includes both of its ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Public holidays that fall on the same month-day every year.
FIXED_HOLIDAYS = ("01-01", "04-23", "05-01", "05-19", "07-15", "08-30", "10-29")

# Movable religious holidays of 2026 (first and last day).
MOVABLE_HOLIDAYS = (("2026-03-19", "2026-03-22"), ("2026-05-26", "2026-05-30"))

# E-commerce campaign weeks of 2026: the 11.11 week and the late-November sales.
CAMPAIGN_WEEKS = (("2026-11-08", "2026-11-14"), ("2026-11-23", "2026-11-30"))

# Months whose forecasts get the winter weather uplift.
WINTER_MONTHS = (12, 1, 2)


class SpecialDays(NamedTuple):
    """The days that the calendar features mark: month-days of every year, and inclusive date ranges."""

    fixed_holidays: Sequence[str] = FIXED_HOLIDAYS
    movable_holidays: Sequence[tuple[str, str]] = MOVABLE_HOLIDAYS
    campaigns: Sequence[tuple[str, str]] = CAMPAIGN_WEEKS


def _as_int(flag: Column) -> Column:
    return F.when(flag, F.lit(1)).otherwise(F.lit(0))


def in_ranges(day: Column, ranges: Sequence[tuple[str, str]]) -> Column:
    """True when ``day`` lies in any of the inclusive (first, last) date ranges."""
    flag = F.lit(False)
    for first, last in ranges:
        flag = flag | day.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return flag


def day_of_week(day: Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(day)


def holiday_flag(
    day: Column,
    fixed: Sequence[str] = FIXED_HOLIDAYS,
    movable: Sequence[tuple[str, str]] = MOVABLE_HOLIDAYS,
) -> Column:
    """1 on a fixed month-day holiday in any year or inside a movable holiday range."""
    fixed_flag = F.date_format(day, "MM-dd").isin(list(fixed)) if fixed else F.lit(False)
    return _as_int(fixed_flag | in_ranges(day, movable))


def campaign_flag(day: Column, campaigns: Sequence[tuple[str, str]] = CAMPAIGN_WEEKS) -> Column:
    """1 inside a discount campaign range."""
    return _as_int(in_ranges(day, campaigns))


def calendar_feature_columns(day: Column, special_days: SpecialDays = SpecialDays()) -> dict[str, Column]:
    """The eight calendar features of ``day``, in model order, for ``withColumns``."""
    weekday = day_of_week(day)
    return {
        "month": F.month(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_week": weekday,
        "is_weekend": _as_int(weekday >= 5),
        "is_month_start": _as_int(F.dayofmonth(day) == 1),
        "is_month_end": _as_int(day == F.last_day(day)),
        "is_holiday": holiday_flag(day, special_days.fixed_holidays, special_days.movable_holidays),
        "is_discount_season": campaign_flag(day, special_days.campaigns),
    }


def is_winter(day: Column, months: Sequence[int] = WINTER_MONTHS) -> Column:
    """True when the day falls in one of the winter months."""
    return F.month(day).isin(list(months))
