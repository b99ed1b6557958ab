"""Forecast formulas as Column builders.

Literals are written as doubles so that Spark never switches to decimal
arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routecast.functions.calendar import WINTER_MONTHS, is_winter
from routecast.functions.numbers import round_half_up

# Baseline method: weekday factor 0.6 + 0.4 * weekday mean / overall mean,
# clamped to [0.6, 1.4]; level 0.7 * recent mean + 0.3 * overall mean.
FACTOR_FLOOR = 0.6
FACTOR_CEILING = 1.4
FACTOR_INTERCEPT = 0.6
FACTOR_SLOPE = 0.4
RECENT_WEIGHT = 0.7
OVERALL_WEIGHT = 0.3
RECENT_DAYS = 28

# Boosted method: trend 0.94 * rolling_mean_7 + 0.06 * lag_7; blend
# 0.65 * model + 0.35 * trend; safety uplift 1.05 and winter uplift 1.08.
TREND_MEAN_WEIGHT = 0.94
TREND_LAG_WEIGHT = 0.06
MODEL_WEIGHT = 0.65
TREND_WEIGHT = 0.35
SAFETY_UPLIFT = 1.05
WINTER_UPLIFT = 1.08


def _d(x: float) -> Column:
    return F.lit(float(x))


def weekday_factor(weekday_mean: Column, overall: Column) -> Column:
    """Clamped weekday multiplier; 1 when the overall mean is not positive."""
    raw = _d(FACTOR_INTERCEPT) + _d(FACTOR_SLOPE) * weekday_mean / overall
    clamped = F.least(F.greatest(raw, _d(FACTOR_FLOOR)), _d(FACTOR_CEILING))
    return F.when(overall > 0, clamped).otherwise(_d(1.0))


def base_level(recent: Column, overall: Column) -> Column:
    """Blended demand level of a route."""
    return _d(RECENT_WEIGHT) * recent + _d(OVERALL_WEIGHT) * overall


def seasonal_value(level: Column, factor: Column) -> Column:
    """Baseline forecast value: max(0, level * factor), rounded half up to cents."""
    return round_half_up(F.greatest(level * factor, _d(0.0)), 2)


def trend_estimate(rolling_mean_7: Column, lag_7: Column) -> Column:
    """Short-term trend used to steady the model's prediction."""
    return _d(TREND_MEAN_WEIGHT) * rolling_mean_7 + _d(TREND_LAG_WEIGHT) * lag_7


def blend(prediction: Column, trend: Column) -> Column:
    """Non-negative blend of a model prediction and the trend."""
    return F.greatest(_d(MODEL_WEIGHT) * prediction + _d(TREND_WEIGHT) * trend, _d(0.0))


def risk_uplift(value: Column, day: Column, winter_months=WINTER_MONTHS) -> Column:
    """Safety uplift on every day, and the winter uplift on top in winter months."""
    winter = F.when(is_winter(day, winter_months), _d(WINTER_UPLIFT)).otherwise(_d(1.0))
    return value * _d(SAFETY_UPLIFT) * winter


def recursive_step_value(prediction: Column, rolling_mean_7: Column, lag_7: Column, day: Column) -> Column:
    """One recursive forecast value from a prediction and the buffer features.

    The uplifted value is what gets appended to the buffer, so the uplift
    compounds over the horizon: a constant prediction settles near 1.079 times
    itself outside winter rather than at 1.05.
    """
    return risk_uplift(blend(prediction, trend_estimate(rolling_mean_7, lag_7)), day)
