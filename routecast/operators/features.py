"""Model features of the dense route series: lags, rolling statistics, calendar.

A route's series is one array with a value for every calendar day
(:func:`routecast.operators.panel.route_series`). It is exploded into a row for
each day with the array still beside it, so the demand of an earlier day is an
array lookup: the features need no window, sort or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.columns import (
    CALENDAR_FEATURES,
    DAY,
    DEMAND,
    LAG_DAYS,
    ROLLING_DAYS,
    ROUTE,
    WARMUP_DAYS,
)
from routecast.functions.calendar import SpecialDays, calendar_feature_columns
from routecast.functions.forecast import trend_estimate
from routecast.operators.panel import DAY_INDEX, DAYS, FIRST_DAY, LAST_DAY, VALUES

HOLDOUT_DAYS = 7


def _days(series: DataFrame) -> DataFrame:
    """A row for every route and calendar day that still holds the route's whole series."""
    return series.select(*ROUTE, FIRST_DAY, VALUES, F.posexplode(VALUES).alias(DAY_INDEX, DEMAND)).withColumn(
        DAY, F.date_add(F.col(FIRST_DAY), F.col(DAY_INDEX))
    )


def _earlier(k: int) -> Column:
    """Demand ``k`` days earlier; null before the calendar starts."""
    return F.get(F.col(VALUES), F.col(DAY_INDEX) - k)


def _total(values: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, values)


def lag_columns(lags: Sequence[int] = LAG_DAYS) -> dict:
    """Demand ``k`` days earlier on the same route; null before the calendar starts."""
    return {f"lag_{k}": _earlier(k) for k in lags}


def rolling_mean_columns(windows: Sequence[int] = ROLLING_DAYS) -> dict:
    """Mean of the ``k`` days before each day (the day itself excluded).

    Null on the first ``k`` calendar days, where the frame is not full.
    """
    return {f"rolling_mean_{k}": _total([_earlier(i) for i in range(k, 0, -1)]) / k for k in windows}


def rolling_std_columns(windows: Sequence[int] = (7,)) -> dict:
    """Sample standard deviation of the ``k`` days before each day; null on the first ``k``."""
    columns = {}
    for k in windows:
        days = [_earlier(i) for i in range(k, 0, -1)]
        mean = _total(days) / k
        columns[f"rolling_std_{k}"] = F.sqrt(_total([(x - mean) * (x - mean) for x in days]) / (k - 1))
    return columns


def _named(columns: dict) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def lag_features(series: DataFrame, lags: Sequence[int] = LAG_DAYS) -> DataFrame:
    return _days(series).select(*ROUTE, DAY, DEMAND, *_named(lag_columns(lags)))


def rolling_means(series: DataFrame, windows: Sequence[int] = ROLLING_DAYS) -> DataFrame:
    return _days(series).select(*ROUTE, DAY, DEMAND, *_named(rolling_mean_columns(windows)))


def previous_day_lag(series: DataFrame) -> DataFrame:
    return lag_features(series, (1,))


def rolling_std(series: DataFrame, window: int = 7) -> DataFrame:
    return _days(series).select(*ROUTE, DAY, *_named(rolling_std_columns((window,))))


def calendar_features(days: DataFrame, special_days: SpecialDays = SpecialDays()) -> DataFrame:
    """``days`` with the eight calendar columns of its ``day`` column; a frame without one comes back unchanged."""
    if DAY not in days.columns:
        return days
    return days.withColumns(calendar_feature_columns(F.col(DAY), special_days))


def feature_table(
    series: DataFrame, warmup: int = WARMUP_DAYS, special_days: SpecialDays = SpecialDays()
) -> DataFrame:
    """Dense demand with the 14 model features, the first ``warmup`` days removed.

    Only the warm-up days are dropped: each route keeps every later day, with
    zero demand on days without records.
    """
    calendar = calendar_feature_columns(F.col(DAY), special_days)
    return _days(series).where(F.col(DAY_INDEX) >= warmup).select(
        *ROUTE, DAY, F.col(DEMAND).cast("double").alias(DEMAND),
        *_named(lag_columns()), *_named(rolling_mean_columns()), *[calendar[n].alias(n) for n in CALENDAR_FEATURES],
    )


def holdout_split(features: DataFrame, bounds: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Label rows 'train' up to the last day minus ``days``, 'validate' after."""
    cutoff = F.date_sub(F.col(LAST_DAY), days)
    return (
        features.crossJoin(F.broadcast(bounds.select(LAST_DAY)))
        .withColumn("split", F.when(F.col(DAY) <= cutoff, F.lit("train")).otherwise(F.lit("validate")))
        .drop(LAST_DAY)
    )


def recursion_state(series: DataFrame, warmup: int = WARMUP_DAYS, keep: int = WARMUP_DAYS) -> DataFrame:
    """Bounded recursion state of every route, from its dense series.

    The buffer is the route's demand from the day after the warm-up to the
    last calendar day. Only its last ``keep`` values, its sum and its length
    are kept, which is all a forecast step reads. Requires more than
    ``warmup`` calendar days.
    """
    buffer_len = F.col(DAYS) - F.lit(warmup)
    tail_len = F.least(F.lit(keep), buffer_len)
    buffer = F.slice(F.col(VALUES), warmup + 1, buffer_len)
    return series.select(
        *ROUTE,
        F.col(LAST_DAY),
        F.slice(F.col(VALUES), F.col(DAYS) - tail_len + 1, tail_len).alias("tail"),
        F.aggregate(buffer, F.lit(0.0), lambda acc, x: acc + x).alias("total"),
        buffer_len.cast("bigint").alias("n"),
    )


def next_step_columns(lags: Sequence[int] = LAG_DAYS, windows: Sequence[int] = ROLLING_DAYS) -> dict:
    """Features of the next unseen day from a state row (tail, total, n).

    lag_k is the k-th last buffer value, or the mean of the whole buffer when
    it holds fewer than k values; rolling_mean_k is the mean of the last
    min(k, n) values.
    """
    return step_feature_columns(F.col("tail"), F.col("total"), F.col("n"), lags, windows)


def step_feature_columns(tail, total, n, lags: Sequence[int] = LAG_DAYS, windows: Sequence[int] = ROLLING_DAYS) -> dict:
    """:func:`next_step_columns` over any tail, total and count expressions."""
    cols = {}
    for k in lags:
        cols[f"lag_{k}"] = F.when(n >= k, F.try_element_at(tail, F.lit(-k))).otherwise(total / n)
    for k in windows:
        m = F.least(F.lit(k), F.size(tail))
        window_sum = F.aggregate(F.slice(tail, -m, m), F.lit(0.0), lambda acc, x: acc + x)
        cols[f"rolling_mean_{k}"] = window_sum / m
    return cols


def next_step_features(state: DataFrame) -> DataFrame:
    """Lag and rolling-mean inputs of every route's first forecast day, with the trend."""
    cols = next_step_columns()
    return state.select(
        *ROUTE,
        F.date_add(F.col(LAST_DAY), 1).alias(DAY),
        *[c.alias(n) for n, c in cols.items()],
    ).withColumn("trend", trend_estimate(F.col("rolling_mean_7"), F.col("lag_7")))

