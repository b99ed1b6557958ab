"""Additive per-route forecast: trend + weekly + yearly + holiday components.

Each route is fitted on its own by least squares:

    demand(t) = a + b * t + weekly(weekday) + yearly(t) + h * is_holiday(t)

with one effect per weekday (Monday is the reference), a few sine/cosine
pairs of period 365.25 days for the yearly wave, and a holiday effect. The
forecast is the fitted sum on each horizon day, floored at 0 (after Taylor and
Letham, "Forecasting at Scale", 2018, without changepoints).

All routes share the global calendar, so they share the design matrix: the
routes of one Arrow batch are fitted together with one multi-target least
squares solve. Spark partitions the routes; a batch holds whole route series
whose length is the calendar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.columns import DAY, DESTINATION, FORECAST, ORIGIN, ROUTE
from routecast.functions.calendar import SpecialDays, holiday_flag
from routecast.operators.panel import DAYS, FIRST_DAY, VALUES, with_bounds

YEAR_DAYS = 365.25
FOURIER_ORDER = 3
OUTPUT_SCHEMA = f"{ORIGIN} string, {DESTINATION} string, {DAY} date, {FORECAST} double"


def design_matrix(first_day: pd.Timestamp, days: int, holidays: np.ndarray, order: int = FOURIER_ORDER) -> np.ndarray:
    """Regressors for ``days`` consecutive days from ``first_day``.

    Columns: intercept, trend, six weekday indicators (Tuesday..Sunday),
    ``order`` sine/cosine pairs of the yearly wave, holiday indicator. Time is
    measured in days from the first day.
    """
    t = np.arange(days, dtype=float)
    weekday = (pd.Timestamp(first_day).weekday() + np.arange(days)) % 7
    cols = [np.ones(days), t]
    cols += [(weekday == w).astype(float) for w in range(1, 7)]
    for k in range(1, order + 1):
        angle = 2.0 * np.pi * k * t / YEAR_DAYS
        cols += [np.sin(angle), np.cos(angle)]
    cols.append(np.asarray(holidays[:days], dtype=float))
    return np.column_stack(cols)


def _fit_batches(horizon: int):
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            for (first, n), group in batch.groupby([FIRST_DAY, DAYS], sort=False):
                n = int(n)
                holidays = np.asarray(group["holidays"].iloc[0], dtype=float)
                design = design_matrix(first, n + horizon, holidays)
                # Scale the trend by the history length to keep the solve well conditioned.
                design[:, 1] /= max(n - 1, 1)
                history, future = design[:n], design[n:]
                targets = np.vstack(group[VALUES].to_numpy()).T  # n x routes
                coef, *_ = np.linalg.lstsq(history, targets, rcond=None)
                forecast = np.maximum(future @ coef, 0.0)  # horizon x routes
                days = pd.date_range(pd.Timestamp(first) + pd.Timedelta(days=n), periods=horizon, freq="D").date
                yield pd.DataFrame(
                    {
                        ORIGIN: np.repeat(group[ORIGIN].to_numpy(), horizon),
                        DESTINATION: np.repeat(group[DESTINATION].to_numpy(), horizon),
                        DAY: np.tile(days, len(group)),
                        FORECAST: forecast.T.reshape(-1),
                    }
                )

    return fit


def additive_forecast(
    series: DataFrame, bounds: DataFrame, horizon: int = 31, special_days: SpecialDays = SpecialDays()
) -> DataFrame:
    """Per-route additive forecast for the ``horizon`` days after the calendar.

    ``series`` holds each route's dense demand array (see
    :func:`routecast.operators.panel.route_series`). The holiday indicator of
    every calendar and horizon day is computed once from the bounds and
    broadcast with them.
    """
    calendar = bounds.select(
        FIRST_DAY,
        F.transform(
            F.sequence(F.lit(0), F.col(DAYS) + F.lit(horizon - 1)),
            lambda i: holiday_flag(
                F.date_add(F.col(FIRST_DAY), i), special_days.fixed_holidays, special_days.movable_holidays
            ),
        ).alias("holidays"),
    )
    rows = with_bounds(series.select(*ROUTE, FIRST_DAY, DAYS, VALUES), calendar.drop(FIRST_DAY))
    return rows.mapInPandas(_fit_batches(horizon), OUTPUT_SCHEMA)
