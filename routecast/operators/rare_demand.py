"""Forecasts of routes with rare demand by Croston's method.

The size of a demand day and the interval between two are smoothed apart. A
route's series is one array, so both come out of a single fold over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.columns import DAY, FORECAST, ROUTE
from routecast.operators.panel import DAYS, VALUES, forecast_grid, horizon_calendar

RARE_PATTERNS = ("intermittent", "lumpy")
SMOOTHING = 0.1


def demand_rhythm(values: Column, smoothing: float = SMOOTHING) -> Column:
    """A struct of size, interval and last (the last demand day, counted from 1; 0 without any).

    Only days above zero change the state; the first of them sets it.
    """
    start = F.struct(
        F.lit(0.0).alias("size"), F.lit(0.0).alias("interval"), F.lit(0).alias("last"), F.lit(0).alias("day")
    )

    def step(state: Column, demand: Column) -> Column:
        day = state["day"] + 1
        gap = (day - state["last"]).cast("double")
        moved = lambda old, new: F.when(state["last"] == 0, new).otherwise(old + F.lit(smoothing) * (new - old))
        kept = lambda name, new: F.when(demand > 0, new).otherwise(state[name]).alias(name)
        return F.struct(
            kept("size", moved(state["size"], demand)), kept("interval", moved(state["interval"], gap)),
            kept("last", day), day.alias("day"),
        )

    return F.aggregate(values, start, step)


def rare_demand_forecast(series: DataFrame, patterns: DataFrame, bounds: DataFrame, horizon: int = 31) -> DataFrame:
    """The same forecast on every day of the horizon for each route of a rare pattern, with that pattern.

    The forecast is the usual size over the usual interval, or over the days
    since the last demand where these are more, so a silent route fades out.
    """
    rare = patterns.where(F.col("pattern").isin(*RARE_PATTERNS)).select(*ROUTE, "pattern")
    rhythm = series.join(rare, list(ROUTE)).select(*ROUTE, "pattern", DAYS, demand_rhythm(F.col(VALUES)).alias("rhythm"))
    wait = (F.col(DAYS) - F.col("rhythm.last")).cast("double")
    value = F.col("rhythm.size") / F.greatest(F.col("rhythm.interval"), wait)
    return forecast_grid(rhythm.select(*ROUTE, "pattern", value.alias(FORECAST)), horizon_calendar(bounds, horizon)).select(
        *ROUTE, DAY, FORECAST, "pattern"
    )


def rare_demand_accuracy(forecasts: dict[str, DataFrame], actual_daily: DataFrame) -> DataFrame:
    """Errors of several methods on rare routes, per pattern: by day and by the total of each route.

    The first of ``forecasts`` has a pattern column and settles the routes and
    days; the others add their value to its rows. Days without actual demand count 0.
    """
    (first, rows), *others = forecasts.items()
    rows = rows.withColumnRenamed(FORECAST, first)
    for name, forecast in others:
        rows = rows.join(forecast.select(*ROUTE, DAY, F.col(FORECAST).alias(name)), [*ROUTE, DAY])
    actual = F.coalesce("actual", F.lit(0.0))
    methods = F.array(*[F.struct(F.lit(name).alias("method"), F.col(name).alias("value")) for name in forecasts])
    errors = rows.join(actual_daily, [*ROUTE, DAY], "left").select(
        *ROUTE, "pattern", actual.alias("actual"), F.inline(methods)
    ).withColumn("error", F.col("actual") - F.col("value"))
    by_route = errors.groupBy(*ROUTE, "pattern", "method").agg(
        F.count(F.lit(1)).alias("days"), F.sum(F.abs("error")).alias("absolute"),
        F.sum(F.col("error") * F.col("error")).alias("squared"), F.abs(F.sum("error")).alias("total"),
    )
    return by_route.groupBy("pattern", "method").agg(
        F.count(F.lit(1)).alias("routes"), (F.sum("absolute") / F.sum("days")).alias("mae"),
        F.sqrt(F.sum("squared") / F.sum("days")).alias("rmse"), F.avg("total").alias("total_mae"),
    )
