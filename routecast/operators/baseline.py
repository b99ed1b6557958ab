"""The weekday-seasonal baseline forecast.

For each route, over the global calendar of N days (empty days count 0):

* overall = mean daily demand over all N days;
* recent = mean over the last k = min(28, N) days of the whole history;
* wmean(w) = mean over the calendar days of weekday w, or overall when the
  calendar has no such weekday (N < 7);
* factor(w) = 1 when overall <= 0, else 0.6 + 0.4 * wmean(w) / overall
  clamped to [0.6, 1.4];
* level = 0.7 * recent + 0.3 * overall;
* forecast(day) = max(0, level * factor(weekday(day))), rounded half up to cents.

Zero-filled days change only the divisors of these means, and the calendar
supplies those, so the method never builds the dense panel: one aggregation
of the route-day totals by route gives every statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.columns import DAY, DEMAND, FORECAST, ROUTE
from routecast.functions.calendar import day_of_week
from routecast.functions.forecast import RECENT_DAYS, base_level, seasonal_value, weekday_factor
from routecast.operators.panel import DAYS, FIRST_DAY, LAST_DAY, forecast_grid, horizon_calendar, with_bounds

WEEKDAYS = range(7)


def _weekday_day_count(weekday: int):
    """Number of calendar days of ``weekday`` between first_day and last_day."""
    lead = F.pmod(F.lit(weekday) - day_of_week(F.col(FIRST_DAY)), F.lit(7))
    return F.greatest(F.floor((F.col(DAYS) - lead + F.lit(6)) / F.lit(7)), F.lit(0)).cast("int")


def route_statistics(
    totals: DataFrame, bounds: DataFrame, recent_days: int = RECENT_DAYS, by: Sequence[str] = ()
) -> DataFrame:
    """Per route: overall, recent, level, weekday means and factors (Monday first).

    ``bounds`` is the one-row date bounds of the history. With ``by`` it holds
    one row per value of those keys (for example one calendar per backtest
    cutoff), and each route's rows are laid over every calendar, keeping only
    the days up to its last day.

    Output columns: *by, origin, destination, total, overall, recent,
    weekday_sums (7), weekday_days (7), weekday_means (7), level, factors (7).
    """
    dated = F.col(DAY).isNotNull()
    k = F.least(F.lit(recent_days), F.col(DAYS))
    in_recent = dated & (F.col(DAY) > F.date_sub(F.col(LAST_DAY), k))
    weekday = day_of_week(F.col(DAY))
    rows = with_bounds(totals, bounds)
    if by:
        rows = rows.where(dated & (F.col(DAY) <= F.col(LAST_DAY)))
    sums = rows.groupBy(*by, *ROUTE).agg(
        F.sum(F.when(dated, F.col(DEMAND))).alias("total"),
        F.sum(F.when(in_recent, F.col(DEMAND))).alias("recent_sum"),
        *[F.sum(F.when(dated & (weekday == w), F.col(DEMAND))).alias(f"_w{w}") for w in WEEKDAYS],
    )
    joined = sums.join(F.broadcast(bounds), list(by)) if by else with_bounds(sums, bounds)
    stats = joined.select(
        *by,
        *ROUTE,
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
        (F.coalesce(F.col("total"), F.lit(0.0)) / F.col(DAYS)).alias("overall"),
        (F.coalesce(F.col("recent_sum"), F.lit(0.0)) / k).alias("recent"),
        F.array(*[F.coalesce(F.col(f"_w{w}"), F.lit(0.0)) for w in WEEKDAYS]).alias("weekday_sums"),
        F.array(*[_weekday_day_count(w) for w in WEEKDAYS]).alias("weekday_days"),
    )
    means = F.transform(
        F.col("weekday_sums"),
        lambda total, w: F.when(
            F.get(F.col("weekday_days"), w) > 0, total / F.get(F.col("weekday_days"), w)
        ).otherwise(F.col("overall")),
    )
    return stats.withColumn("weekday_means", means).select(
        "*",
        base_level(F.col("recent"), F.col("overall")).alias("level"),
        F.transform(F.col("weekday_means"), lambda m: weekday_factor(m, F.col("overall"))).alias("factors"),
    )


def overall_mean(stats: DataFrame) -> DataFrame:
    return stats.select(*ROUTE, "overall")


def recent_mean(stats: DataFrame) -> DataFrame:
    return stats.select(*ROUTE, "recent")


def base_levels(stats: DataFrame) -> DataFrame:
    return stats.select(*ROUTE, "recent", "overall", "level")


def weekday_profile(stats: DataFrame) -> DataFrame:
    """Mean demand per route and weekday, for the weekdays the calendar holds."""
    return (
        stats.select(*ROUTE, "weekday_days", F.posexplode("weekday_sums").alias("weekday", "weekday_sum"))
        .withColumn("weekday_count", F.get(F.col("weekday_days"), F.col("weekday")))
        .where(F.col("weekday_count") > 0)
        .select(
            *ROUTE,
            F.col("weekday").cast("int").alias("weekday"),
            (F.col("weekday_sum") / F.col("weekday_count")).alias("mean_demand"),
        )
    )


def weekday_factors(stats: DataFrame) -> DataFrame:
    """The clamped weekday multiplier of every route for weekdays 0 (Monday) to 6."""
    return stats.select(*ROUTE, F.posexplode("factors").alias("weekday", "factor")).select(
        *ROUTE, F.col("weekday").cast("int").alias("weekday"), "factor"
    )


def seasonal_forecast(stats: DataFrame, horizon_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply level times weekday factor to each route on each horizon day.

    The horizon is a short list of days (per ``by`` key when given), broadcast
    to the route statistics.
    """
    cols = [*by, *ROUTE, "level", "factors"]
    if by:
        grid = stats.select(*cols).join(F.broadcast(horizon_days.select(*by, DAY)), list(by))
    else:
        grid = forecast_grid(stats.select(*cols), horizon_days)
    factor = F.element_at(F.col("factors"), day_of_week(F.col(DAY)) + 1)
    return grid.select(*by, *ROUTE, DAY, seasonal_value(F.col("level"), factor).alias(FORECAST))


def baseline_forecast(
    totals: DataFrame, bounds: DataFrame, horizon: int = 31, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Baseline forecast rows (origin, destination, day, forecast) for ``horizon`` days."""
    stats = route_statistics(totals, bounds, recent_days)
    return seasonal_forecast(stats, horizon_calendar(bounds, horizon))


def recent_peaks(totals: DataFrame, bounds: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Largest daily demand of every route over the last k = min(recent_days, N) calendar days.

    Empty calendar days count as zero demand, so a route with fewer than k
    dated days in the window has a peak of at least 0, and a route with no
    demand in the window has a peak of 0.
    """
    k = F.least(F.lit(recent_days), F.col(DAYS))
    in_recent = F.col(DAY).isNotNull() & (F.col(DAY) > F.date_sub(F.col(LAST_DAY), k))
    window = with_bounds(totals, bounds).groupBy(*ROUTE).agg(
        F.max(F.when(in_recent, F.col(DEMAND))).alias("_max"),
        F.count(F.when(in_recent, F.lit(1))).alias("_dated"),
    )
    filled = F.greatest(F.coalesce(F.col("_max"), F.lit(0.0)), F.lit(0.0))
    peak = F.when(F.col("_dated") < k, filled).otherwise(F.col("_max"))
    return with_bounds(window, bounds).select(*ROUTE, peak.cast("double").alias("recent_peak"))


def forecast_peaks(forecast: DataFrame, peaks: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Forecast rows more than ``ratio`` times their route's recent peak, as dispatch alerts.

    Routes without demand in the recent days have no peak to compare with and
    raise no alert; :func:`routecast.operators.panel.dormant_routes` lists them.

    Both sides are keyed by route, so the join reuses the route partitioning
    of the two aggregates. Output: origin, destination, day, forecast, recent_peak.
    """
    return (
        forecast.join(peaks, list(ROUTE))
        .where((F.col("recent_peak") > 0) & (F.col(FORECAST) > F.lit(ratio) * F.col("recent_peak")))
        .select(*ROUTE, DAY, FORECAST, "recent_peak")
    )


def backtest_cutoffs(bounds: DataFrame, folds: int = 8, step_days: int = 7) -> DataFrame:
    """Calendars ending at last - step_days * j for j = 1..folds: (cutoff, first_day, last_day, days)."""
    spark = bounds.sparkSession
    folds_df = spark.range(1, folds + 1, numPartitions=1).select(F.col("id").cast("int").alias("fold"))
    cut = F.date_sub(F.col(LAST_DAY), F.col("fold") * step_days)
    return folds_df.crossJoin(F.broadcast(bounds)).select(
        cut.alias("cutoff"),
        F.col(FIRST_DAY),
        cut.alias(LAST_DAY),
        (F.datediff(cut, F.col(FIRST_DAY)) + 1).cast("int").alias(DAYS),
    ).where(F.col(DAYS) > 0)


def backtest_forecast(
    totals: DataFrame, bounds: DataFrame, folds: int = 8, horizon: int = 7, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Baseline forecasts from every cutoff at once: (cutoff, origin, destination, day, forecast).

    Each cutoff sees only rows dated on or before it, its own calendar from
    the first history day to the cutoff, and the routes seen by then.
    """
    cutoffs = backtest_cutoffs(bounds, folds, horizon)
    stats = route_statistics(totals, cutoffs, recent_days, by=("cutoff",))
    steps = cutoffs.sparkSession.range(1, horizon + 1, numPartitions=1).select(F.col("id").cast("int").alias("step"))
    days = steps.crossJoin(F.broadcast(cutoffs.select("cutoff"))).select(
        "cutoff", F.date_add(F.col("cutoff"), F.col("step")).alias(DAY)
    )
    return seasonal_forecast(stats, days, by=("cutoff",))
