"""Route-day totals, calendars and the dense daily panel.

The raw history is scanned once and reduced to route-day totals with a
map-side combined aggregation, so a route that carries a large share of all
rows is summed inside each scan task before anything is shuffled. Everything
downstream works on route-day data, whose size is bounded by routes times
calendar days however many raw rows there are.

The calendar is global: it runs from the first to the last dated row of the
whole history, and every route is laid over all of it. Days without a record
count as zero demand, so a route that opened late or fell silent is padded
with zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.columns import DAY, DEMAND, DESTINATION, ORIGIN, ROUTE

FIRST_DAY = "first_day"
LAST_DAY = "last_day"
DAYS = "days"
RECORDS = "records"
DAY_INDEX = "day_index"
VALUES = "values"


def route_day_totals(history: DataFrame) -> DataFrame:
    """Summed demand and row count per route and day.

    Rows with no day are kept under a null day, so that routes seen only on
    undated rows still exist; :func:`daily_demand` drops them.
    """
    return history.groupBy(ORIGIN, DESTINATION, DAY).agg(
        F.sum(DEMAND).alias(DEMAND), F.count(F.lit(1)).alias(RECORDS)
    )


def daily_demand(totals: DataFrame) -> DataFrame:
    """Route-day demand totals on dated rows: (origin, destination, day, demand, records)."""
    return totals.where(F.col(DAY).isNotNull())


def date_bounds(totals: DataFrame) -> DataFrame:
    """One row: first and last dated day over all routes and the day count between."""
    return totals.agg(F.min(DAY).alias(FIRST_DAY), F.max(DAY).alias(LAST_DAY)).select(
        FIRST_DAY,
        LAST_DAY,
        (F.datediff(F.col(LAST_DAY), F.col(FIRST_DAY)) + 1).cast("int").alias(DAYS),
    )


def with_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attach the one-row date bounds to every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(bounds))


def history_calendar(bounds: DataFrame) -> DataFrame:
    """Every day from the first to the last history day, with its index from 0."""
    return bounds.select(
        F.posexplode(F.sequence(F.col(FIRST_DAY), F.col(LAST_DAY))).alias(DAY_INDEX, DAY)
    ).select(DAY, F.col(DAY_INDEX).cast("int").alias(DAY_INDEX))


def horizon_calendar(bounds: DataFrame, horizon: int = 31) -> DataFrame:
    """The ``horizon`` days after the last history day: (step, day), step from 1.

    Built from a range rather than a date sequence, so a horizon of 0 is empty.
    """
    steps = bounds.sparkSession.range(1, horizon + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("step")
    )
    return steps.crossJoin(F.broadcast(bounds.select(LAST_DAY))).select(
        "step", F.date_add(F.col(LAST_DAY), F.col("step")).alias(DAY)
    )


def routes(totals: DataFrame) -> DataFrame:
    """Every observed route, undated rows included."""
    return totals.select(*ROUTE).distinct()


def route_catalog(totals: DataFrame) -> DataFrame:
    """Per route: record count, active days, first and last day, total demand."""
    return totals.groupBy(*ROUTE).agg(
        F.sum(RECORDS).alias(RECORDS),
        F.count(DAY).alias("active_days"),
        F.min(DAY).alias(FIRST_DAY),
        F.max(DAY).alias(LAST_DAY),
        F.sum(DEMAND).alias("total_demand"),
    )


def dormant_routes(totals: DataFrame, bounds: DataFrame, quiet_days: int = 28) -> DataFrame:
    """Routes with no dated row in the last ``quiet_days`` days of the whole history."""
    last_seen = totals.groupBy(*ROUTE).agg(F.max(DAY).alias("last_seen"))
    cutoff = F.date_sub(F.col(LAST_DAY), quiet_days - 1)
    return (
        with_bounds(last_seen, bounds)
        .where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
        .select(*ROUTE, "last_seen")
    )


def route_series(totals: DataFrame, bounds: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per route with its dense daily demand as an array over the calendar.

    ``values[i]`` is the route's demand on ``first_day + i`` (0 when it has no
    row), for all ``days`` calendar days. A route's collected entries are its
    distinct dated days, so their number is bounded by the calendar length, not
    by the number of raw rows. The route-day totals are hash partitioned by
    route into an explicit number of partitions, because the dense panel grows
    from here by a factor of the calendar length.
    """
    spark = totals.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        totals.repartition(num_partitions, *ROUTE)
        .groupBy(*ROUTE)
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col(DAY).isNotNull(), F.struct(F.col(DAY), F.col(DEMAND))))
            ).alias("entries")
        )
    )
    first = F.col(FIRST_DAY)

    def offset(e: Column) -> Column:
        return F.datediff(e[DAY], first)

    # Lay the sorted entries out densely: each entry is preceded by zeros for
    # the days since the previous entry, and zeros pad the end of the calendar.
    def block(e: Column, i: Column) -> Column:
        previous_end = F.coalesce(offset(F.get(F.col("entries"), i - 1)) + 1, F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(0.0), offset(e) - previous_end), F.array(e[DEMAND].cast("double"))
        )

    last_end = F.coalesce(offset(F.get(F.col("entries"), F.size("entries") - 1)) + 1, F.lit(0))
    values = F.concat(
        F.flatten(F.transform(F.col("entries"), block)),
        F.array_repeat(F.lit(0.0), F.col(DAYS) - last_end),
    )
    return with_bounds(entries, bounds).select(*ROUTE, FIRST_DAY, LAST_DAY, DAYS, values.alias(VALUES))


def explode_series(series: DataFrame, start: Column | int = 0, length: Column | None = None) -> DataFrame:
    """Rows (origin, destination, day_index, day, demand) from the series arrays.

    ``start`` (0-based) and ``length`` select a slice of the calendar, so a
    tail or a window of days is exploded without expanding the whole series.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    length_col = length if length is not None else F.col(DAYS) - start_col
    sliced = F.slice(F.col(VALUES), start_col + 1, length_col)
    return (
        series.select(*ROUTE, FIRST_DAY, start_col.alias("_start"), F.posexplode(sliced).alias("_i", DEMAND))
        .select(
            *ROUTE,
            (F.col("_start") + F.col("_i")).cast("int").alias(DAY_INDEX),
            F.date_add(F.col(FIRST_DAY), F.col("_start") + F.col("_i")).alias(DAY),
            DEMAND,
        )
    )


def dense_panel(series: DataFrame) -> DataFrame:
    """Every route on every calendar day: (origin, destination, day_index, day, demand)."""
    return explode_series(series)


def route_tail(series: DataFrame, days: int = 28) -> DataFrame:
    """The last min(days, N) calendar days of every route's dense series."""
    length = F.least(F.lit(days), F.col(DAYS))
    return explode_series(series, F.col(DAYS) - length, length).select(*ROUTE, DAY, DEMAND)


def busiest_route(catalog: DataFrame) -> DataFrame:
    """The route with the most rows; ties go to the smallest origin, then destination."""
    return catalog.orderBy(F.desc(RECORDS), F.asc(ORIGIN), F.asc(DESTINATION)).limit(1).select(*ROUTE)


def route_slice(series: DataFrame, route: DataFrame) -> DataFrame:
    """The dense daily series of the routes listed in ``route`` (a small key frame)."""
    chosen = series.join(F.broadcast(route), list(ROUTE), "left_semi")
    return dense_panel(chosen).select(*ROUTE, DAY, DEMAND)


def forecast_grid(route_keys: DataFrame, horizon_days: DataFrame) -> DataFrame:
    """Every route paired with every horizon day (the horizon is a short broadcast list)."""
    return route_keys.crossJoin(F.broadcast(horizon_days.select(DAY)))


def append_forecast(panel: DataFrame, forecast: DataFrame, value: str = "forecast") -> DataFrame:
    """One series per route: history rows, then forecast rows as if they were demand."""
    history_part = panel.select(*ROUTE, DAY, F.col(DEMAND).cast("double").alias(DEMAND)).withColumn(
        "is_forecast", F.lit(False)
    )
    future_part = forecast.select(*ROUTE, DAY, F.col(value).cast("double").alias(DEMAND)).withColumn(
        "is_forecast", F.lit(True)
    )
    return history_part.unionByName(future_part)


# Headers of the forecast table in the operations system's own language:
# origin transfer hub, destination transfer hub, date, forecast desi.
NATIVE_FORECAST_HEADERS = ("Çıkış Transfer Merkezi", "Varış Transfer Merkezi", "Tarih", "Tahmini Desi")


def forecast_layout(forecast: DataFrame, headers=None, value: str = "forecast") -> DataFrame:
    """The four published forecast columns, optionally under other headers."""
    names = headers or (ORIGIN, DESTINATION, DAY, value)
    return forecast.select(
        F.col(ORIGIN).alias(names[0]),
        F.col(DESTINATION).alias(names[1]),
        F.col(DAY).alias(names[2]),
        F.col(value).alias(names[3]),
    )


def sort_by_route(df: DataFrame) -> DataFrame:
    """Rows ordered by origin, destination, day (range partitioned, then sorted)."""
    return df.orderBy(ORIGIN, DESTINATION, DAY)


def sort_by_day(df: DataFrame) -> DataFrame:
    """Rows ordered by day, origin, destination."""
    return df.orderBy(DAY, ORIGIN, DESTINATION)


def forecast_window(forecast: DataFrame, first: str, last: str) -> DataFrame:
    """Forecast rows of a named period, both ends included (for example a planning week)."""
    return forecast.where(F.col(DAY).between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def route_rows(df: DataFrame, origin: str, destination: str) -> DataFrame:
    """The rows of one route, given by its cleaned hub texts."""
    return df.where((F.col(ORIGIN) == F.lit(origin)) & (F.col(DESTINATION) == F.lit(destination)))
