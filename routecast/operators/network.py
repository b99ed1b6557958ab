"""Forecasts seen through the hub master data: regions and hub closures.

Cleaned hub texts are resolved to master hubs by official name or by code
(see :func:`routecast.operators.quality.hub_lookup`); texts that name no hub
stay unresolved. Forecast rows are aggregated or filtered first and joined to
the hub list afterwards, and adaptive execution decides whether the hub side
is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.columns import DAY, DESTINATION, FORECAST, ORIGIN, ROUTE
from routecast.operators.panel import DAYS, FIRST_DAY, LAST_DAY, with_bounds
from routecast.operators.quality import hub_lookup


def hub_directory(hubs: DataFrame) -> DataFrame:
    """Hub text to (hub_id, region, opened_on, closed_on)."""
    lookup = hub_lookup(hubs)
    return lookup.join(hubs.select("hub_id", "region", "opened_on", "closed_on"), "hub_id")


def _resolve(df: DataFrame, directory: DataFrame, side: str) -> DataFrame:
    renamed = directory.select(
        F.col("hub_text").alias(f"_{side}_text"),
        *[F.col(c).alias(f"{side}_{c}") for c in ("hub_id", "region", "opened_on", "closed_on")],
    )
    return df.join(renamed, df[side] == renamed[f"_{side}_text"], "left").drop(f"_{side}_text")


def regional_forecast_totals(forecast: DataFrame, hubs: DataFrame) -> DataFrame:
    """Forecast summed per origin region, destination region and day.

    Routes are first summed per (origin, destination, day) text, which keeps
    the join input at one row per forecast row; unresolved hubs fall under a
    null region.
    """
    directory = hub_directory(hubs)
    resolved = _resolve(_resolve(forecast, directory, ORIGIN), directory, DESTINATION)
    return resolved.groupBy(
        F.col(f"{ORIGIN}_region").alias("origin_region"),
        F.col(f"{DESTINATION}_region").alias("destination_region"),
        DAY,
    ).agg(F.sum(FORECAST).alias("total_forecast"), F.count(F.lit(1)).alias("routes"))


def closed_hub_forecasts(forecast: DataFrame, hubs: DataFrame) -> DataFrame:
    """Forecast rows on a day after the origin or destination hub closed."""
    directory = hub_directory(hubs)
    resolved = _resolve(_resolve(forecast, directory, ORIGIN), directory, DESTINATION)
    origin_closed = F.col(f"{ORIGIN}_closed_on").isNotNull() & (F.col(DAY) > F.col(f"{ORIGIN}_closed_on"))
    destination_closed = F.col(f"{DESTINATION}_closed_on").isNotNull() & (
        F.col(DAY) > F.col(f"{DESTINATION}_closed_on")
    )
    return resolved.where(origin_closed | destination_closed).select(
        ORIGIN,
        DESTINATION,
        DAY,
        FORECAST,
        F.col(f"{ORIGIN}_closed_on").alias("origin_closed_on"),
        F.col(f"{DESTINATION}_closed_on").alias("destination_closed_on"),
    )


def hub_opening_gaps(totals: DataFrame, bounds: DataFrame, hubs: DataFrame) -> DataFrame:
    """Routes whose later-opened hub opened after the history began.

    The global calendar pads every route with zero-demand days from the first
    history day on, including the days before a route's hubs were operating;
    those padded days dilute the route's overall and weekday means. A route
    opens on the later opening day of its resolved hubs (an unresolved hub is
    ignored; a route with neither hub resolved is left out).

    The totals hold one row per route and day, so counting the dated rows
    before opening counts distinct days. Each row is resolved to its hubs
    before the single aggregation by route, so only one partially aggregated
    shuffle moves the rows.

    Output: origin, destination, opened_on, calendar_days, days_before_opening
    (calendar days from the first history day to the day before opening),
    padded_days (those with no record), padded_share (padded_days / calendar_days).
    """
    directory = hub_directory(hubs)
    resolved = _resolve(_resolve(totals, directory, ORIGIN), directory, DESTINATION)
    opened = F.greatest(F.col(f"{ORIGIN}_opened_on"), F.col(f"{DESTINATION}_opened_on"))
    per_route = (
        resolved.withColumn("opened_on", opened)
        .where(F.col("opened_on").isNotNull())
        .groupBy(*ROUTE, "opened_on")
        .agg(F.count(F.when(F.col(DAY) < F.col("opened_on"), F.lit(1))).alias("_dated_before"))
    )
    before = F.least(
        F.greatest(F.datediff(F.col("opened_on"), F.col(FIRST_DAY)), F.lit(0)), F.col(DAYS)
    ).cast("int")
    gaps = with_bounds(per_route, bounds).select(
        *ROUTE,
        "opened_on",
        F.col(DAYS).alias("calendar_days"),
        before.alias("days_before_opening"),
        (before - F.col("_dated_before")).cast("int").alias("padded_days"),
    )
    return gaps.where(F.col("days_before_opening") > 0).withColumn(
        "padded_share", F.col("padded_days") / F.col("calendar_days")
    )


def hub_capacity_alerts(forecast: DataFrame, hubs: DataFrame, lines: DataFrame) -> DataFrame:
    """Hub-days whose inbound plus outbound forecast exceeds what the hub's sorting lines handle per day.

    Forecast rows are summed per hub text and day before hubs are looked up.
    Hubs without lines have no known capacity and raise no alert.
    """
    nothing = F.lit(0.0)
    sides = F.array(
        F.struct(F.col(DESTINATION).alias("hub_text"), F.col(FORECAST).alias("inbound"), nothing.alias("outbound")),
        F.struct(F.col(ORIGIN).alias("hub_text"), nothing.alias("inbound"), F.col(FORECAST).alias("outbound")),
    )
    loads = F.sum("inbound").alias("inbound"), F.sum("outbound").alias("outbound")
    by_text = forecast.select(DAY, F.inline(sides)).groupBy("hub_text", DAY).agg(*loads)
    by_hub = by_text.join(hub_lookup(hubs).select("hub_text", "hub_id"), "hub_text").groupBy("hub_id", DAY).agg(*loads)
    capacity = lines.groupBy("hub_id").agg(F.sum("daily_capacity").alias("capacity"))
    return (
        by_hub.join(capacity, "hub_id")
        .where(F.col("inbound") + F.col("outbound") > F.col("capacity"))
        .join(hubs.select("hub_id", "hub_name"), "hub_id")
        .select("hub_id", "hub_name", DAY, "inbound", "outbound", "capacity")
    )


def hub_forecast_ranges(forecast: DataFrame, scored: DataFrame) -> DataFrame:
    """Each origin's daily forecast with the 10% and 90% places of its past daily errors added.

    ``scored`` holds past forecast rows with the ``actual`` demand; an origin
    has one error for each past forecast day, so its list of errors is short.
    """
    daily = scored.groupBy(ORIGIN, DAY).agg(F.sum(F.col("actual") - F.col(FORECAST)).alias("error"))
    past = daily.groupBy(ORIGIN).agg(F.sort_array(F.collect_list("error")).alias("past"))
    place = lambda tenths: F.get("past", F.expr(f"cast(({tenths} * size(past) + 9) div 10 - 1 as int)"))
    bound = lambda tenths: F.when(
        F.col("past").isNotNull(), F.round(F.greatest(F.lit(0.0), F.col(FORECAST) + place(tenths)), 2)
    )
    return (
        forecast.groupBy(ORIGIN, DAY)
        .agg(F.sum(FORECAST).alias(FORECAST))
        .join(past, ORIGIN, "left")
        .select(
            ORIGIN, DAY, FORECAST, bound(1).alias("low"), bound(9).alias("high"),
            F.coalesce(F.size("past"), F.lit(0)).cast("bigint").alias("errors"),
        )
        .withColumn("errors", F.greatest("errors", F.lit(0)))
    )
