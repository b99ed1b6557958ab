"""What the history says about its routes: demand patterns, implausible records, effects of special days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.columns import DAY, DEMAND, ORIGIN, ROUTE
from routecast.functions.calendar import SpecialDays, campaign_flag, holiday_flag
from routecast.operators.panel import DAYS, history_calendar, with_bounds
from routecast.operators.quality import RECORD_KEY
from routecast.sources.storage import lineage_cut

# Borders between frequent and rare, and between steady and uneven demand.
RARE_INTERVAL = 1.32
UNEVEN_CV2 = 0.49


def demand_patterns(totals: DataFrame, bounds: DataFrame) -> DataFrame:
    """Class each route by how often it has demand and how much the amounts vary.

    Only days with demand above zero count. ``adi`` is the calendar length per
    such day, ``cv2`` the squared coefficient of variation of their demand.
    """
    amount = F.when(F.col(DAY).isNotNull() & (F.col(DEMAND) > 0), F.col(DEMAND))
    stats = totals.groupBy(*ROUTE).agg(
        F.count(amount).alias("demand_days"), F.avg(amount).alias("_mean"), F.stddev_pop(amount).alias("_deviation")
    )
    known = F.col("demand_days") > 0
    rare, uneven = F.col("adi") >= RARE_INTERVAL, F.col("cv2") >= UNEVEN_CV2
    pattern = (
        F.when(~known, "none").when(rare & uneven, "lumpy").when(rare, "intermittent").when(uneven, "erratic").otherwise("smooth")
    )
    return (
        with_bounds(stats, bounds)
        .withColumn("adi", F.when(known, F.col(DAYS) / F.col("demand_days")))
        .withColumn("cv2", F.when(known, F.pow(F.col("_deviation") / F.col("_mean"), 2)))
        .select(*ROUTE, "demand_days", "adi", "cv2", pattern.alias("pattern"))
    )


def median_by_route(counts: DataFrame, min_records: int = 1) -> DataFrame:
    """(route, ``typical``): each route's median of positive amounts, from ``counts`` of how often each occurs.

    The amounts are first summed up in ranges a hundredth wide, whose number is
    bounded, and only the range that holds the middle is sorted. So a route with
    most of all records is not sorted in one task. For an even number of records
    the middle two are averaged; routes with fewer than ``min_records`` are left out.
    """
    counts = counts.withColumn("range", F.floor(F.log2(DEMAND) * 64))
    route = Window.partitionBy(*ROUTE)
    ranges = (
        counts.groupBy(*ROUTE, "range")
        .agg(F.sum("times").alias("within"))
        .withColumn("before", F.sum("within").over(route.orderBy("range")) - F.col("within"))
        .withColumn("total", F.sum("within").over(route))
        .where(F.col("total") >= min_records)
        .withColumn("lower", F.expr("(total + 1) div 2"))
        .withColumn("upper", F.expr("total div 2 + 1"))
        .where("before < upper and before + within >= lower")
    )
    in_range = Window.partitionBy(*ROUTE, "range").orderBy(DEMAND)
    placed = counts.join(ranges, [*ROUTE, "range"]).withColumn("through", F.col("before") + F.sum("times").over(in_range))
    middle = lambda place: F.min(F.when(F.col("through") >= F.col(place), F.col(DEMAND)))
    return placed.groupBy(*ROUTE).agg(((middle("lower") + middle("upper")) / 2).alias("typical"))


def demand_outliers(records: DataFrame, ratio: float = 20.0, min_records: int = 5) -> DataFrame:
    """Records above ``ratio`` times the median positive demand of their route.

    ``records`` is the cleaned history with its record keys; copies of a record
    count once. Routes with fewer than ``min_records`` positive records have no
    reliable median and are left out. Only the counts of each route's amounts are
    kept between the two passes over the history, and in the second one copies
    are looked for among the outliers alone.
    """
    once = records.where(F.col(DEMAND) > 0).select(RECORD_KEY, *ROUTE, DEMAND).distinct()
    counts = lineage_cut(once.groupBy(*ROUTE, DEMAND).agg(F.count(F.lit(1)).alias("times")))
    return (
        records.where(F.col(DEMAND) > 0)
        .join(median_by_route(counts, min_records), list(ROUTE))
        .where(F.col(DEMAND) > ratio * F.col("typical"))
        .select(RECORD_KEY, *ROUTE, DAY, DEMAND, "typical")
        .distinct()
    )


def special_day_effects(totals: DataFrame, bounds: DataFrame, special_days: SpecialDays) -> DataFrame:
    """Demand of every origin on each special day beside the same weekdays up to four weeks before and after.

    Days outside the calendar and other special days are no comparison. The
    list of days to compare is bounded by the calendar and sent to every task.
    """
    holiday = holiday_flag(F.col(DAY), special_days.fixed_holidays, special_days.movable_holidays) == 1
    campaign = campaign_flag(F.col(DAY), special_days.campaigns) == 1
    calendar = history_calendar(bounds).select(
        DAY, F.when(holiday, "holiday").when(campaign, "campaign").alias("kind")
    )
    weeks = F.array(*[F.lit(7 * k) for k in range(-4, 5)])
    special = calendar.where("kind is not null").select(DAY, "kind", F.explode(weeks).alias("shift"))
    others = calendar.select(F.col(DAY).alias("other"), F.col("kind").alias("other_kind"))
    compared = special.join(others, F.date_add(DAY, F.col("shift")) == F.col("other")).where(
        "shift = 0 or other_kind is null"
    )
    daily = totals.groupBy(ORIGIN, F.col(DAY).alias("other")).agg(F.sum(DEMAND).alias("sent"))
    itself = F.col("shift") == 0
    sent = F.coalesce(F.col("sent"), F.lit(0.0))
    effects = (
        totals.select(ORIGIN)
        .distinct()
        .crossJoin(F.broadcast(compared.select(DAY, "kind", "shift", "other")))
        .join(daily, [ORIGIN, "other"], "left")
        .groupBy(ORIGIN, DAY, "kind")
        .agg(F.sum(F.when(itself, sent)).alias("demand"), F.avg(F.when(~itself, sent)).alias("usual"))
    )
    return effects.withColumn("ratio", F.when(F.col("usual") > 0, F.col("demand") / F.col("usual")))
