"""Demand of the latest days while late records are still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.columns import DAY, DEMAND, ORIGIN
from routecast.operators.panel import with_bounds
from routecast.sources.storage import lineage_cut

RECENT_DAYS = 28
#: Days this old count as complete and show how late records come.
SETTLED_DAYS = 90


def demand_nowcast(records: DataFrame, loaded: str = "loaded_at") -> DataFrame:
    """Known, estimated and eventual demand of every origin on each of the last 28 days.

    ``records`` is the clean history with the time each record was ``loaded``.
    Records loaded after the last day are not known yet. Of settled days, it is
    known which share of the demand had arrived after how many days; dividing
    the known demand by the share for its age gives the estimate.
    """
    dated = records.where(F.col(DAY).isNotNull())
    delay = F.least(F.greatest(F.datediff(F.to_date(loaded), DAY), F.lit(0)), F.lit(RECENT_DAYS))
    # Sums per origin, day, delay and day of loading relative to the last day are all that is needed.
    last = dated.agg(F.max(DAY).alias("last"))
    sums = lineage_cut(
        with_bounds(dated, last)
        .groupBy(ORIGIN, DAY, "last", delay.alias("delay"), (F.to_date(loaded) <= F.col("last")).alias("is_known"))
        .agg(F.sum(DEMAND).alias(DEMAND))
    )
    settled = sums.where(F.col("is_known") & (F.col(DAY) <= F.date_sub("last", SETTLED_DAYS)))
    by_delay = settled.groupBy("delay").agg(F.sum(DEMAND).alias("arrived"))
    ages = sums.sparkSession.range(RECENT_DAYS, numPartitions=1).select(F.col("id").cast("int").alias("age"))
    total = F.sum("arrived")
    shares = ages.join(F.broadcast(by_delay)).groupBy("age").agg(
        F.when(total > 0, F.sum(F.when(F.col("delay") <= F.col("age"), F.col("arrived")).otherwise(0.0)) / total).alias("share")
    )
    recent = sums.where(F.col(DAY) > F.date_sub("last", RECENT_DAYS)).groupBy(ORIGIN, DAY).agg(
        F.sum(F.when(F.col("is_known"), F.col(DEMAND)).otherwise(0.0)).alias("known"), F.sum(DEMAND).alias("eventual")
    )
    days = ages.join(shares, "age", "left").crossJoin(F.broadcast(sums.select("last").limit(1))).select(
        F.expr("date_sub(last, age)").alias(DAY), "share"
    )
    known = F.coalesce("known", F.lit(0.0))
    return (
        sums.select(ORIGIN).distinct().crossJoin(F.broadcast(days)).join(recent, [ORIGIN, DAY], "left").select(
            ORIGIN, DAY, known.alias("known"), F.when(F.col("share") > 0, known / F.col("share")).alias("estimated"),
            F.coalesce("eventual", F.lit(0.0)).alias("eventual"),
        )
    )
