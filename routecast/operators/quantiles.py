"""Usual and peak batch sizes of every route, kept up month by month.

Each month's records are summed up once in a mergeable quantile sketch for every
route. The sketches of all months up to one give its quantiles, so a new month,
or late records of an old one, are added without reading earlier records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.columns import DAY, DEMAND, ROUTE

SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
#: Size of a sketch: ranks are off by well under one hundredth of the rows.
SKETCH_SIZE = 1024
SUMMARY = "origin string, destination string, records bigint, sketch binary, month date"


def month_summaries(history: DataFrame) -> DataFrame:
    """Records above zero and their quantile sketch, per route and month."""
    counted = history.where(F.col(DAY).isNotNull() & (F.col(DEMAND) > 0))
    return counted.groupBy(*ROUTE, F.trunc(DAY, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_double(DEMAND, SKETCH_SIZE).alias("sketch")
    )


def add_records(history: DataFrame, table: str) -> None:
    """Add the summaries of ``history`` to the table of summaries, in a folder for every month."""
    summaries = month_summaries(history)
    summaries.repartition("month").write.mode("append").partitionBy("month").parquet(table)


def read_summaries(spark, table: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(table)


def running_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of each route's records from the start to the end of every month that has some.

    A month may have several summaries, for example one of its late records.
    """
    months = summaries.groupBy(*ROUTE, "month").agg(
        F.sum("records").alias("records"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    so_far = Window.partitionBy(*ROUTE).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = months.select(
        *ROUTE, "month", F.sum("records").over(so_far).alias("records"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(so_far).alias("sketch"),
    )
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return running.select(*ROUTE, "month", "records", *values)
