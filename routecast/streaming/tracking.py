"""Tracking a fixed forecast while the actual demand arrives as a stream.

Route-day totals are kept in the state store without a watermark, so late rows
always count. After every batch the days that it touched are compared with the
forecast anew, which corrects days reported earlier. Progress lives in a
checkpoint folder; a batch that is repeated after a stop writes the same rows
under the same number, and readers take the newest row only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routecast.columns import DAY, DEMAND, FORECAST
from routecast.sources.history import clean_history
from routecast.streaming.ingest import BATCH, KEYS, read_arrivals, run_to_end

MEASURES = ["forecast_total", "actual_total", "absolute_error", "unplanned_demand"]


def compare_days(forecast: DataFrame, totals: DataFrame) -> DataFrame:
    """A row for every day in ``totals``: forecast, actual demand, error, and demand on routes without a forecast."""
    days = totals.select(DAY).distinct()
    planned = forecast.join(F.broadcast(days), DAY, "left_semi").select(*KEYS, FORECAST)
    actual, value = F.coalesce(DEMAND, F.lit(0.0)), F.col(FORECAST)
    has_plan = value.isNotNull()
    return planned.join(totals.select(*KEYS, DEMAND), KEYS, "full").groupBy(DAY).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("forecast_total"),
        F.sum(F.when(has_plan, actual).otherwise(0.0)).alias("actual_total"),
        F.sum(F.when(has_plan, F.abs(actual - value)).otherwise(0.0)).alias("absolute_error"),
        F.sum(F.when(has_plan, 0.0).otherwise(actual)).alias("unplanned_demand"),
    )


def _newest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("newest")).select(*keys, "newest.*")


def read_tracking(spark: SparkSession, table: str) -> DataFrame:
    """The latest comparison of every day that has actual demand so far."""
    measures = ", ".join(f"{name} double" for name in MEASURES)
    return _newest(spark.read.schema(f"day date, {measures}, {BATCH} long").parquet(f"{table}/days"), [DAY], MEASURES)


def track_forecast(
    spark: SparkSession,
    source: str,
    forecast: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Compare ``forecast`` with the raw demand rows that arrive at ``source``, in any batching.

    Rows without a day or outside the forecast days are ignored. ``forecast``
    has to be a stored table that stays as it is, since every batch reads it.
    """
    first, last = forecast.agg(F.min(DAY), F.max(DAY)).first()
    clean = clean_history(read_arrivals(spark, source, max_files_per_trigger))
    totals = clean.where(F.col(DAY).between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy(*KEYS).agg(
        F.sum(DEMAND).alias(DEMAND)
    )
    totals_schema = f"origin string, destination string, {DEMAND} double, {BATCH} long, day date"

    def correct_days(changed: DataFrame, batch_id: int) -> None:
        session, number = changed.sparkSession, F.lit(batch_id).cast("long")
        # Folders by day, so that only the days at hand are read again.
        changed.withColumn(BATCH, number).write.mode("append").partitionBy(DAY).parquet(f"{table}/totals")
        kept = session.read.schema(totals_schema).parquet(f"{table}/totals")
        days = [row[DAY] for row in kept.where(F.col(BATCH) == batch_id).select(DAY).distinct().collect()]
        touched = _newest(kept.where(F.col(DAY).isin(days)), KEYS, [DEMAND])
        rows = compare_days(forecast, touched).withColumn(BATCH, number)
        rows.select(DAY, *MEASURES, BATCH).coalesce(1).write.mode("append").parquet(f"{table}/days")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(correct_days)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_to_end(query)
    return query
