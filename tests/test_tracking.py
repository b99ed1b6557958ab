"""A fixed forecast tracked over a stream: late rows, any batching, stops in between."""

import datetime as dt
import os

import pytest

from conftest import duck_for, normalise
from routecast.plans import jobs
from routecast.plans.sql import check_sql
from routecast.streaming import tracking

DAYS = [dt.date(2026, 5, 11) + dt.timedelta(days=i) for i in range(3)]
RAW = "origin string, destination string, shipped date, total string"


@pytest.fixture
def forecast(spark, tmp_path):
    rows = [("A", "B", day, 10.0) for day in DAYS] + [("A", "C", day, 4.0) for day in DAYS]
    spark.createDataFrame(rows, "origin string, destination string, day date, forecast double").write.parquet(str(tmp_path / "plan"))
    return spark.read.parquet(str(tmp_path / "plan"))


def test_late_rows_correct_earlier_days_across_stops(spark, tmp_path, forecast):
    source, table, progress = (str(tmp_path / name) for name in ("arrivals", "tracking", "progress"))

    def arrive_and_run(rows):
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(source)
        tracking.track_forecast(spark, source, forecast, table, progress)
        return {r.day: tuple(r)[1:] for r in tracking.read_tracking(spark, table).collect()}

    first = arrive_and_run([(" A", "B", DAYS[0], "7"), ("A", "B", DAYS[1], "oops"), ("A", "X", DAYS[1], "5"), ("A", "B", None, "9")])
    assert first == {DAYS[0]: (14.0, 7.0, 3.0 + 4.0, 0.0), DAYS[1]: (14.0, 0.0, 14.0, 5.0)}
    # A late row of the first day, a repeated one, and rows outside the forecast days.
    later = arrive_and_run([("A", "B", DAYS[0], "6"), ("A", "X", DAYS[1], "5"), ("A", "B", dt.date(2026, 5, 10), "9"), (None, "B", DAYS[2], "1")])
    assert later == {DAYS[0]: (14.0, 13.0, 3.0 + 4.0, 0.0), DAYS[1]: (14.0, 0.0, 14.0, 10.0)}
    assert later == arrive_and_run([("A", "B", dt.date(2027, 1, 1), "1")])


def test_batching_changes_nothing(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "desi_actuals.parquet"))
    raw.repartition(5).write.parquet(str(tmp_path / "arrivals"))
    plan = str(tmp_path / "plan")
    jobs.compute_baseline_forecast(spark, small_dir).write.parquet(plan)
    table = str(tmp_path / "tracking")
    tracking.track_forecast(
        spark, str(tmp_path / "arrivals"), spark.read.parquet(plan), table, str(tmp_path / "progress"), max_files_per_trigger=1
    )
    expected = duck_for(small_dir).execute(check_sql("forecast_tracking_stream")).fetchall()
    assert normalise(tracking.read_tracking(spark, table).collect()) == normalise(expected)
