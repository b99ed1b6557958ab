"""Published tables and streams across runs, failures and separate Spark applications."""

import datetime as dt
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from routecast.operators import features as feat
from routecast.operators import panel
from routecast.plans import jobs
from routecast.sources.storage import latest_version, read_published, write_and_read

APPLICATION = """
import json, sys
from routecast.plans import jobs
from routecast.session import build_session
from routecast.sources.storage import output_path, read_published
spark = build_session("local[2]", shuffle_partitions=2, checkpoint_dir=sys.argv[1])
spark.sparkContext.setLogLevel("ERROR")
data = sys.argv[2]
totals = jobs.daily_demand_stream(spark, data)
clean = jobs.history_load_stream(spark, data)
jobs.baseline_forecast(spark, data, horizon=int(sys.argv[3]))
forecast = read_published(spark, output_path(spark, "baseline_forecast", data))
print("RESULT", json.dumps([totals.agg({"records": "sum"}).first()[0], clean.count(), forecast.select("day").distinct().count()]))
"""


def test_a_second_application_resumes_streams_and_replaces_the_forecast(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(jobs.__file__)))
    environment = os.environ | {"PYTHONPATH": os.pathsep.join([os.path.dirname(root), os.environ.get("PYTHONPATH", "")])}
    results = []
    for horizon in ("31", "7"):
        ran = subprocess.run(
            [sys.executable, "-c", APPLICATION, str(tmp_path / "shared"), small_dir, horizon],
            capture_output=True, text=True, env=environment, timeout=600,
        )
        assert "RESULT" in ran.stdout, ran.stderr[-2000:]
        results.append(json.loads(ran.stdout.split("RESULT")[1]))
    # Nothing is counted or appended twice, and only the new forecast is left.
    assert results[0][:2] == results[1][:2]
    assert [r[2] for r in results] == [31, 7]


def test_earlier_frames_and_outputs_survive(spark, tmp_path):
    path = str(tmp_path / "table")
    first = write_and_read(spark.range(3), path)
    second = write_and_read(spark.range(5), path)
    assert (first.count(), second.count()) == (3, 5)
    broken = spark.range(4).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_and_read(broken, path)
    assert read_published(spark, path).count() == 5
    write_and_read(spark.range(7), path)
    assert read_published(spark, path).count() == 7


def test_forecast_under_native_headers_at_a_chosen_place(spark, small_dir, tmp_path):
    place = str(tmp_path / "forecast")
    got = jobs.baseline_forecast(spark, small_dir, output=place, horizon=3, headers=panel.NATIVE_FORECAST_HEADERS)
    assert got.columns == list(panel.NATIVE_FORECAST_HEADERS)
    assert latest_version(spark, place) and got.select(got.columns[2]).distinct().count() == 3


@pytest.fixture
def series(spark):
    """Made-up demand of one route from 2026-12-01 to 2027-01-31."""
    day = dt.date(2026, 12, 1)
    totals = spark.createDataFrame(
        [("A", "B", day + dt.timedelta(days=i), float(i), 1) for i in range(62)],
        "origin string, destination string, day date, demand double, records long",
    )
    return panel.route_series(totals, panel.date_bounds(totals))


def test_features_need_no_window_sort_or_shuffle(series):
    from routecast.sources.storage import lineage_cut

    plan = feat.feature_table(lineage_cut(series))._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Window", "Sort", "Exchange"))


def test_forecast_ranges_use_the_places_of_past_errors(spark):
    from routecast.operators.network import hub_forecast_ranges

    day = dt.date(2026, 1, 1)
    past = [("A", "B", day + dt.timedelta(days=i), 10.0, 10.0 + i) for i in range(11)]
    forecast = [("A", "B", dt.date(2026, 3, 1), 5.0), ("A", "C", dt.date(2026, 3, 1), 1.5), ("N", "B", dt.date(2026, 3, 1), 2.0)]
    key = "origin string, destination string, day date, forecast double"
    got = hub_forecast_ranges(spark.createDataFrame(forecast, key), spark.createDataFrame(past, f"{key}, actual double"))
    # Eleven errors 0..10: the places 0.1 * 11 and 0.9 * 11, rounded up, are 2 and 10.
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in got.collect()) == [("A", 6.5, 7.5, 15.5, 11), ("N", 2.0, None, None, 0)]
