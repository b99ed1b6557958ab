"""The boosted-model jobs on the smoke data, with a small tree count for speed."""

import datetime as dt
import random
import time

import pytest
from routecast.plans import jobs
from routecast.sources.storage import output_path, read_published


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return jobs.BoostedRun(spark, small_dir, trees=8)


def test_forecast_rows_keys_and_values(spark, small_dir, run):
    forecast = run.forecast()
    routes = jobs.route_catalog(spark, small_dir).count()
    rows = forecast.collect()
    assert len(rows) == routes * 30
    assert len({(r.origin, r.destination, r.day) for r in rows}) == len(rows)
    assert all(r.forecast is not None and r.forecast >= 0 for r in rows)
    last = jobs.date_bounds(spark, small_dir).first().last_day
    assert {r.day for r in rows} == {last + dt.timedelta(days=s) for s in range(1, 31)}


def test_holdout_scores_cover_the_last_week(spark, small_dir, run):
    scores = run.holdout_scores().first()
    routes = jobs.route_catalog(spark, small_dir).count()
    assert scores.validation_rows == routes * 7
    assert scores.mae >= 0 and scores.mape >= 0


def test_importance_is_normalised(run):
    rows = run.importance().collect()
    assert [r.feature for r in rows][:4] == ["lag_7", "lag_14", "lag_21", "lag_28"]
    assert len(rows) == 14
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in rows)


def test_identical_training_rows_reuse_the_fitted_model(spark, small_dir, run):
    start = time.perf_counter()
    again = jobs.BoostedRun(spark, small_dir, trees=8)
    assert again.model is run.model
    assert time.perf_counter() - start < 60


def test_short_history_is_refused(spark, tmp_path):
    # A made-up history of 20 days on one route.
    rows = [("A", "B", dt.datetime(2026, 1, 1) + dt.timedelta(days=i), "5", i) for i in range(20)]
    folder = tmp_path / "short"
    spark.createDataFrame(
        rows, "origin_hub string, destination_hub string, ship_date timestamp_ntz, total_desi string, record_id long"
    ).write.parquet(str(folder / "desi_records.parquet"))
    with pytest.raises(ValueError, match="at least 36 history days"):
        jobs.BoostedRun(spark, str(folder), trees=2)




def test_published_boosted_jobs(spark, small_dir, run, tmp_path):
    place = str(tmp_path / "boosted")
    forecast = jobs.boosted_forecast(spark, small_dir, output=place, trees=8)
    keys = [(r.origin, r.destination, r.day) for r in forecast.collect()]
    assert keys == sorted(keys) and len(keys) == jobs.route_catalog(spark, small_dir).count() * 30
    scores = read_published(spark, output_path(spark, "boosted_holdout_scores", small_dir)).collect()
    assert len(scores) == 1 and scores[0].mae >= 0
    both = jobs.method_comparison(spark, small_dir, trees=8)
    assert both.count() == len(keys) and both.where("baseline is null or boosted is null or actual is null").count() == 0
    accuracy = jobs.boosted_accuracy(spark, small_dir, trees=8).first()
    assert accuracy.mae >= 0 and accuracy.rmse >= accuracy.mae


def test_champion_forecast_covers_every_route(spark, small_dir, run):
    rows = jobs.champion_forecast(spark, small_dir, trees=8).collect()
    assert len(rows) == jobs.route_catalog(spark, small_dir).count() * 30
    boosted = {(r.origin, r.destination, r.day): r.forecast for r in run.forecast().collect()}
    chosen = [r for r in rows if r.method == "boosted"]
    assert chosen and all(r.forecast == pytest.approx(boosted[r.origin, r.destination, r.day]) for r in chosen)
    assert all((r.method == "boosted") == (r.boosted_error is not None and r.boosted_error < r.baseline_error) for r in rows)


def test_target_week_is_part_of_the_forecast(spark, small_dir, run):
    week = {(r.origin, r.destination, r.day): r.forecast for r in jobs.boosted_target_week(spark, small_dir, trees=8).collect()}
    forecast = {(r.origin, r.destination, r.day): r.forecast for r in run.forecast().collect()}
    assert week == {key: pytest.approx(value) for key, value in forecast.items() if key[2] <= dt.date(2026, 5, 17)}


def test_short_history_is_refused(spark, tmp_path):
    """42 days leave 35 before the trial week, one too few."""
    rows = [("A", "B", dt.datetime(2026, 1, 1) + dt.timedelta(days=i), "5") for i in range(42)]
    spark.createDataFrame(rows, "a string, b string, c timestamp_ntz, d string").write.parquet(str(tmp_path / "desi_records.parquet"))
    with pytest.raises(ValueError, match="at least 43 history days"):
        jobs.champion_forecast(spark, str(tmp_path), trees=2)
