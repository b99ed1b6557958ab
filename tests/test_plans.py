"""Plan shape and row order of the published jobs."""

from routecast.operators import panel
from routecast.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_baseline_stays_on_the_jvm(spark, small_dir):
    plan = _plan(jobs.compute_baseline_forecast(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # The baseline reads the materialised route-day totals, not the raw table.
    assert "desi_records" not in plan


def test_route_day_totals_prune_columns_and_combine_map_side(spark, small_dir):
    plan = _plan(panel.route_day_totals(jobs.history(spark, small_dir)))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # Only the four bound columns are read from the history.
    assert "ReadSchema: struct<origin_hub:string,destination_hub:string,ship_date:timestamp_ntz,total_desi:string>" in plan
    # Partial aggregation before the shuffle on the route-day key.
    assert plan.count("HashAggregate") >= 2


def test_baseline_forecast_is_ordered_by_day_then_route(spark, small_dir):
    rows = [(r.day, r.origin, r.destination) for r in jobs.baseline_forecast(spark, small_dir).collect()]
    assert rows == sorted(rows)


def test_baseline_forecast_rows(spark, small_dir):
    forecast = jobs.baseline_forecast(spark, small_dir)
    routes = jobs.route_catalog(spark, small_dir).count()
    assert forecast.count() == routes * 31
    assert forecast.where("forecast < 0").count() == 0


def test_seasonal_naive_forecast_is_non_negative_and_complete(spark, small_dir):
    out = jobs.seasonal_naive_recursive_forecast(spark, small_dir)
    routes = jobs.route_catalog(spark, small_dir).count()
    assert out.count() == routes * 30
    assert out.where("forecast < 0").count() == 0


def test_additive_forecast_rows(spark, small_dir):
    out = jobs.additive_forecast(spark, small_dir)
    routes = jobs.route_catalog(spark, small_dir).count()
    assert out.count() == routes * 31
    assert out.where("forecast < 0 or forecast is null").count() == 0


def test_forecast_peaks_join_reuses_the_route_partitioning(spark, small_dir):
    plan = _plan(jobs.forecast_peaks(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # One shuffle per route aggregate (statistics and peaks); the join adds none.
    assert plan.count("Exchange hashpartitioning") == 2


def test_hub_opening_gaps_shuffle_route_rows_once(spark, small_dir):
    plan = _plan(jobs.hub_opening_gaps(spark, small_dir))
    # Route-day rows move only in the aggregation by route; the hub side is
    # deduplicated by hub text (two small exchanges) and broadcast.
    assert plan.count("Exchange hashpartitioning(origin") == 1
    assert "SortMergeJoin" not in plan
