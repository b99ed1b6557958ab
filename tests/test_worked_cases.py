"""Worked cases on small hand-built histories (hub names "A" and "B" are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from routecast.operators import baseline as base
from routecast.operators import features as feat
from routecast.operators import network, panel
from routecast.sources.history import clean_history

MONDAY = dt.date(2026, 1, 5)
RAW_SCHEMA = "origin_hub string, destination_hub string, ship_date timestamp_ntz, total_desi string"


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _series_rows(values, start=MONDAY, route=("A", "B")):
    return [
        (route[0], route[1], dt.datetime.combine(start + dt.timedelta(days=i), dt.time()), str(v))
        for i, v in enumerate(values)
    ]


def _baseline(spark, rows, horizon=7):
    totals = panel.route_day_totals(clean_history(_raw(spark, rows)))
    out = base.baseline_forecast(totals, panel.date_bounds(totals), horizon)
    return {(r.origin, r.destination, r.day.weekday()): r.forecast for r in out.collect()}


def _by_weekday(result, route=("A", "B")):
    return [result[(route[0], route[1], w)] for w in range(7)]


def test_flat_history(spark):
    assert _by_weekday(_baseline(spark, _series_rows([10] * 35))) == [10.0] * 7


def test_level_shift(spark):
    assert _by_weekday(_baseline(spark, _series_rows([10] * 7 + [20] * 28))) == [19.4] * 7


def test_upper_clamp(spark):
    values = [70 if i % 7 == 0 else 0 for i in range(28)]
    assert _by_weekday(_baseline(spark, _series_rows(values))) == [14.0] + [6.0] * 6


def test_lower_clamp(spark):
    assert _by_weekday(_baseline(spark, _series_rows([-10, 30]))) == [6.0, 14.0] + [10.0] * 5


def test_unseen_weekdays_use_the_overall_mean(spark):
    assert _by_weekday(_baseline(spark, _series_rows([10, 20, 30]))) == [16.0, 20.0, 24.0] + [20.0] * 4


@pytest.mark.parametrize("value", [0, -5])
def test_non_positive_history(spark, value):
    assert _by_weekday(_baseline(spark, _series_rows([value] * 7))) == [0.0] * 7


def test_global_calendar_pads_late_routes(spark):
    rows = _series_rows([7] * 7) + _series_rows([14], route=("B", "A"))
    result = _baseline(spark, rows)
    assert _by_weekday(result) == [7.0] * 7
    assert _by_weekday(result, ("B", "A")) == [2.8] + [1.2] * 6


def test_dirty_rows(spark):
    rows = [
        (" A ", "B", dt.datetime(2026, 1, 5, 8, 0), "5"),
        ("A", "B", dt.datetime(2026, 1, 5, 17, 30), "7"),
        ("A", "B", dt.datetime(2026, 1, 7, 0, 0), "abc"),
    ]
    assert _by_weekday(_baseline(spark, rows)) == [5.6, 2.4, 2.4, 4.0, 4.0, 4.0, 4.0]


def test_cleaning_rules(spark):
    nbsp = " "
    rows = [
        (f"\t{nbsp}Ağrı Merkez\n", "İzmir ", dt.datetime(2026, 1, 5, 10, 0), "12,5"),
        ("AĞRI MERKEZ", "İzmir", None, "-3.25"),
        (None, "İzmir", dt.datetime(2026, 1, 5), "1"),
        ("", "x", dt.datetime(2026, 1, 6), "NaN"),
        ("x", "y", dt.datetime(2026, 1, 6), "#DEĞER!"),
        ("x", "y", dt.datetime(2026, 1, 6), "+4."),
    ]
    got = [tuple(r) for r in clean_history(_raw(spark, rows)).collect()]
    assert got == [
        ("Ağrı Merkez", "İzmir", MONDAY, 0.0),
        ("AĞRI MERKEZ", "İzmir", None, -3.25),
        ("", "x", dt.date(2026, 1, 6), 0.0),
        ("x", "y", dt.date(2026, 1, 6), 0.0),
        ("x", "y", dt.date(2026, 1, 6), 4.0),
    ]


def test_too_few_columns(spark):
    raw = spark.createDataFrame([("A", "B", "2026-01-05")], "a string, b string, c string")
    with pytest.raises(ValueError):
        clean_history(raw)


def _panel_40(spark, extra_route=False):
    rows = _series_rows(range(40))
    if extra_route:
        rows += _series_rows([(i * 37) % 11 for i in range(40)], route=("C", "D"))
    totals = panel.route_day_totals(clean_history(_raw(spark, rows)))
    bounds = panel.date_bounds(totals)
    return panel.route_series(totals, bounds), bounds


@pytest.mark.parametrize("extra_route", [False, True])
def test_features_and_split(spark, extra_route):
    series, bounds = _panel_40(spark, extra_route)
    table = feat.holdout_split(feat.feature_table(series), bounds)
    rows = table.where((F.col("origin") == "A")).orderBy("day").collect()
    assert len(rows) == 12
    first = rows[0]
    assert (first.demand, first.lag_7, first.lag_14, first.lag_21, first.lag_28) == (28, 21, 14, 7, 0)
    assert (first.rolling_mean_7, first.rolling_mean_14) == (24.0, 20.5)
    assert [r.split for r in rows] == ["train"] * 5 + ["validate"] * 7
    step = feat.next_step_features(feat.recursion_state(series)).where(F.col("origin") == "A").first()
    assert (step.lag_7, step.lag_14, step.lag_21, step.lag_28) == (33.0, 33.5, 33.5, 33.5)
    assert (step.rolling_mean_7, step.rolling_mean_14) == (36.0, 33.5)


CALENDAR_CASES = [
    ("2024-02-29", 3, 0, 0, 1, 0, 0),
    ("2026-01-01", 3, 0, 1, 0, 1, 0),
    ("2026-03-18", 2, 0, 0, 0, 0, 0),
    ("2026-03-22", 6, 1, 0, 0, 1, 0),
    ("2026-05-30", 5, 1, 0, 0, 1, 0),
    ("2026-05-31", 6, 1, 0, 1, 0, 0),
    ("2026-11-08", 6, 1, 0, 0, 0, 1),
    ("2026-11-15", 6, 1, 0, 0, 0, 0),
    ("2026-11-30", 0, 0, 0, 1, 0, 1),
    ("2027-03-20", 5, 1, 0, 0, 0, 0),
    ("2027-04-23", 4, 0, 0, 0, 1, 0),
]


def test_calendar_flags(spark):
    days = spark.createDataFrame([(dt.date.fromisoformat(c[0]),) for c in CALENDAR_CASES], "day date")
    got = {
        r.day.isoformat(): (r.day_of_week, r.is_weekend, r.is_month_start, r.is_month_end, r.is_holiday, r.is_discount_season)
        for r in feat.calendar_features(days).collect()
    }
    assert got == {c[0]: tuple(c[1:]) for c in CALENDAR_CASES}


def test_short_history_is_refused_by_the_recursion_jobs(spark, tmp_path):
    from routecast.plans import jobs

    # A made-up history of 20 days on one route.
    rows = [(r[0], r[1], r[2], r[3], i) for i, r in enumerate(_series_rows([5] * 20))]
    folder = tmp_path / "short"
    spark.createDataFrame(rows, RAW_SCHEMA + ", record_id long").write.parquet(str(folder / "desi_records.parquet"))
    for job in (jobs.next_step_features, jobs.seasonal_naive_recursive_forecast):
        with pytest.raises(ValueError, match="at least 29"):
            job(spark, str(folder))


def test_forecast_peaks_count_empty_days_as_zero(spark):
    steady = _series_rows([10] * 34 + [30])
    faded = _series_rows([100] * 7, route=("A", "C"))
    # An undated row with a large demand stays out of the recent window.
    faded.append(("A", "C", None, "900"))
    negative = [("C", "A", dt.datetime.combine(MONDAY + dt.timedelta(days=34), dt.time()), "-5")]
    # One small delivery at the end of a route that once was busy.
    revived = _series_rows([100] * 7 + [0] * 27 + [1], route=("A", "D"))
    totals = panel.route_day_totals(clean_history(_raw(spark, steady + faded + negative + revived)))
    bounds = panel.date_bounds(totals)
    peaks = {(r.origin, r.destination): r.recent_peak for r in base.recent_peaks(totals, bounds).collect()}
    assert peaks == {("A", "B"): 30.0, ("A", "C"): 0.0, ("C", "A"): 0.0, ("A", "D"): 1.0}
    alerts = base.forecast_peaks(base.baseline_forecast(totals, bounds, 7), base.recent_peaks(totals, bounds))
    got = alerts.collect()
    # A silent route has a forecast too (6.0 a day), but no peak that it could exceed.
    assert {(r.origin, r.destination, r.recent_peak) for r in got} == {("A", "D", 1.0)}
    assert len(got) == 7 and all(r.forecast > 2 for r in got)


def test_hub_opening_gaps(spark):
    # Made-up hub master data: A opened long before the history, B on its tenth day.
    hubs = spark.createDataFrame(
        [
            (1, "H1", "A", "North", MONDAY - dt.timedelta(days=100), None),
            (2, "H2", "B", "South", MONDAY + dt.timedelta(days=10), None),
        ],
        "hub_id long, hub_code string, hub_name string, region string, opened_on date, closed_on date",
    )
    late = _series_rows([5] * 10, start=MONDAY + dt.timedelta(days=10))
    # A record before B opened, one day that is therefore not padded.
    early = _series_rows([1], start=MONDAY + dt.timedelta(days=3))
    by_code = _series_rows([2] * 20, route=("A", "H2"))
    unknown = _series_rows([4] * 20, route=("A", "C"))
    totals = panel.route_day_totals(clean_history(_raw(spark, late + early + by_code + unknown)))
    got = {
        (r.origin, r.destination): (r.opened_on, r.calendar_days, r.days_before_opening, r.padded_days)
        for r in network.hub_opening_gaps(totals, panel.date_bounds(totals), hubs).collect()
    }
    opened = MONDAY + dt.timedelta(days=10)
    assert got == {("A", "B"): (opened, 20, 10, 9), ("A", "H2"): (opened, 20, 10, 0)}
