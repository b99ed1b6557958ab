"""Properties of the panel, the baseline and the features on generated histories.

Hub names and demand values here are made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from routecast.operators import baseline as base
from routecast.operators import features as feat
from routecast.operators import panel
from routecast.sources.history import clean_history

RAW_SCHEMA = "origin_hub string, destination_hub string, ship_date timestamp_ntz, total_desi string"
START = dt.date(2025, 1, 6)


def _random_rows(seed=7, routes=6, days=70, rows=400):
    rng = random.Random(seed)
    hubs = ["Kuzey", "Güney", "Doğu", "Batı"]
    pairs = [(a, b) for a in hubs for b in hubs if a != b][:routes]
    out = []
    for _ in range(rows):
        a, b = rng.choice(pairs)
        day = START + dt.timedelta(days=rng.randrange(days))
        stamp = dt.datetime.combine(day, dt.time(rng.randrange(24), rng.randrange(60)))
        value = rng.choice([f"{rng.uniform(-5, 80):.2f}", "abc", "12,5", None, str(rng.randrange(100))])
        out.append((a, b, stamp, value))
    return out


def _totals(spark, rows):
    return panel.route_day_totals(clean_history(spark.createDataFrame(rows, RAW_SCHEMA)))


def test_gap_filling_preserves_totals(spark):
    totals = _totals(spark, _random_rows())
    bounds = panel.date_bounds(totals)
    dense = panel.dense_panel(panel.route_series(totals, bounds))
    n_days = bounds.first().days
    routes = panel.routes(totals).count()
    assert dense.count() == routes * n_days
    got = {(r.origin, r.destination): round(r.s, 6) for r in dense.groupBy("origin", "destination").agg(F.sum("demand").alias("s")).collect()}
    want = {
        (r.origin, r.destination): round(r.s, 6)
        for r in panel.daily_demand(totals).groupBy("origin", "destination").agg(F.sum("demand").alias("s")).collect()
    }
    assert got == want


def test_baseline_ignores_row_order_and_repeats_weekly(spark):
    rows = _random_rows()
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)

    def forecast(rs):
        totals = _totals(spark, rs)
        return base.baseline_forecast(totals, panel.date_bounds(totals), 31)

    first = {(r.origin, r.destination, r.day): r.forecast for r in forecast(rows).collect()}
    second = {(r.origin, r.destination, r.day): r.forecast for r in forecast(shuffled).collect()}
    assert first == second
    assert all(v >= 0 for v in first.values())
    for (o, d, day), v in first.items():
        later = (o, d, day + dt.timedelta(days=7))
        if later in first:
            assert first[later] == v


def test_features_never_look_ahead_or_across_routes(spark):
    rows = _random_rows(seed=11)
    changed_day = START + dt.timedelta(days=40)
    target = (rows[0][0], rows[0][1])
    changed = rows + [(target[0], target[1], dt.datetime.combine(changed_day, dt.time(9)), "1000")]

    def table(rs):
        totals = _totals(spark, rs)
        # Keep the same calendar in both runs.
        bounds = panel.date_bounds(_totals(spark, rows))
        return {
            (r.origin, r.destination, r.day): tuple(r)[3:]
            for r in feat.feature_table(panel.route_series(totals, bounds)).collect()
        }

    before, after = table(rows), table(changed)
    for key, value in before.items():
        if (key[0], key[1]) != target or key[2] < changed_day:
            assert after[key] == value
    assert before[(target[0], target[1], changed_day)] != after[(target[0], target[1], changed_day)]
