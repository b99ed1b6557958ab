"""Rare demand, level shifts, look-alike routes, running quantiles and late records against plain loops."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from routecast.operators import diagnosis, look_alikes, nowcast, panel, quantiles, rare_demand
from routecast.operators.level_shifts import demand_level_shifts, shifts

FIRST = dt.date(2025, 1, 6)
HISTORY = "origin string, destination string, day date, demand double"


def totals_of(spark, routes):
    """Route-day totals and bounds from a list of daily demand for each destination; None leaves a day out."""
    rows = [
        ("A", name, FIRST + dt.timedelta(days=i), float(value))
        for name, values in routes.items() for i, value in enumerate(values) if value is not None
    ]
    totals = panel.route_day_totals(spark.createDataFrame(rows, HISTORY))
    return totals, panel.date_bounds(totals)


# ---------------------------------------------------------------- rare demand


def croston(values):
    size = interval = last = None
    for day, demand in enumerate(values, 1):
        if demand and demand > 0:
            if last is None:
                size, interval = demand, day
            else:
                size += 0.1 * (demand - size)
                interval += 0.1 * (day - last - interval)
            last = day
    return size / max(interval, len(values) - last)


def test_rare_demand_equals_a_plain_loop(spark):
    rng = random.Random(1)
    routes = {f"R{i}": [rng.choice([None, None, 0, -3, rng.randint(1, 50)]) for _ in range(90)] for i in range(30)}
    routes |= {"busy": [5] * 90, "silent": [0] * 90, "once": [None, 8] + [None] * 88, "faded": [4, 0, 4, 0, 4] + [0] * 85}
    totals, bounds = totals_of(spark, routes)
    patterns = diagnosis.demand_patterns(totals, bounds)
    rows = rare_demand.rare_demand_forecast(panel.route_series(totals, bounds), patterns, bounds, 3).collect()
    got = {}
    for row in rows:
        got.setdefault(row.destination, set()).add(row.forecast)
    rare = {r.destination for r in patterns.collect() if r.pattern in ("intermittent", "lumpy")}
    assert set(got) == rare and {"once", "faded"} <= rare and "busy" not in rare and "silent" not in rare
    for name, values in got.items():
        assert list(values) == [pytest.approx(croston(routes[name]))]
    assert len(rows) == 3 * len(rare)


def test_accuracy_of_two_methods(spark):
    days = [FIRST, FIRST + dt.timedelta(days=1)]
    schema = "origin string, destination string, day date, forecast double, pattern string"
    rare = spark.createDataFrame([("A", r, d, 2.0, p) for r, p in (("x", "lumpy"), ("y", "lumpy"), ("z", "intermittent")) for d in days], schema)
    baseline = rare.drop("pattern").withColumn("forecast", F.lit(0.0))
    actual = spark.createDataFrame(
        [("A", "x", days[0], 6.0), ("A", "y", days[1], 2.0), ("A", "other", days[0], 99.0)],
        "origin string, destination string, day date, actual double",
    )
    got = {(r.pattern, r.method): tuple(r)[2:] for r in rare_demand.rare_demand_accuracy({"rare": rare, "baseline": baseline}, actual).collect()}
    # Errors of the rare method on lumpy routes: 4 and -2 on x, -2 and 0 on y.
    assert got == {
        ("lumpy", "rare"): (2, 2.0, pytest.approx(6**0.5), 2.0), ("lumpy", "baseline"): (2, 2.0, pytest.approx(10**0.5), 4.0),
        ("intermittent", "rare"): (1, 2.0, 2.0, 4.0), ("intermittent", "baseline"): (1, 0.0, 0.0, 0.0),
    }


# ---------------------------------------------------------------- level shifts


def cost_of(demand, starts, price=4.0):
    n = len(demand)
    rest = np.array([d - np.mean(demand[i % 7 :: 7]) for i, d in enumerate(demand)])
    edges = [0, *starts, n]
    noise = np.mean(np.diff(rest) ** 2) / 2
    return sum(((rest[a:b] - rest[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + len(starts) * price * np.log(n) * noise


def unpruned(demand, min_days):
    """The cheapest division, trying every one with up to three boundaries."""
    n = len(demand)
    divisions = (
        starts for k in range(4) for starts in itertools.combinations(range(min_days, n - min_days + 1), k)
        if all(b - a >= min_days for a, b in zip(starts, starts[1:]))
    )
    return min(cost_of(demand, starts) for starts in divisions)


def test_pruned_search_is_exact():
    rng = np.random.default_rng(3)
    for trial in range(12):
        demand = rng.normal(0, 1, 64) + np.repeat(rng.choice([0, 2, 5], 4), 16)
        found = shifts(demand, min_days=14)
        assert all(b - a >= 14 for a, b in zip([0, *found], [*found, 64]))
        assert cost_of(demand, found) == pytest.approx(unpruned(demand, 14), rel=1e-9)
        assert shifts(demand * 40, min_days=14) == found


def test_planted_shifts_are_found(spark):
    rng = random.Random(2)
    level = [10] * 60 + [30] * 50 + [5] * 70
    totals, bounds = totals_of(spark, {"moved": [v + rng.choice([-1, 0, 1]) for v in level], "same": [7] * 180, "noisy": [rng.randint(5, 9) for _ in range(180)]})
    rows = demand_level_shifts(panel.route_series(totals, bounds)).orderBy("shift_day").collect()
    assert [(r.destination, (r.shift_day - FIRST).days) for r in rows] == [("moved", 60), ("moved", 110)]
    assert rows[0].before == pytest.approx(10, abs=0.5) and rows[0].after == pytest.approx(30, abs=0.5)
    assert rows[0].after == rows[1].before


# ---------------------------------------------------------------- look-alike routes


def warped_slowly(a, b):
    n, best = len(a), {}
    for i, j in itertools.product(range(n), range(n)):
        if abs(i - j) <= 2:
            ways = [best[w] for w in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if w in best]
            best[i, j] = abs(a[i] - b[j]) + (min(ways) if ways else 0)
    return best[n - 1, n - 1]


def test_nearest_routes_equal_comparing_all(spark):
    rng, days = random.Random(4), 250
    routes = {f"old{i}": [rng.randint(0, 9) * (1 + (d // 7) % rng.randint(2, 6)) for d in range(days)] for i in range(150)}
    for i in range(12):
        age = rng.randint(50, 190)
        routes[f"new{i}"] = [None] * (days - age) + [1] + [rng.randint(0, 9) for _ in range(age - 1)]
    routes |= {"quiet": [0] * (days - 10) + [5] * 10, "twin": routes["old7"]}
    totals, bounds = totals_of(spark, routes)
    rows = look_alikes.look_alike_routes(panel.route_series(totals, bounds), totals).collect()
    expected = {}
    for name, values in routes.items():
        age = sum(v is not None for v in values)
        if not 56 <= age <= 182:
            continue
        n = age // 7
        weeks = {
            other: [sum(v or 0 for v in series[days - 7 * (k + 1) : days - 7 * k]) for k in reversed(range(n))]
            for other, series in routes.items() if other == name or series[days - 183] is not None
        }
        weeks = {k: [v / (sum(w) / n) for v in w] for k, w in weeks.items() if sum(v > 0 for v in w) >= 3}
        if name in weeks:
            mine = weeks.pop(name)
            expected[name] = sorted((round(warped_slowly(mine, w), 9), other) for other, w in weeks.items())[:5]
    got = {}
    for row in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(row.destination, []).append((round(row.distance, 9), row.like_destination))
    assert len(expected) > 6 and got == expected


def test_lower_bound_never_exceeds_the_distance():
    rng = np.random.default_rng(1)
    a, others = rng.random(20), rng.random((300, 20))
    assert (look_alikes.least_distance(a, others) <= look_alikes.warped(a, others) + 1e-12).all()


# ---------------------------------------------------------------- running quantiles


def test_quantiles_stay_within_the_stated_error_in_any_order(spark, tmp_path):
    rng = random.Random(6)
    rows = [("A", "B", FIRST + dt.timedelta(days=rng.randint(0, 80)), round(rng.lognormvariate(3, 1), 2)) for _ in range(40_000)]
    rows += [("A", "C", FIRST, 5.0), ("A", "C", None, 9.0), ("A", "C", FIRST, -1.0), ("A", "C", FIRST, 0.0)]
    history = spark.createDataFrame(rows, HISTORY)
    # The months arrive out of order, and some records of the first one later.
    for number, part in enumerate(["month(day) = 3", "month(day) = 1 and demand < 20", "month(day) = 2", "month(day) = 1 and demand >= 20"]):
        quantiles.add_records(history.where(part), str(tmp_path / "summaries"))
    got = quantiles.running_quantiles(quantiles.read_summaries(spark, str(tmp_path / "summaries"))).collect()
    assert {(r.destination, r.month.month) for r in got} == {("B", 1), ("B", 2), ("B", 3), ("C", 1)}
    for row in got:
        end = dt.date(2025, row.month.month + 1, 1)
        seen = np.array([d for _, to, day, d in rows if to == row.destination and day and day < end and d > 0])
        assert row.records == len(seen) and row.p50 <= row.p90 <= row.p99
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (seen < value).mean() <= share + 0.01 and (seen <= value).mean() >= share - 0.01
            assert seen.min() <= value <= seen.max()


# ---------------------------------------------------------------- late records


def test_nowcast_adds_what_is_usually_late(spark):
    """Half of the settled demand arrived on its day, the rest two days later."""
    last = FIRST + dt.timedelta(days=199)
    rows = []
    for i in range(200):
        day = FIRST + dt.timedelta(days=i)
        rows += [("A", "B", day, 10.0, day), ("A", "B", day, 10.0, day + dt.timedelta(days=2))]
    rows += [("Z", "B", None, 4.0, last), ("Q", "B", FIRST, 0.0, FIRST - dt.timedelta(days=3))]
    records = spark.createDataFrame(rows, HISTORY + ", loaded_at date")
    got = {(r.origin, (last - r.day).days): tuple(r)[2:] for r in nowcast.demand_nowcast(records).collect()}
    assert len(got) == 2 * 28
    assert got["A", 0] == got["A", 1] == (10.0, 20.0, 20.0)
    assert got["A", 2] == got["A", 27] == (20.0, 20.0, 20.0)
    assert got["Q", 5] == (0.0, 0.0, 0.0)


def test_nowcast_without_settled_days_estimates_nothing(spark):
    records = spark.createDataFrame([("A", "B", FIRST, 3.0, FIRST)], HISTORY + ", loaded_at date")
    rows = nowcast.demand_nowcast(records).collect()
    assert len(rows) == 28 and all(r.estimated is None for r in rows)
    assert {r.known for r in rows if r.day == FIRST} == {3.0}


# ---------------------------------------------------------------- implausible records


def test_outliers_are_measured_against_the_median_of_each_route(spark):
    rng = random.Random(4)
    records, key = [], itertools.count(1)
    for i in range(40):
        amounts = [rng.choice([5.0, 5.01, 5.02, 80.0, 0.0, -500.0, rng.lognormvariate(1, 4)]) for _ in range(rng.randint(1, 60))]
        records += [(next(key), "A", f"R{i}", FIRST if rng.random() < 0.9 else None, a) for a in amounts]
    # Four positive records are too few, and a fifth only counts if it is no copy.
    records += [(next(key), "A", "few", FIRST, a) for a in (1.0, 1.0, 1.0, 900.0)] + [(next(key), "A", "silent", FIRST, 0.0)]
    expected = set()
    for route in {r[2] for r in records}:
        own = [r for r in records if r[2] == route]
        positive = [r[4] for r in own if r[4] > 0]
        if len(positive) >= 5:
            expected |= {(*r, float(np.median(positive))) for r in own if r[4] > 20 * np.median(positive)}
    copies = records + [r for r in records if rng.random() < 0.5] + records[-2:] * 9
    found = diagnosis.demand_outliers(spark.createDataFrame(copies, f"record_id long, {HISTORY}")).collect()
    assert len(expected) > 10 and len(found) == len(expected)
    assert {tuple(r) for r in found} == expected
    empty = spark.createDataFrame([], f"record_id long, {HISTORY}")
    assert diagnosis.demand_outliers(empty).count() == 0
