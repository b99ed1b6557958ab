"""Reconciled forecasts of a small made-up network against a plain solution of the same problem."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from routecast.operators import panel, reconcile
from routecast.operators.reconcile import reconciled_forecasts

FIRST, DAYS = dt.date(2026, 3, 2), 70
HUBS = [(1, "T1", "Ada", "east"), (2, "T2", "Bor", "east"), (3, "T3", "Can", "west"), (4, "T4", "Ada", "north")]
REGION = {"Ada": "east", "T1": "east", "Bor": "east", "Can": "west", "T4": "north"}


def own_forecast(series, day):
    """The baseline method on one daily series, unrounded."""
    overall, recent = np.mean(series), np.mean(series[-28:])
    weekday = (day - FIRST).days % 7
    factor = 1.0 if overall <= 0 else min(max(0.6 + 0.4 * np.mean(series[weekday::7]) / overall, 0.6), 1.4)
    return max(0.0, (0.7 * recent + 0.3 * overall) * factor)


def solve(base, groups, targets):
    """Least squares with no value below zero, one value at a time until nothing moves."""
    x = np.array(base)
    for _ in range(20_000):
        before = x.copy()
        for i in range(len(x)):
            mine = [g for g, members in enumerate(groups) if i in members]
            rest = [targets[g] - (sum(x[j] for j in groups[g]) - x[i]) for g in mine]
            x[i] = max(0.0, (base[i] + sum(rest)) / (1 + len(mine)))
        if np.abs(x - before).max() < 1e-10:
            return x
    raise AssertionError("no solution")


@pytest.fixture(scope="module")
def network(spark):
    rng, rows, series = random.Random(5), [], {}
    for origin in ("Ada", "T1", "Bor", "Can", "elsewhere"):
        for destination in ("Ada", "Can", "T4", "nowhere"):
            if rng.random() < 0.8:
                start = rng.choice([0, 0, 45])
                size = rng.choice([1, 20, 300])
                demand = [0.0] * start + [float(rng.choice([0, rng.randint(-size // 3, size)])) for _ in range(DAYS - start)]
                series[origin, destination] = demand
                rows += [(origin, destination, FIRST + dt.timedelta(days=i), d) for i, d in enumerate(demand)]
    totals = panel.route_day_totals(spark.createDataFrame(rows, "origin string, destination string, day date, demand double"))
    hubs = [(*hub, FIRST, None) for hub in HUBS]
    hubs = spark.createDataFrame(hubs, "hub_id long, hub_code string, hub_name string, region string, opened_on date, closed_on date")
    return series, reconciled_forecasts(totals, panel.date_bounds(totals), hubs, horizon=9).collect()


def test_equals_a_dense_solution(network):
    series, rows = network
    nodes = {("route", *route): [route] for route in series}
    sums = defaultdict(list)
    for origin, destination in series:
        sums["origin", origin, None].append((origin, destination))
        sums["destination", None, destination].append((origin, destination))
        sums["region", REGION.get(origin), REGION.get(destination)].append((origin, destination))
    nodes |= sums
    got = {(r.level, r.origin, r.destination, r.day): r for r in rows}
    assert len(rows) == len(got) == 9 * len(nodes)
    routes = list(series)
    for step in range(1, 10):
        day = FIRST + dt.timedelta(days=DAYS - 1 + step)
        base = {key: own_forecast(np.sum([series[r] for r in members], axis=0), day) for key, members in nodes.items()}
        for key, value in base.items():
            assert got[*key, day].base == pytest.approx(value)
        exact = dict(zip(routes, solve([base["route", *r] for r in routes], [{routes.index(m) for m in g} for g in sums.values()], [base[k] for k in sums])))
        for key, members in nodes.items():
            assert got[*key, day].forecast == pytest.approx(sum(exact[m] for m in members), abs=0.01)
    assert any(r.forecast == 0 < r.base for r in rows if r.level == "route")


def test_returned_rows_add_up(network):
    _, rows = network
    routes = defaultdict(float)
    for r in rows:
        if r.level == "route":
            assert r.forecast >= 0
            routes["origin", r.origin, None, r.day] += r.forecast
            routes["destination", None, r.destination, r.day] += r.forecast
    for r in rows:
        if r.level in ("origin", "destination"):
            assert r.forecast == pytest.approx(routes[r.level, r.origin, r.destination, r.day], abs=1e-9)


def test_few_looks_at_the_routes_reconcile_many_hubs():
    """Made-up forecasts of 60 origins and 60 destinations in 3 regions each, added up without Spark."""
    rng = np.random.default_rng(3)
    routes = np.array([(o, 60 + d, 120 + o % 3 * 3 + d % 3) for o in range(60) for d in range(60) if rng.random() < 0.5])
    own, n, looks = rng.gamma(0.3, 200, (len(routes), 7)), 129, []
    wanted = np.zeros((n, 7))
    np.add.at(wanted, routes.ravel(), np.repeat(own, 3, axis=0))
    wanted *= rng.uniform(0.7, 1.2, wanted.shape)

    class Plain:
        def sums(self, corrections):
            looks.append(corrections)
            values = np.maximum(own - corrections[routes].sum(axis=1), 0)
            totals, sides = np.zeros((n, 7)), []
            np.add.at(totals, routes.ravel(), np.repeat(values, 3, axis=0))
            for side in (0, 1):
                places, where = np.unique(routes[:, side] * n + routes[:, 2], return_inverse=True)
                counts = np.zeros((len(places), 7))
                np.add.at(counts, where, values > 0)
                sides.append((places // n, places % n, counts))
            return totals, reconcile.Network(sides, n), (values**2).sum(axis=0)

    corrections = reconcile.solve_corrections(Plain(), wanted)
    totals = Plain().sums(corrections)[0]
    assert np.abs(corrections + wanted - totals).max() <= reconcile.TOLERANCE
    assert len(looks) <= 30
