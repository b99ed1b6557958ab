"""Route, hub and region forecasts that add up.

Every level is forecast by itself, and the forecasts are then changed as little
as possible (in squares) so that each hub and region equals the sum of its
routes and no route falls below zero.

A route's value turns out to be its own forecast less one correction for each of
the three sums it belongs to, cut off at zero. So the unknowns are one number
for every hub and pair of regions, as in fitting a model: they are kept on the
driver and improved by a quasi-Newton method, while each step's sums over all
routes are taken by Spark. How many routes each hub has in each pair of regions
tells how the corrections act on each other, so few steps are needed. The forecasts repeat every week, so the seven
weekdays are solved together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.columns import DAY, DEMAND, DESTINATION, FORECAST, ORIGIN, ROUTE
from routecast.functions.calendar import day_of_week
from routecast.operators.baseline import route_statistics
from routecast.operators.network import hub_directory
from routecast.operators.panel import forecast_grid, horizon_calendar
from routecast.session import ship_library
from routecast.sources.storage import lineage_cut

WEEKDAYS = 7
#: Sums over routes are a vector on the driver; more of them than this are refused.
MAX_SUMS = 2_000_000
#: No forecast is further from the exact solution than about this much.
TOLERANCE = 0.002
STEPS, MEMORY = 400, 20


def _weekly_forecast(totals: DataFrame, bounds: DataFrame) -> DataFrame:
    """The unrounded baseline forecast of each key for the seven weekdays."""
    level = F.col("level")
    values = F.transform("factors", lambda factor: F.greatest(level * factor, F.lit(0.0)))
    return route_statistics(totals, bounds).select(*ROUTE, values.alias("base"))


def _add_up(places: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sums of the rows that belong to each of ``n`` places."""
    width = rows.shape[1]
    cells = (places[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, weights=rows.ravel(), minlength=n * width).reshape(n, width)


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=0)


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``, and zero where ``b`` is not above zero."""
    return np.divide(a, b, out=np.zeros_like(a), where=b > 0)


class Network:
    """How the sums answer to the corrections, from the number of routes of each hub in each pair of regions.

    Which origins share a route with which destinations is not known here: the
    routes of a pair of regions are taken as spread evenly over its hubs. That
    is close enough to reach the solution in few steps.
    """

    def __init__(self, sides: list[tuple[np.ndarray, np.ndarray, np.ndarray]], n: int):
        # (hubs, pairs, routes) of the origins and of the destinations.
        self.sides, self.n = sides, n
        self.in_pairs = _add_up(sides[0][1], sides[0][2], n)
        self.counts = self.in_pairs + sum(_add_up(hubs, routes, n) for hubs, _, routes in sides)

    def answer(self, x: np.ndarray) -> np.ndarray:
        """How far the sums and their corrections come apart when the corrections grow by ``x``."""
        totals = [_add_up(pairs, routes * x[hubs], self.n) for hubs, pairs, routes in self.sides]
        out = x + self.in_pairs * x + totals[0] + totals[1]
        for (hubs, pairs, routes), others in zip(self.sides, reversed(totals)):
            shared = x + _ratio(others, self.in_pairs)
            out += _add_up(hubs, routes * (x[hubs] + shared[pairs]), self.n)
        return out

    def solve(self, wanted: np.ndarray) -> np.ndarray:
        """The corrections that are answered by ``wanted``, by conjugate gradients."""
        x, rest = np.zeros_like(wanted), wanted.copy()
        way = scaled = rest / (1 + self.counts)
        size = first = _dot(rest, scaled)
        for _ in range(STEPS):
            if (size <= 1e-16 * first).all():
                break
            answer = self.answer(way)
            length = _ratio(size, _dot(way, answer))
            x, rest = x + length * way, rest - length * answer
            scaled = rest / (1 + self.counts)
            size, before = _dot(rest, scaled), size
            way = scaled + _ratio(size, before) * way
        return x


class _Routes:
    """The routes with their own forecasts and the places of the three sums that each belongs to."""

    def __init__(self, routes: DataFrame, ids: np.ndarray):
        self.routes, self.ids = routes, ids

    def sums(self, corrections: np.ndarray) -> tuple[np.ndarray, Network, np.ndarray]:
        """Totals of every sum, the network of the routes above zero, and the squares over all routes.

        The routes are added up for each hub and pair of regions; the sums follow from those.
        """
        ids, n = self.ids, len(self.ids)
        names = [f"v{i}" for i in range(2 * WEEKDAYS)]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                base = batch.column("base").flatten().to_numpy().reshape(-1, WEEKDAYS)
                a, b, c = (np.searchsorted(ids, batch.column(name).to_numpy()) for name in ("a", "b", "c"))
                values = np.maximum(base - corrections[a] - corrections[b] - corrections[c], 0)
                places, where = np.unique(np.concatenate([a * n + c, (n + b) * n + c]), return_inverse=True)
                both = np.hstack([values, values > 0])
                squares = np.append((values**2).sum(axis=0), np.zeros(WEEKDAYS))
                rows = np.vstack([_add_up(where, np.vstack([both, both]), len(places)), squares])
                yield pa.RecordBatch.from_arrays([pa.array(np.append(places, -1)), *map(pa.array, rows.T.copy())], names=["place", *names])

        schema = "place long, " + ", ".join(f"{name} double" for name in names)
        added = self.routes.mapInArrow(add, schema).groupBy("place").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
        place = added.column("place").to_numpy()
        rows = np.column_stack([added.column(name).to_numpy() for name in names])
        totals, sides = np.zeros((n, WEEKDAYS)), []
        for side in (0, 1):
            mine = (place >= 0) & (place // (n * n) == side)
            hubs, pairs = place[mine] // n % n, place[mine] % n
            totals += _add_up(hubs, rows[mine, :WEEKDAYS], n)
            sides.append((hubs, pairs, rows[mine, WEEKDAYS:]))
            if side == 0:
                totals += _add_up(pairs, rows[mine, :WEEKDAYS], n)
        return totals, Network(sides, n), rows[place < 0, :WEEKDAYS].sum(axis=0)


def solve_corrections(routes: _Routes, base: np.ndarray, tolerance: float = TOLERANCE) -> np.ndarray:
    """The correction of every sum and weekday, with which the sums miss their own forecasts by just as much."""
    def look(corrections: np.ndarray) -> tuple[np.ndarray, np.ndarray, Network]:
        totals, network, squares = routes.sums(corrections)
        value = squares / 2 + _dot(corrections, corrections) / 2 + _dot(corrections, base)
        return value, corrections + base - totals, network

    here = np.zeros_like(base)
    value, slope, network = look(here)
    moves: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for _ in range(STEPS):
        open_ = np.sqrt(_dot(slope, slope)) > tolerance
        if not open_.any():
            return here
        way, shares = slope.copy(), []
        for moved, bent, weight in reversed(moves):
            shares.append(weight * _dot(moved, way))
            way -= shares[-1] * bent
        way = network.solve(way)
        for (moved, bent, weight), share in zip(moves, reversed(shares)):
            way += moved * (share - weight * _dot(bent, way))
        way *= -1.0 * open_
        length = np.ones(WEEKDAYS)
        while True:
            new_value, new_slope, network = look(here + length * way)
            # Near the solution only rounding is left of the gain.
            allowed = value + 1e-4 * length * _dot(slope, way) + 1e-12 * np.abs(value)
            if (new_value <= allowed).all() or length.min() < 1e-6:
                break
            length = np.where(new_value <= allowed, length, length / 2)
        moved, bent = length * way, new_slope - slope
        moves = [*moves[1 - MEMORY :], (moved, bent, _ratio(np.ones(WEEKDAYS), _dot(moved, bent)))]
        here, value, slope = here + moved, new_value, new_slope
    raise RuntimeError(f"the forecasts were not reconciled within {STEPS} steps")


def reconciled_forecasts(totals: DataFrame, bounds: DataFrame, hubs: DataFrame, horizon: int = 31) -> DataFrame:
    """Own and reconciled forecast of every route, origin, destination and pair of regions, for each day.

    A hub text belongs to the region of the hub whose name or code it is, or to
    the region null.
    """
    ship_library(totals.sparkSession)
    regions = hub_directory(hubs).select("hub_text", "region")
    placed = totals
    for side in ROUTE:
        named = regions.select(F.col("hub_text").alias(side), F.col("region").alias(f"{side}_region"))
        placed = placed.join(named, side, "left")
    nothing = F.lit(None).cast("string")
    keys = {
        "origin": (F.col(ORIGIN), nothing), "destination": (nothing, F.col(DESTINATION)),
        "region": (F.col(f"{ORIGIN}_region"), F.col(f"{DESTINATION}_region")),
    }
    sums = None
    for name, (origin, destination) in keys.items():
        level = placed.select(origin.alias(ORIGIN), destination.alias(DESTINATION), DAY, DEMAND)
        part = _weekly_forecast(level, bounds).select(F.lit(name).alias("kind"), *ROUTE, "base")
        sums = part if sums is None else sums.union(part)
    sums = lineage_cut(sums.withColumn("id", F.monotonically_increasing_id()))
    if sums.count() > MAX_SUMS:
        raise ValueError(f"more than {MAX_SUMS} hubs and pairs of regions to reconcile")
    known = sorted((row.id, row.base) for row in sums.select("id", "base").collect())

    routes = _weekly_forecast(totals, bounds)
    for side in ROUTE:
        named = regions.select(F.col("hub_text").alias(side), F.col("region").alias(f"{side}_region"))
        routes = routes.join(named, side, "left")
    for column, (name, (origin, destination)) in zip("abc", keys.items()):
        these = sums.where(F.col("kind") == name).select(F.col("id").alias(column), F.col(ORIGIN).alias("_o"), F.col(DESTINATION).alias("_d"))
        routes = routes.join(these, origin.eqNullSafe(F.col("_o")) & destination.eqNullSafe(F.col("_d"))).drop("_o", "_d")
    routes = lineage_cut(routes.select(*ROUTE, "base", "a", "b", "c"))
    ids = np.array([i for i, _ in known], dtype=np.int64)
    corrections = solve_corrections(_Routes(routes, ids), np.array([b for _, b in known]).reshape(-1, WEEKDAYS))

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = batch.column("base").flatten().to_numpy().reshape(-1, WEEKDAYS)
            shift = sum(corrections[np.searchsorted(ids, batch.column(name).to_numpy())] for name in ("a", "b", "c"))
            values = pa.array(list(np.maximum(base - shift, 0)), pa.list_(pa.float64()))
            yield batch.append_column("week", values)

    week = "week array<double>"
    final = routes.mapInArrow(correct, f"origin string, destination string, base array<double>, a long, b long, c long, {week}")
    added = F.array(*[F.sum(F.get("week", F.lit(i))) for i in range(WEEKDAYS)]).alias("week")
    by_sum = final.select(F.explode(F.array("a", "b", "c")).alias("id"), "week").groupBy("id").agg(added)
    nodes = final.select(F.lit("route").alias("level"), *ROUTE, "base", "week").union(
        sums.join(by_sum, "id").select("kind", *ROUTE, "base", "week")
    )
    weekday = day_of_week(F.col(DAY))
    return forecast_grid(nodes, horizon_calendar(bounds, horizon)).select(
        "level", *ROUTE, DAY, F.get("base", weekday).alias("base"), F.get("week", weekday).alias(FORECAST)
    )
