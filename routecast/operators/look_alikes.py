"""Established routes whose demand ran like that of a new route.

Weekly demand is compared by time warping: weeks may be matched up to two weeks
apart. New routes are compared with all established ones in blocks, and a cheap
lower bound on the distance spares most of the comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.columns import DAY, ROUTE
from routecast.operators.panel import DAYS, LAST_DAY, VALUES
from routecast.session import ship_library

WEEKS = range(8, 27)
WARP = 2
MIN_WEEKS_WITH_DEMAND = 3
NEW_IN_BLOCK, OLD_IN_BLOCK = 500, 4000
COMPARED_AT_ONCE = 64
#: Distances this close may come out in either order.
TIE = 1e-9


def warped(a: np.ndarray, others: np.ndarray, warp: int = WARP) -> np.ndarray:
    """Least sum of differences between ``a`` and each row of ``others`` over all paths of week pairs."""
    n = len(a)
    last: dict[int, np.ndarray] = {}
    for i in range(n):
        row: dict[int, np.ndarray] = {}
        for j in range(max(0, i - warp), min(n, i + warp + 1)):
            ways = [way for way in (last.get(j), last.get(j - 1), row.get(j - 1)) if way is not None]
            difference = np.abs(a[i] - others[:, j])
            row[j] = difference + np.minimum.reduce(ways) if ways else difference
        last = row
    return last[n - 1]


def least_distance(a: np.ndarray, others: np.ndarray, warp: int = WARP) -> np.ndarray:
    """A lower bound of :func:`warped`: how far each week of ``a`` lies outside the weeks it may be matched with."""
    bound = np.zeros(len(others))
    for i, value in enumerate(a):
        near = others[:, max(0, i - warp) : i + warp + 1]
        bound += np.maximum(0, np.maximum(value - near.max(axis=1), near.min(axis=1) - value))
    return bound


def _scaled(weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be compared, by place and divided by their mean."""
    usable = np.flatnonzero(((weeks > 0).sum(axis=1) >= MIN_WEEKS_WITH_DEMAND) & (weeks.mean(axis=1) > 0))
    return usable, weeks[usable] / weeks[usable].mean(axis=1, keepdims=True)


def nearest(a: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the ``k`` nearest rows, and of any that tie with the last of them."""
    bounds = least_distance(a, others)
    order = np.argsort(bounds, kind="stable")
    distances, limit = np.full(len(others), np.inf), np.inf
    for start in range(0, len(order), COMPARED_AT_ONCE):
        some = order[start : start + COMPARED_AT_ONCE]
        some = some[bounds[some] <= limit + TIE]
        if not len(some):
            break
        distances[some] = warped(a, others[some])
        if start + COMPARED_AT_ONCE >= k:
            limit = np.partition(distances, min(k, len(distances)) - 1)[min(k, len(distances)) - 1]
    found = np.flatnonzero((distances <= limit + TIE) & np.isfinite(distances))
    return found, distances[found]


def _blocks(routes: DataFrame, size: int, name: str) -> DataFrame:
    """Routes gathered in rows of about ``size`` each."""
    blocks = math.ceil(routes.count() / size)
    return routes.groupBy(F.pmod(F.xxhash64(*ROUTE), F.lit(max(blocks, 1))).alias("block")).agg(
        F.collect_list(F.struct(*ROUTE, "age", "recent")).alias(name)
    ).drop("block")


def look_alike_routes(series: DataFrame, totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` established routes nearest to each new one: rank, route and distance.

    A route is new when its first dated row is 8 to 26 weeks old, and
    established when it is older. Ties go by origin, then destination.
    """
    ship_library(series.sparkSession)
    longest = 7 * WEEKS[-1]
    seen = totals.groupBy(*ROUTE).agg(F.min(DAY).alias("seen")).where("seen is not null")
    # Calendars shorter than the longest comparison are filled up with zeros at the front.
    padded = F.concat(F.array_repeat(F.lit(0.0), F.greatest(F.lit(longest) - F.col(DAYS), F.lit(0))), F.col(VALUES))
    routes = series.join(seen, list(ROUTE)).select(
        *ROUTE, (F.datediff(LAST_DAY, "seen") + 1).alias("age"), F.slice(padded, -longest, longest).alias("recent")
    )
    new = _blocks(routes.where(F.col("age").between(7 * WEEKS[0], longest)), NEW_IN_BLOCK, "new")
    old = _blocks(routes.where(F.col("age") > longest), OLD_IN_BLOCK, "old")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weekly = lambda routes: routes.field("recent").flatten().to_numpy().reshape(-1, WEEKS[-1], 7).sum(axis=2)
        for batch in batches:
            for new, old in zip(batch.column("new"), batch.column("old")):
                new, old = new.values, old.values
                new_weeks, old_weeks, ages = weekly(new), weekly(old), new.field("age").to_numpy() // 7
                pairs: list[tuple[int, int, float]] = []
                for n in np.unique(ages):
                    places, others = _scaled(old_weeks[:, -n:])
                    rows = np.flatnonzero(ages == n)
                    usable, scaled = _scaled(new_weeks[rows][:, -n:])
                    for row, weeks in zip(rows[usable], scaled if len(places) else ()):
                        found, distances = nearest(weeks, others, k)
                        pairs += zip([int(row)] * len(found), places[found].tolist(), distances.tolist())
                mine, like, distance = zip(*pairs) if pairs else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(new.field(name).take(pa.array(mine, pa.int64())) for name in ROUTE),
                        *(old.field(name).take(pa.array(like, pa.int64())) for name in ROUTE),
                        pa.array(distance, pa.float64()),
                    ],
                    names=[*ROUTE, "like_origin", "like_destination", "distance"],
                )

    found = new.crossJoin(old).mapInArrow(
        compare, "origin string, destination string, like_origin string, like_destination string, distance double"
    )
    order = Window.partitionBy(*ROUTE).orderBy("distance", "like_origin", "like_destination")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*ROUTE, "rank", "like_origin", "like_destination", "distance")
