"""Days on which a route's demand moved to a lasting new level.

The calendar is divided into stretches so that the squared deviations from each
stretch's mean, plus a price for every boundary, are least (pruned exact search:
Killick, Fearnhead and Eckley, 2012). Routes are independent, so Spark spreads
them and a task holds the series of a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routecast.columns import ROUTE
from routecast.operators.panel import FIRST_DAY, VALUES
from routecast.session import ship_library

MIN_DAYS = 28
PRICE = 4.0


def shifts(demand: np.ndarray, min_days: int = MIN_DAYS, price: float = PRICE) -> list[int]:
    """First days (from 0) of all stretches but the first; none where demand has no noise.

    Weekday means are taken out first. A stretch start that a later one has
    beaten can win again only for ends less than ``min_days`` after that one, so
    it is dropped from then on.
    """
    n = len(demand)
    weekday = np.arange(n) % 7
    rest = demand - (np.bincount(weekday, demand) / np.bincount(weekday))[weekday]
    noise = np.mean(np.diff(rest) ** 2) / 2 if n > 1 else 0.0
    if not noise > 0:
        return []
    penalty = price * np.log(n) * noise
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (rest, rest * rest))
    best, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = -penalty
    starts, until = np.array([0]), np.array([n + 1])
    for end in range(min_days, n + 1):
        fresh = end - min_days
        if fresh >= min_days:
            starts, until = np.append(starts, fresh), np.append(until, n + 1)
        used = until > end
        starts, until = starts[used], until[used]
        total = sums[end] - sums[starts]
        costs = best[starts] + squares[end] - squares[starts] - total * total / (end - starts)
        least = int(costs.argmin())
        best[end], before[end] = costs[least] + penalty, starts[least]
        until = np.where(costs > best[end], np.minimum(until, end + min_days), until)
    found, end = [], int(before[n])
    while end > 0:
        found.append(end)
        end = int(before[end])
    return found[::-1]


def demand_level_shifts(series: DataFrame, min_days: int = MIN_DAYS, price: float = PRICE) -> DataFrame:
    """A row for each boundary: its first day and the mean demand of the stretches before and after."""
    ship_library(series.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*ROUTE, "shift_day", "before", "after"]
        types = [pa.string(), pa.string(), pa.date32(), pa.float64(), pa.float64()]
        for batch in batches:
            rows = []
            for origin, destination, first, values in zip(*(batch.column(name) for name in (*ROUTE, FIRST_DAY, VALUES))):
                demand = values.values.to_numpy(zero_copy_only=False)
                starts = shifts(demand, min_days, price)
                edges = [0, *starts, len(demand)]
                means = [float(demand[a:b].mean()) for a, b in zip(edges, edges[1:])] if starts else []
                for start, old, new in zip(starts, means, means[1:]):
                    rows.append((origin.as_py(), destination.as_py(), first.as_py() + timedelta(days=start), old, new))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return series.select(*ROUTE, FIRST_DAY, VALUES).mapInArrow(
        find, "origin string, destination string, shift_day date, before double, after double"
    )
