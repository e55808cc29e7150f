"""Weeks in which a SKU's sales moved to a lasting higher or lower level."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .demand import FIRST_WEEK

WEEKS, SHORTEST = 52, 4
#: Costs that differ by less than this share of the smaller one are equal.
TOLERANCE = 1e-9


def cheapest_breaks(units: np.ndarray, shortest: int = SHORTEST) -> list[list[int]]:
    """Where to cut each row of ``units`` so that its segments are even, at a price per break.

    A segment costs its squared deviations from its mean, a break 2 ln(n) times half the mean squared difference between
    neighbours. Of equally cheap cuts, the one with fewest breaks counts, then the one with the earliest. All rows go
    through the same steps at once: ``rest[k][i]`` is the cheapest cut with k breaks of what begins at place i.
    """
    rows, n = units.shape
    sums, squares = (np.concatenate((np.zeros((rows, 1), np.int64), np.cumsum(x, axis=1)), axis=1) for x in (units, units * units))

    def cost(i: int, j: int) -> np.ndarray:
        s = (sums[:, j] - sums[:, i]).astype(float)
        return np.maximum(squares[:, j] - squares[:, i] - s * s / (j - i), 0)

    costs = {(i, j): cost(i, j) for i in range(n) for j in range(i + shortest, n + 1)}
    never = np.full(rows, np.inf)
    rest = [[costs.get((i, n), never) for i in range(n + 1)]]
    while (len(rest) + 1) * shortest <= n:
        rest.append([np.min([costs[i, j] + rest[-1][j] for j in range(i + shortest, n - shortest + 1)] or [never], axis=0) for i in range(n + 1)])
    price = math.log(n) * np.mean(np.diff(units, axis=1).astype(float) ** 2, axis=1)
    totals = np.array([r[0] + k * price for k, r in enumerate(rest)])
    limit = totals.min(axis=0) * (1 + TOLERANCE)
    count = (totals <= limit).argmax(axis=0)
    out = [[] for _ in range(rows)]
    for row in np.flatnonzero(count):
        begin, spent = 0, count[row] * price[row]
        for k in range(count[row] - 1, -1, -1):
            ends = range(begin + shortest, n - shortest + 1)
            end = next(j for j in ends if spent + costs[begin, j][row] + rest[k][j][row] <= limit[row])
            spent, begin = spent + costs[begin, end][row], end
            out[row].append(end)
    return out


def _shifts(start: dt.date):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = np.array(batch["units"].to_pylist(), np.int64).reshape(batch.num_rows, -1)
            rows = []
            for sku, own, breaks in zip(batch["ProductId"].to_pylist(), units, cheapest_breaks(units)):
                means = [float(part.sum()) / len(part) for part in np.split(own, breaks)]
                rows += [(sku, start + dt.timedelta(weeks=at), *pair) for at, pair in zip(breaks, zip(means, means[1:]))]
            if rows:
                names = ["ProductId", "WeekStart", "UnitsBefore", "UnitsAfter"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
    return find


def sales_level_shifts(sales: DataFrame, start: dt.date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """The first week of each new level of a SKU's weekly units, with the mean before and after.

    Weeks begin on Mondays; those without lines count as 0. The sales are reduced to one row of weeks per SKU first, so
    that a SKU with many lines costs no more than others; the rows are then searched in batches.
    """
    inside = (F.col("SalesDate") >= start) & (F.col("SalesDate") < start + dt.timedelta(weeks=weeks))
    week = F.floor(F.date_diff("SalesDate", F.lit(start)) / 7)
    weekly = sales.filter(inside).groupBy("ProductId").agg(F.array(*[
        F.coalesce(F.sum(F.when(week == i, F.col("SalesQuantity"))), F.lit(0)).cast("bigint") for i in range(weeks)]).alias("units"))
    return weekly.mapInArrow(_shifts(start), "ProductId long, WeekStart date, UnitsBefore double, UnitsAfter double")
