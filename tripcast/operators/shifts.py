"""Lasting changes in a zone's demand, found by cutting its dates into even periods."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import month_key

LEAST_DATES = 14
# Costs closer than this count as equal.
SAME_COST = 1e-9


def periods(values: Sequence[float | Fraction], penalty: float, least: int = LEAST_DATES) -> list[int]:
    """First place of each period in the cheapest cut of ``values``.

    A period costs the squared differences from its mean and a cut costs
    ``penalty``. Of equally cheap cuts the one with fewer periods wins, then the one
    whose first period is shorter, and so on. The best cut of what follows a period
    doesn't depend on what is before it, so the ends are settled from the last to the first.

    Costs grow with the square of the demand, and so does their rounding. Floating point
    therefore only rules out ends that are dearer beyond it; the others are compared exactly.
    """
    n = len(values)
    exact = [Fraction(v) for v in values]
    sums, squares = [Fraction(0), *accumulate(exact)], [Fraction(0), *accumulate(v * v for v in exact)]
    rough, cut_cost, same = np.array(exact, float), Fraction(penalty), Fraction(SAME_COST)
    rounding = 8 * n * np.finfo(float).eps * float(squares[-1])
    cost, rough_cost = [Fraction(0)] * (n + 1), np.zeros(n + 1)
    count, next_cut = [0] * (n + 1), [n] * (n + 1)
    for start in range(n - least, -1, -1) if n >= 2 * least else ():
        if 0 < start < least:
            continue
        rest = rough[start:]
        sizes = np.arange(1, len(rest) + 1)
        own = np.cumsum(rest**2) - np.cumsum(rest) ** 2 / sizes
        ends = np.append(np.arange(start + least, n - least + 1), n)
        total = own[ends - start - 1] + np.where(ends < n, penalty + rough_cost[ends], 0.0)
        totals = {end: squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + (cut_cost + cost[end] if end < n else 0)
                  for end in ends[total <= total.min() + SAME_COST + rounding].tolist()}
        low = min(totals.values())
        end = min((e for e, t in totals.items() if t < low + same), key=lambda e: (count[e], e))
        cost[start], rough_cost[start], count[start], next_cut[start] = totals[end], float(totals[end]), count[end] + 1, end
    starts = [0]
    while next_cut[starts[-1]] < n:
        starts.append(next_cut[starts[-1]])
    return starts


def demand_change_points(cleaned: DataFrame, least_dates: int = LEAST_DATES) -> DataFrame:
    """Periods of level demand per pickup zone, each with its mean trips per date.

    Dates run from the first to the last pickup that lies in its file's month, so
    clock errors don't stretch them. Weekdays are compared with their own mean. A
    zone's group holds one row per date at most.
    """
    pickup = F.to_date("tpep_pickup_datetime")
    span = cleaned.where(month_key("tpep_pickup_datetime") == F.col("month")).agg(F.min(pickup).alias("first"), F.max(pickup).alias("last")).first()
    schema = "location_id bigint, first_date string, last_date string, avg_trips double"
    if span["first"] is None:
        return cleaned.sparkSession.createDataFrame([], schema)
    first, n = np.datetime64(span["first"]), (span["last"] - span["first"]).days + 1
    day = F.datediff(pickup, F.lit(str(first)).cast("date"))
    # Trips on other dates only tell that the zone exists.
    trips = cleaned.groupBy(F.col("PULocationID").alias("location_id"), F.when(day.between(0, n - 1), day).otherwise(-1).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows[rows["day"] >= 0]
        level = np.zeros(n, np.int64)
        level[known["day"]] = known["trips"]
        means = [Fraction(int(level[d::7].sum()), len(level[d::7])) for d in range(min(n, 7))]
        values = [int(trips) - means[d % 7] for d, trips in enumerate(level)]
        penalty = math.log(n) * float(sum((b - a) ** 2 for a, b in pairwise(values)) / (n - 1)) if n > 1 else 0.0
        starts = periods(values, penalty, least_dates)
        ends = [*starts[1:], n]
        return pd.DataFrame({"location_id": rows["location_id"].iloc[0], "first_date": [str(first + a) for a in starts],
                             "last_date": [str(first + b - 1) for b in ends], "avg_trips": [level[a:b].mean() for a, b in zip(starts, ends)]})

    return trips.groupBy("location_id").applyInPandas(cut, schema)
