"""Fleet size, zone flows and demand periods against brute-force versions."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np

from tripcast.operators.fleet import minimum_fleet_by_day, zone_flow_rank
from tripcast.operators.shifts import demand_change_points, periods
from tripcast.plans.inputs import cleaned

TRIPS = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, month string"


def fewest_taxis(trips):
    """Trips less the most that can follow another one, by augmenting paths."""
    follows = defaultdict(list)
    for i, a in enumerate(trips):
        for j, b in enumerate(trips):
            if a[3] == b[2] and b[0].replace(microsecond=0) >= a[1].replace(microsecond=0):
                follows[i].append(j)
    served = {}

    def place(i, tried):
        for j in follows[i]:
            if j not in tried:
                tried.add(j)
                if j not in served or place(served[j], tried):
                    served[j] = i
                    return True
        return False

    return len(trips) - sum(place(i, set()) for i in range(len(trips)))


def test_fewest_taxis_match_the_best_assignment(spark):
    # Made-up trips among three zones over four days, some past midnight.
    rng, rows = random.Random(8), []
    for _ in range(160):
        start = dt.datetime(2025, 3, rng.randint(8, 11), rng.choice([0, 2, 9, 23]), rng.randint(0, 59), 0, rng.choice([0, 900_000]))
        rows.append((start, start + dt.timedelta(minutes=rng.randint(1, 90)), rng.randint(1, 3), rng.randint(1, 3), "2025-03"))
    rows += rows[:5]
    days = defaultdict(list)
    for row in rows:
        days[str(row[0].date())].append(row)
    got = {r.pickup_date: (r.trips, r.taxis) for r in minimum_fleet_by_day(spark.createDataFrame(rows, TRIPS)).collect()}
    assert got == {day: (len(trips), fewest_taxis(trips)) for day, trips in days.items()}


def test_flow_shares_solve_their_equations(spark, tables_small):
    trips = cleaned(spark, tables_small)
    rows = sorted(zone_flow_rank(trips).collect())
    zones = [r.location_id for r in rows]
    moves = np.zeros((len(zones), len(zones)))
    for a, b in trips.select("PULocationID", "DOLocationID").collect():
        moves[zones.index(a), zones.index(b)] += 1
    starts = moves.sum(axis=1, keepdims=True)
    follow = np.where(starts > 0, 0.85, 0.0)
    chance = follow * moves / np.maximum(starts, 1) + (1 - follow) / len(zones)
    want = np.linalg.lstsq(np.vstack([chance.T - np.eye(len(zones)), np.ones(len(zones))]), np.append(np.zeros(len(zones)), 1), rcond=None)[0]
    np.testing.assert_allclose([r.share for r in rows], want, rtol=1e-9)
    assert [r.flow_rank for r in sorted(rows, key=lambda r: (-r.share, r.location_id))] == list(range(1, len(rows) + 1))
    again = {r.location_id: r.share for r in zone_flow_rank(trips.unionAll(trips)).collect()}
    np.testing.assert_allclose([again[z] for z in zones], [r.share for r in rows], rtol=1e-12)


def cheapest_cut(values, penalty, least):
    n, options = len(values), []
    for k in range(n // least if n >= least else 1):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if k == 0 or min(map(len, parts)) >= least:
                options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + k * penalty, k, cuts))
    low = min(o[0] for o in options)
    return [0, *min((o for o in options if o[0] < low + 1e-9), key=lambda o: o[1:])[2]]


def test_periods_match_all_cuts():
    rng = np.random.default_rng(5)
    for n in (1, 2, 5, 6, 11, 14):
        for values in (rng.normal(size=n), rng.integers(0, 2, n).astype(float), np.zeros(n), np.repeat([0.0, 4.0], [n // 2, n - n // 2])):
            for penalty in (0.0, 0.3, 2.0):
                assert periods(values, penalty, 3) == cheapest_cut(values, penalty, 3), (values, penalty)


def test_periods_of_busy_zones_follow_the_same_rules():
    """Ties stay ties where costs are so large that rounding exceeds the least difference."""
    rng = np.random.default_rng(6)
    for values in (*rng.integers(0, 2, (20, 12)), *rng.integers(0, 9, (20, 12)), np.repeat([0, 4, 0, 4], 3)):
        for penalty in (0, 1, 8):
            assert periods(values * 3.0e6, penalty * 9.0e12, 3) == cheapest_cut(values.astype(float), penalty, 3), (values, penalty)


def test_shift_of_a_zone(spark):
    # Made-up demand: zone 1 doubles on 2025-02-10, zone 2 has only a trip with a wrong clock.
    start, rows = dt.datetime(2025, 1, 1, 12), []
    for day in range(90):
        at = start + dt.timedelta(days=day)
        for _ in range(10 if day < 40 else 20):
            rows.append((at, at, 1, 1, at.strftime("%Y-%m")))
    rows.append((dt.datetime(2031, 1, 1), dt.datetime(2031, 1, 1), 2, 1, "2025-01"))
    got = sorted(tuple(r) for r in demand_change_points(spark.createDataFrame(rows, TRIPS)).collect())
    assert got == [(1, "2025-01-01", "2025-02-09", 10.0), (1, "2025-02-10", "2025-03-31", 20.0), (2, "2025-01-01", "2025-03-31", 0.0)]
    assert demand_change_points(spark.createDataFrame([], TRIPS)).collect() == []
