"""Forecasts that add up, against a general least-squares solution."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from tripcast.operators.hierarchy import reconcile
from tripcast.plans import demand, forecast


def test_closest_numbers_that_add_up(spark):
    rng = np.random.default_rng(2)
    borough = [1, 1, 1, 2, 3, 3]
    zones = [(h, z, b, float(rng.normal(5, 3))) for h in (0, 7) for z, b in enumerate(borough)]
    higher = [(h, s, float(rng.normal(20, 5))) for h in (0, 7) for s in range(4)]
    found = reconcile(spark.createDataFrame(zones, "pickup_hour long, location_id long, series long, base_demand double"),
                      spark.createDataFrame(higher, "pickup_hour long, series long, base_demand double")).collect()
    got = {(r.pickup_hour, r.location_id, r.series): r.demand for r in found}
    sums = np.vstack([np.eye(6), [[b == s for b in borough] for s in (1, 2, 3)], np.ones(6)]).astype(float)
    for hour in (0, 7):
        base = [v for h, _, _, v in zones if h == hour] + [v for s in (1, 2, 3, 0) for h, t, v in higher if (h, t) == (hour, s)]
        want = sums @ np.linalg.lstsq(sums, np.array(base), rcond=None)[0]
        keys = [(hour, z, b) for z, b in enumerate(borough)] + [(hour, None, s) for s in (1, 2, 3, 0)]
        np.testing.assert_allclose([got[k] for k in keys], want, rtol=1e-9)


def test_forecast_of_all_levels(spark, tables_small, monkeypatch):
    small = DecisionTreeRegressor(maxDepth=3)
    path = demand.model_path(spark, tables_small, small)
    monkeypatch.setattr(forecast, "model_path", lambda *_: path + "-missing")
    with pytest.raises(FileNotFoundError):
        forecast.reconciled_forecast(spark, tables_small, small)
    demand.train_model(spark, tables_small, path, small)
    monkeypatch.setattr(forecast, "model_path", lambda *_: path)
    rows = forecast.reconciled_forecast(spark, tables_small, small).collect()
    alone = {(r.pickup_hour, r.location_id): r.predicted_demand for r in forecast.demand_forecast_next_day(spark, tables_small).collect()}
    assert {(r.pickup_hour, r.location_id): r.base_demand for r in rows if r.level == "zone"} == alone
    total = defaultdict(float)
    for r in rows:
        total[r.pickup_hour, r.level, None if r.level == "city" else r.borough] += r.demand
    boroughs = {r.borough for r in rows if r.level == "borough"}
    for hour in range(24):
        assert total[hour, "city", None] == pytest.approx(sum(total[hour, "borough", b] for b in boroughs))
        for b in boroughs:
            assert total[hour, "zone", b] == pytest.approx(total[hour, "borough", b])
    assert len(rows) == len({(r.pickup_hour, r.level, r.location_id, r.borough) for r in rows}) == len(alone) + 24 * (len(boroughs) + 1)
