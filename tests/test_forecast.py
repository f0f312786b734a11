"""Forecasts and model studies."""

import datetime as dt
import math
import threading

import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tripcast.operators.drift import feature_drift
from tripcast.plans import demand, forecast
from tripcast.plans.inputs import current_weather, locations
from tripcast.sources import path_exists


def test_forecast_day_and_newest_reading_before_it(spark):
    # Made-up trips: the 2027 pickup stands for a meter clock error.
    trips = spark.createDataFrame([(dt.datetime(2025, 1, 30, 9), "2025-01"), (dt.datetime(2027, 1, 1), "2025-01"), (None, "2025-01")],
                                  "tpep_pickup_datetime timestamp_ntz, month string")
    hour = dt.datetime(2025, 1, 31, 5)
    rows = [(1, dt.datetime(2025, 1, 29), hour, 1.0), (2, dt.datetime(2025, 1, 30, 23), hour, None), (3, dt.datetime(2025, 1, 31), hour, 9.0),
            (1, dt.datetime(2025, 1, 29), dt.datetime(2025, 1, 31, 6), 4.0)]
    readings = spark.createDataFrame([(*r, 0.0, 3, "2025-01-31", r[2].hour) for r in rows],
                                     "response_id long, fetched_at timestamp_ntz, datetime timestamp_ntz, temperature_2m double, "
                                     "precipitation double, weathercode long, weather_date string, weather_hour long")
    zones = spark.createDataFrame([(7,), (8,)], "location_id long")
    got = forecast.forecast_rows(trips, readings, zones).collect()
    assert len(got) == 48 and {r.pickup_date for r in got} == {"2025-01-31"} and {r.day_of_week for r in got} == {4}
    assert {(r.pickup_hour, r.temperature, r.weathercode) for r in got if r.weathercode is not None} == {(5, None, 3.0), (6, 4.0, 3.0)}


def test_next_day_forecast_is_finite(spark, tables_small):
    demand.saved_model_path(spark, tables_small)
    got = forecast.demand_forecast_next_day(spark, tables_small).collect()
    assert len(got) == 24 * locations(spark, tables_small).count() and all(math.isfinite(r.predicted_demand) for r in got)


def test_drift_of_known_distributions(spark):
    kind = "a double, b long, c double"
    training = spark.createDataFrame([(1.0, 1, None), (2.0, 2, None), (3.0, 3, None), (float("nan"), 4, None)], kind)
    requests = spark.createDataFrame([(1.0, 10, 1.0), (9.0, 11, 1.0), (None, 12, 2.0), (None, 13, 2.0)], kind)
    got = {r.feature: tuple(r)[1:] for r in feature_drift(training, requests, ["a", "b", "c"]).collect()}
    assert got["a"] == (0.25, 0.5, 0.5, 0.5) and got["b"] == (0.0, 0.0, 1.0, 1.0) and got["c"] == (1.0, 0.0, None, None)
    empty = {tuple(r)[1:] for r in feature_drift(training.limit(0), requests.limit(0), ["a", "b"]).collect()}
    assert empty == {(None, None, None, None)}


def test_other_regressors_leave_the_scoring_model_alone(spark, tables_small):
    stump = DecisionTreeRegressor(maxDepth=2)
    assert demand.model_path(spark, tables_small, stump) != demand.model_path(spark, tables_small)
    demand.train_model(spark, tables_small, estimator=stump)
    assert path_exists(spark, demand.model_path(spark, tables_small, stump))
    got = forecast.compare_demand_estimators(spark, tables_small, [("stump", stump), ("mean", DecisionTreeRegressor(maxDepth=0))]).collect()
    assert [r["rank"] for r in got] == [1, 2] and {r.estimator for r in got} == {"stump", "mean"} and got[0].mae <= got[1].mae
    with pytest.raises(ValueError):
        forecast.compare_demand_estimators(spark, tables_small, [("x", stump), ("x", stump)])


def test_backtest_counts_and_baseline(spark, tables_small):
    got = {r.test_month: r for r in forecast.backtest_demand_model(
        spark, tables_small, ("2001-01", "2025-02", "2025-06"), DecisionTreeRegressor(maxDepth=0)).collect()}
    assert set(got) == {"2025-02", "2025-06"} and got["2025-02"].train_rows < got["2025-06"].train_rows
    assert all(abs(r.mae - r.baseline_mae) < 1e-9 for r in got.values())


def test_backtest_trains_months_at_the_same_time(spark, tables_small, monkeypatch):
    together, fit = threading.Barrier(2, timeout=120), forecast.model.fit_demand_model

    def fit_together(*given):
        together.wait()
        return fit(*given)

    monkeypatch.setattr(forecast.model, "fit_demand_model", fit_together)
    got = forecast.backtest_demand_model(spark, tables_small, ("2025-03", "2025-02"), DecisionTreeRegressor(maxDepth=0)).collect()
    assert [r.test_month for r in got] == ["2025-03", "2025-02"]


def test_missing_weather_fetches_show_as_gaps(spark, tables_small):
    from tripcast.operators.weather import weather_gap_hours
    without_june = current_weather(spark, tables_small).where(F.month("datetime") != 6)
    assert weather_gap_hours(without_june).where(F.month("datetime") == 6).count() == 720
