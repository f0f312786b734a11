"""Forecasts with the demand model, and studies of how well it and others predict."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import month_key
from tripcast.operators import demand, drift, hierarchy, model, shifts, weather
from tripcast.plans.demand import hourly_demand, materialise_split, model_path, prepare_scoring_input, training_partitions
from tripcast.plans.inputs import cleaned, hour_weather, locations, out_dir, session, trip_fact
from tripcast.schemas import DEMAND_FEATURES
from tripcast.sources import flatten_weather_responses, read_table, replace_parquet

BACKTEST_MONTHS = ("2025-02", "2025-03", "2025-04", "2025-05", "2025-06")
MONTHS_AT_ONCE = 5


def forecast_rows(trips: DataFrame, forecasts: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per zone and hour of the day after the last landed trip, with its forecast.

    Trips dated outside their file's month (meter clock errors) do not move the
    day. Of the forecasts saved before the day begins the newest one for an hour
    counts, even where its readings are null.
    """
    last = trips.where(month_key("tpep_pickup_datetime") == F.col("month")).agg(
        F.date_add(F.max(F.to_date("tpep_pickup_datetime")), 1).alias("day")).first()["day"]
    day = F.lit(last).cast("date")
    known = weather.current_hourly_weather(forecasts.where(
        (F.to_date("datetime") == day) & (F.col("fetched_at") < day.cast("timestamp_ntz"))))
    hours = zones.where(day.isNotNull()).select(
        "location_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("pickup_hour"))
    return hours.join(known, F.col("pickup_hour") == F.col("weather_hour"), "left").select(
        day.cast("string").alias("pickup_date"), "pickup_hour", "location_id", F.col("temperature_2m").alias("temperature"),
        "precipitation", F.col("weathercode").cast("double").alias("weathercode"), F.weekday(day).cast("long").alias("day_of_week"))


def demand_forecast_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the next day's hourly demand per zone with the saved model, which must exist."""
    forecasts = flatten_weather_responses(read_table(session(spark), tables_dir, "weather_forecasts"))
    fitted = model.load_model(spark, model_path(spark, tables_dir))
    return model.predict(fitted, forecast_rows(cleaned(spark, tables_dir), forecasts, locations(spark, tables_dir)))


def level_estimator() -> GBTRegressor:
    """Regressor of boroughs and the city, which have far fewer rows than zones."""
    return GBTRegressor(**{**model.GBT_DEFAULTS, "maxIter": 30, "maxDepth": 5})


def reconciled_forecast(spark: SparkSession, tables_dir: str, estimator=None) -> DataFrame:
    """The next day's hourly demand per zone, per borough and for the city, adding up in every hour.

    Zones are forecast by the saved model, which must exist and stays as it is. One
    model of their own, trained here, forecasts the boroughs and the city.
    """
    zone_model = model.load_model(spark, model_path(spark, tables_dir))
    places = locations(spark, tables_dir)
    boroughs = hierarchy.number_boroughs(places).checkpoint()
    zones = places.join(F.broadcast(boroughs), places["borough"].eqNullSafe(boroughs["borough"])).select("location_id", "series")

    past = hierarchy.higher_levels(hourly_demand(spark, tables_dir), zones, [
        "pickup_date", "pickup_hour", "temperature", "precipitation", "weathercode", "day_of_week"], "total_demand")
    path = out_dir(spark, tables_dir, "level_demand")
    replace_parquet(past.withColumn("label", F.col("total_demand").cast("double")), path)
    past = spark.read.parquet(path)
    level_model = model.fit_demand_model(past.repartition(training_partitions(spark, past.count())), estimator or level_estimator())

    forecasts = flatten_weather_responses(read_table(session(spark), tables_dir, "weather_forecasts"))
    rows = forecast_rows(cleaned(spark, tables_dir), forecasts, places).checkpoint()
    hours = rows.drop("location_id").distinct()
    series = F.array(*[F.lit(i).cast("long") for i in range(boroughs.count() + 1)])
    higher = model.predict(level_model, hours.withColumn("location_id", F.explode(series)), "base_demand")
    base = model.predict(zone_model, rows, "base_demand").join(F.broadcast(zones), "location_id")
    found = hierarchy.reconcile(base.select("pickup_hour", "location_id", "series", "base_demand").checkpoint(),
                                higher.select("pickup_hour", F.col("location_id").alias("series"), "base_demand").checkpoint())
    level = F.when(F.col("location_id").isNotNull(), "zone").when(F.col("series") == hierarchy.CITY, "city").otherwise("borough")
    return found.join(F.broadcast(boroughs), "series", "left").join(F.broadcast(hours.select("pickup_hour", "pickup_date")), "pickup_hour").select(
        "pickup_date", "pickup_hour", level.alias("level"), "location_id", "borough", "base_demand", "demand")


def demand_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of level demand per pickup zone."""
    return shifts.demand_change_points(cleaned(spark, tables_dir))


def scoring_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the scoring requests with the demand table the model learns from."""
    return drift.feature_drift(hourly_demand(spark, tables_dir), prepare_scoring_input(spark, tables_dir))


def backtest_demand_model(spark: SparkSession, tables_dir: str, months: Sequence[str] = BACKTEST_MONTHS,
                          estimator=None) -> DataFrame:
    """Train on everything before each month, then score that month.

    No fitted model is saved, so the scoring model stays as it is. Trees are grown
    in many short jobs, so several months train at the same time.
    """
    path = out_dir(spark, tables_dir, "backtest_rows")
    rows = demand.hourly_demand(trip_fact(spark, tables_dir), hour_weather(spark, tables_dir), months=range(1, 13))
    replace_parquet(rows.select("pickup_date", *DEMAND_FEATURES, F.col("total_demand").cast("double").alias("label")), path)
    rows = spark.read.parquet(path)

    def score(month: str) -> tuple | None:
        before, within = rows.where(F.col("pickup_date") < f"{month}-01"), rows.where(F.col("pickup_date").startswith(f"{month}-"))
        known = before.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
        if not known["n"] or within.isEmpty():
            return None
        fitted = model.fit_demand_model(before.repartition(training_partitions(spark, known["n"])), estimator)
        scores = model.regression_metrics(fitted.transform(within)).first()
        baseline = within.agg(F.avg(F.abs(F.col("label") - known["mean"]))).first()[0]
        return month, known["n"], scores["test_rows"], scores["mae"], scores["r2_percent"], baseline

    with ThreadPool(MONTHS_AT_ONCE) as pool:
        results = [found for found in pool.map(inheritable_thread_target(spark)(score), months, chunksize=1) if found]
    return spark.createDataFrame(results, "test_month string, train_rows long, test_rows long, mae double, r2_percent double, baseline_mae double")


def default_estimators() -> list[tuple[str, object]]:
    """The boosted trees, a straight line, and the mean (a tree that never splits)."""
    return [("boosted_trees", model.default_estimator()), ("linear", LinearRegression()), ("mean", DecisionTreeRegressor(maxDepth=0))]


def compare_demand_estimators(spark: SparkSession, tables_dir: str,
                              estimators: Sequence[tuple[str, object]] | None = None) -> DataFrame:
    """Fit named regressors on the same demand rows and rank them by held-out error.

    Each fitted model is saved under its name and settings, apart from the model
    that scoring uses.
    """
    estimators = sorted(estimators or default_estimators(), key=lambda e: e[0])
    names = [name for name, _ in estimators]
    if len(set(names)) < len(names):
        raise ValueError(f"estimator names must differ: {', '.join(names)}")
    rows = materialise_split(hourly_demand(spark, tables_dir), out_dir(spark, tables_dir, "comparison_split"))
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    n = train.count()
    train = train.repartition(training_partitions(spark, n))
    results = []
    for name, estimator in estimators:
        fitted = model.fit_demand_model(train, estimator)
        model.save_model(fitted, out_dir(spark, tables_dir, f"models/compared/{name}-{model.estimator_tag(estimator)}"))
        scores = model.regression_metrics(fitted.transform(test)).first()
        results.append((name, n, scores["test_rows"], scores["mae"], scores["r2_percent"]))
    results.sort(key=lambda r: (r[3], r[0]))
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(results)],
                                 "rank long, estimator string, train_rows long, test_rows long, mae double, r2_percent double")
