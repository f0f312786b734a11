"""Demand jobs: the training table, the regressor, its evaluation and scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import approx, demand, model
from tripcast.plans.inputs import (DEMAND_SQL, LANDED_SQL, hour_weather, log, out_dir,
                                   scoring_requests, session, trip_fact, with_ctes)
from tripcast.schemas import DEMAND_FEATURES
from tripcast.settings import input_fingerprint, shared_dir
from tripcast.sources import export_locale_csv, path_exists, replace_parquet

# Models fitted in this process, by save path, so scoring jobs in the same
# application reuse the fitted trees instead of training again.
_FITTED: dict[str, PipelineModel] = {}

# Training rows per task. The demand table is small next to the trips, so the
# adaptive planner tends to pack it into one partition; spreading it lets every
# tree level's histogram pass use the cluster's cores.
ROWS_PER_TRAINING_PARTITION = 5_000


def training_partitions(spark: SparkSession, rows: int) -> int:
    wanted = -(-rows // ROWS_PER_TRAINING_PARTITION)
    return max(1, min(spark.sparkContext.defaultParallelism, wanted))


def model_path(spark: SparkSession, tables_dir: str, estimator=None) -> str:
    """Where the demand model for ``tables_dir`` is saved.

    Models of other estimators or settings than the default have paths of their own.

    Keyed by a fingerprint of the trip and weather tables rather than by
    application, so scoring jobs in any later application over the same data
    load the saved trees instead of training again.
    """
    inputs = [f"{tables_dir}/{name}.parquet" for name in ("trip_records", "weather_responses")]
    name = model.estimator_tag(estimator or model.default_estimator())
    return f"{shared_dir(spark)}/tripcast/models/demand_{name}-{input_fingerprint(spark, inputs)}"


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per date, hour and zone in January to March, with weather and weekday."""
    return demand.hourly_demand(trip_fact(spark, tables_dir), hour_weather(spark, tables_dir))


def report_demand_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand table with its row count in the log; computed once."""
    result = hourly_demand(spark, tables_dir).checkpoint()
    log.info("demand rows: %d", result.count())
    return result


def first_quarter_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.first_quarter_trips(trip_fact(spark, tables_dir))


def demand_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.demand_feature_rows(hourly_demand(spark, tables_dir))


def split_demand_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.split_demand_rows(hourly_demand(spark, tables_dir)).select(
        "pickup_date", "pickup_hour", "location_id", "is_test")


def materialise_split(demand_rows: DataFrame, path: str) -> DataFrame:
    """Demand rows with features, label and side, written once and read back.

    Training iterates over these rows many times; reading them from a written
    table keeps a lost executor from replaying the whole trip scan.
    """
    rows = demand.split_demand_rows(demand_rows)
    rows = rows.select("pickup_date", *DEMAND_FEATURES, "total_demand",
                       F.col("total_demand").cast("double").alias("label"), "is_test")
    replace_parquet(rows, path)
    return demand_rows.sparkSession.read.parquet(path)


def train_on(demand_rows: DataFrame, work_path: str, path: str,
             estimator=None) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training side, evaluate on held-out rows, save; return model and metrics.

    ``estimator`` is any Spark ML regressor; the default is the boosted trees.
    """
    spark = demand_rows.sparkSession
    rows = materialise_split(demand_rows, work_path)
    train = rows.where(~F.col("is_test"))
    train = train.repartition(training_partitions(spark, rows.count()))
    fitted = model.fit_demand_model(train, estimator)
    model.save_model(fitted, path)
    _FITTED[path] = fitted
    metrics = model.regression_metrics(fitted.transform(rows.where(F.col("is_test"))))
    result = metrics.select(F.lit(train.count()).cast("long").alias("train_rows"),
                            "test_rows", "mae", "r2_percent")
    row = result.first()
    log.info("demand model saved to %s; held-out R2 %.2f%%, MAE %.3f",
             path, row["r2_percent"], row["mae"])
    return fitted, spark.createDataFrame([row.asDict()], result.schema)


def train_model(spark: SparkSession, tables_dir: str, path: str | None = None,
                estimator=None) -> tuple[PipelineModel, DataFrame]:
    session(spark)
    return train_on(hourly_demand(spark, tables_dir), out_dir(spark, tables_dir, "demand_split"),
                    path or model_path(spark, tables_dir, estimator), estimator)


def train_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_model(spark, tables_dir)[1]


def demand_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The demand model for ``tables_dir``: fitted in this process, saved, or trained now."""
    path = model_path(spark, tables_dir)
    if path in _FITTED:
        return _FITTED[path]
    if path_exists(spark, f"{path}/metadata"):
        _FITTED[path] = model.load_model(spark, path)
        return _FITTED[path]
    return train_model(spark, tables_dir, path)[0]


def saved_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Path of a saved demand model for ``tables_dir``, training one if none is saved."""
    demand_model(spark, tables_dir)
    return model_path(spark, tables_dir)


def model_save_load_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score demand rows with the in-memory model and with a saved-and-reloaded copy."""
    fitted = demand_model(spark, tables_dir)
    path = out_dir(spark, tables_dir, "models/demand_gbt_roundtrip")
    model.save_model(fitted, path)
    reloaded = model.load_model(spark, path)
    rows = hourly_demand(spark, tables_dir)
    before = model.predict(fitted, rows, "prediction_before")
    both = model.predict(reloaded, before, "prediction_after")
    return both.select("pickup_date", "pickup_hour", "location_id",
                       "prediction_before", "prediction_after")


def demand_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand table: read back from the copy training wrote in this
    application when there is one, else computed from the trips."""
    path = out_dir(spark, tables_dir, "demand_split")
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path).select(
            "pickup_date", "pickup_hour", "location_id", "total_demand",
            "temperature", "precipitation", "weathercode", "day_of_week")
    return hourly_demand(spark, tables_dir)


def predicted_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = demand_model(spark, tables_dir)
    rows = demand_rows(spark, tables_dir)
    return model.predict(fitted, rows).select(
        "pickup_date", "pickup_hour", "location_id", "total_demand", "predicted_demand")


def predicted_demand_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Actual beside predicted demand for every demand row, exported for the dashboard."""
    out = out or out_dir(spark, tables_dir, "exports")
    path = out_dir(spark, tables_dir, "predicted_demand")
    replace_parquet(predicted_demand(spark, tables_dir), path)
    result = spark.read.parquet(path)
    export_locale_csv(result, f"{out}/fact_predicted_demand.csv")
    return result


def zone_prediction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    err = F.col("predicted_demand") - F.col("total_demand")
    return (predicted_demand(spark, tables_dir).groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.avg("total_demand").alias("actual_mean"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.avg(err).alias("bias")))


def approx_zone_demand_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_zone_demand_percentiles(hourly_demand(spark, tables_dir))


def prepare_scoring_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.prepare_scoring_input(scoring_requests(spark, tables_dir))


def score_requests(spark: SparkSession, requests: DataFrame, path: str) -> DataFrame:
    """Prepare and score requests with the model saved at ``path`` (which must exist)."""
    fitted = model.load_model(spark, path)
    return model.predict(fitted, model.prepare_scoring_input(requests))


def score_demand_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every request with the saved demand model, which must exist."""
    return score_requests(spark, scoring_requests(spark, tables_dir), model_path(spark, tables_dir))


def score_one_request(spark: SparkSession, record, path: str) -> DataFrame:
    """Predict demand for one record of named fields with the model saved at ``path``.

    ``record`` is a mapping (or a DataFrame); anything else raises ValueError,
    and a missing feature raises KeyError naming it.
    """
    frame = model.record_frame(session(spark), record)
    prepared = model.prepare_scoring_input(frame, keep=())
    return model.predict(model.load_model(spark, path), prepared)


# ------------------------------------------------------------ reference SQL

_DEMAND = LANDED_SQL + "," + DEMAND_SQL

HOURLY_DEMAND_SQL = with_ctes(_DEMAND, "SELECT * FROM hourly_demand")

FIRST_QUARTER_TRIPS_SQL = with_ctes(_DEMAND, """
SELECT * FROM fact_taxi_trip WHERE month(tpep_pickup_datetime) IN (1, 2, 3)
""")

DEMAND_FEATURE_ROWS_SQL = with_ctes(_DEMAND, """
SELECT pickup_date, pickup_hour, location_id, temperature, precipitation, weathercode,
       day_of_week, CAST(total_demand AS DOUBLE) AS label
FROM hourly_demand
""")

# A row is held out when the first 8 hex digits of md5('42:date:hour:zone'),
# read as a fraction of 2^32, fall below 0.2.
DEMAND_SPLIT_SQL = with_ctes(_DEMAND, """
SELECT pickup_date, pickup_hour, location_id,
       substr(md5(concat_ws(':', '42', pickup_date, CAST(pickup_hour AS VARCHAR),
                            CAST(location_id AS VARCHAR))), 1, 8) <= '33333333' AS is_test
FROM hourly_demand
""")

SCORING_INPUT_SQL = """
SELECT request_id, pickup_hour, location_id, temperature, precipitation, weathercode,
       CAST(coalesce(day_of_week,
                     isodow(CAST(try_strptime(trim(pickup_date), '%Y-%m-%d') AS DATE)) - 1)
            AS BIGINT) AS day_of_week
FROM scoring_requests
"""
