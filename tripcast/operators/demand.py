"""The hourly demand table the regressor learns from, its features and its split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import day_of_week, seeded_fraction
from tripcast.operators.joins import bounded_broadcast
from tripcast.schemas import DEMAND_FEATURES

TRAINING_MONTHS = (1, 2, 3)
DEMAND_KEYS = ("pickup_date", "pickup_hour", "location_id")


def first_quarter_trips(fact: DataFrame, months=TRAINING_MONTHS) -> DataFrame:
    """Trip facts whose pickup falls in the given months of any year (not the file month)."""
    return fact.where(F.month("tpep_pickup_datetime").isin(*months))


def hourly_demand(fact: DataFrame, weather_fact: DataFrame, months=TRAINING_MONTHS) -> DataFrame:
    """Trips per date, hour and pickup zone in ``months``, with the hour's mean weather.

    Equal to joining every trip to the weather fact and then aggregating, but
    computed the scalable way round: trips are counted per zone-hour first
    (partial aggregation absorbs busy zones), weather is summarised per hour,
    and the two small tables are joined. A zone-hour matching ``k`` weather rows
    counts its trips ``k`` times, as the row-level join would.
    """
    trips = (first_quarter_trips(fact, months)
             .groupBy("pickup_date", "pickup_hour", F.col("PULocationID").alias("location_id"))
             .agg(F.count(F.lit(1)).alias("trips")))
    weather = (weather_fact.groupBy("pickup_date", "pickup_hour")
               .agg(F.count(F.lit(1)).alias("readings"),
                    F.avg("temperature").alias("temperature"),
                    F.avg("precipitation").alias("precipitation"),
                    F.avg(F.col("weathercode").cast("double")).alias("weathercode")))
    joined = trips.join(bounded_broadcast(weather), ["pickup_date", "pickup_hour"], "left")
    return joined.select(
        "pickup_date", "pickup_hour", "location_id",
        (F.col("trips") * F.coalesce(F.col("readings"), F.lit(1))).cast("long").alias("total_demand"),
        "temperature", "precipitation", "weathercode",
        day_of_week(F.to_date("pickup_date")).alias("day_of_week"))


def demand_feature_rows(demand: DataFrame) -> DataFrame:
    """Key, the six features in model order (nulls kept), and the label as a double."""
    return demand.select("pickup_date", *DEMAND_FEATURES,
                         F.col("total_demand").cast("double").alias("label"))


def split_demand_rows(demand: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Mark about ``test_fraction`` of rows held out, from a hash of seed and key.

    The side of a row depends only on its key and the seed, never on
    partitioning or order, so every rerun splits the same way.
    """
    return demand.withColumn("is_test", seeded_fraction(seed, *DEMAND_KEYS) < test_fraction)
