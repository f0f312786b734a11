"""Weather enrichment and the star schema: two dimensions and two facts.

The trip side is never shuffled here. Each join's other side (zones, hourly
weather) is bounded by the zone list or the calendar and broadcast after a
size check; distinct-hour outputs are partial-aggregated per task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import date_key, hour_of_day, time_category, trip_category
from tripcast.operators.joins import bounded_broadcast
from tripcast.operators.weather import READINGS

FACT_TRIP_COLUMNS = (
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_date", "pickup_hour",
    "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "trip_duration",
    "trip_category",
)
FACT_WEATHER_COLUMNS = ("pickup_date", "pickup_hour", "temperature", "precipitation", "weathercode")
DIM_LOCATION_COLUMNS = ("location_id", "borough", "zone_name", "service_zone")


def _weather_by_hour(current: DataFrame) -> DataFrame:
    return current.select(F.col("weather_date").alias("taxi_date"),
                          F.col("weather_hour").alias("taxi_hour"), *READINGS)


def with_hour_keys(cleaned: DataFrame) -> DataFrame:
    """Cleaned trips with the date and hour in which they began."""
    return (cleaned.withColumn("taxi_date", date_key("tpep_pickup_datetime"))
                   .withColumn("taxi_hour", hour_of_day("tpep_pickup_datetime")))


def enrich_with_weather(cleaned: DataFrame, current: DataFrame) -> DataFrame:
    """Attach the pickup hour's current weather to every cleaned trip (left join).

    The hour is matched as written, with no time-zone conversion; trips whose
    hour has no reading keep null weather. The join keeps plain semantics: if
    an hour had two readings its trips would appear twice.
    """
    trips = with_hour_keys(cleaned)
    return trips.join(bounded_broadcast(_weather_by_hour(current)),
                      ["taxi_date", "taxi_hour"], "left").select(*trips.columns, *READINGS)


def trips_without_weather(cleaned: DataFrame, current: DataFrame) -> DataFrame:
    """Trips per pickup hour for hours with no current reading at all."""
    hours = (cleaned.select(date_key("tpep_pickup_datetime").alias("taxi_date"),
                            hour_of_day("tpep_pickup_datetime").alias("taxi_hour"))
                    .groupBy("taxi_date", "taxi_hour").agg(F.count(F.lit(1)).alias("trips")))
    covered = bounded_broadcast(_weather_by_hour(current).select("taxi_date", "taxi_hour"))
    return hours.join(covered, ["taxi_date", "taxi_hour"], "left_anti")


def dim_location(zones: DataFrame) -> DataFrame:
    """Location dimension: renamed lookup columns, no filter or deduplication."""
    return zones.select(F.col("LocationID").alias("location_id"),
                        F.col("Borough").alias("borough"),
                        F.col("Zone").alias("zone_name"),
                        "service_zone")


def trip_hours(enriched: DataFrame) -> DataFrame:
    """Distinct (taxi_date, taxi_hour) pairs in which a trip began."""
    return enriched.select("taxi_date", "taxi_hour").distinct()


def number_hours(hours: DataFrame) -> DataFrame:
    """Number distinct (pickup_date, pickup_hour) rows 1..n in chronological order.

    Two levels keep the one global ordering small: dates are numbered by a
    running total of their hour counts (one row per calendar day), and hours
    within a date by a window partitioned by that date (at most 24 rows).
    """
    per_date = hours.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_date.select("pickup_date",
                              F.coalesce(F.sum("n").over(running), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("pickup_date").orderBy("pickup_hour"))
    return (hours.join(bounded_broadcast(offsets), "pickup_date")
                 .select((F.col("offset") + within).cast("long").alias("time_id"),
                         "pickup_date", "pickup_hour"))


def dim_time(enriched_hours: DataFrame) -> DataFrame:
    """Time dimension from distinct trip hours (columns pickup_date, pickup_hour)."""
    numbered = number_hours(enriched_hours.select("pickup_date", "pickup_hour").distinct())
    return numbered.select("time_id", "pickup_date", "pickup_hour",
                           time_category("pickup_hour").alias("time_category"))


def fact_weather(enriched: DataFrame) -> DataFrame:
    """Distinct weather rows of the hours in which trips began (nulls equal nulls)."""
    return (enriched.select(F.col("taxi_date").alias("pickup_date"),
                            F.col("taxi_hour").alias("pickup_hour"),
                            F.col("temperature_2m").alias("temperature"),
                            "precipitation", "weathercode")
                    .distinct())


def fact_weather_from_hours(hours: DataFrame, current: DataFrame) -> DataFrame:
    """The weather fact rebuilt from distinct trip hours and the current weather.

    Equal to :func:`fact_weather` whenever each hour has one current reading,
    and cheap: both sides are bounded by the calendar.
    """
    w = current.select(F.col("weather_date").alias("pickup_date"),
                       F.col("weather_hour").alias("pickup_hour"),
                       F.col("temperature_2m").alias("temperature"),
                       "precipitation", "weathercode")
    return hours.select("pickup_date", "pickup_hour").distinct().join(
        bounded_broadcast(w), ["pickup_date", "pickup_hour"], "left").select(*FACT_WEATHER_COLUMNS)


def fact_taxi_trip(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trip fact: renamed date and hour keys, distance class recomputed.

    ``keep`` carries extra columns along (the storage layout partitions by month).
    """
    return enriched.select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime",
        F.col("taxi_date").alias("pickup_date"), F.col("taxi_hour").alias("pickup_hour"),
        "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "trip_duration",
        trip_category("trip_distance").alias("trip_category"), *keep)


def trips_with_fact_weather(fact: DataFrame, weather_fact: DataFrame) -> DataFrame:
    """Left join of trip facts to the weather fact on pickup date and hour."""
    return fact.select(*FACT_TRIP_COLUMNS).join(
        bounded_broadcast(weather_fact), ["pickup_date", "pickup_hour"], "left"
    ).select(*FACT_TRIP_COLUMNS, "temperature", "precipitation", "weathercode")


def keyed_by_location_id(locations: DataFrame) -> DataFrame:
    """The location dimension keyed ``location_id``; a dimension still keyed by
    the trip column name ``PULocationID`` is accepted and renamed."""
    if "location_id" not in locations.columns and "PULocationID" in locations.columns:
        return locations.withColumnRenamed("PULocationID", "location_id")
    return locations


def trips_with_pickup_zone(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join of trip facts to the location dimension on the pickup zone."""
    dim = bounded_broadcast(keyed_by_location_id(locations).select(*DIM_LOCATION_COLUMNS))
    return fact.select(*FACT_TRIP_COLUMNS).join(
        dim, F.col("PULocationID") == F.col("location_id"), "inner"
    ).select(*FACT_TRIP_COLUMNS, "borough", "zone_name", "service_zone")
