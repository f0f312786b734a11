"""Typed inputs shared by the jobs, each built lazily from the raw tables.

Nothing here runs a Spark job by itself (apart from the size checks behind
broadcasts); every job composes these into one plan that Catalyst optimises
end to end, pruning columns and pushing filters into the Parquet scans.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import is_landed_file
from tripcast.operators import cleaning, star, weather
from tripcast.settings import lasting_workspace, prepare_session, workspace
from tripcast.sources import flatten_weather_responses, landed_trips, read_table, read_zone_lookup

log = logging.getLogger("tripcast")


def session(spark: SparkSession) -> SparkSession:
    return prepare_session(spark)


def out_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder for the output ``name`` of jobs over ``tables_dir``."""
    return f"{workspace(spark, tables_dir)}/{name}"


def lasting_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder ``name`` over ``tables_dir`` that outlives this application."""
    return f"{lasting_workspace(spark, tables_dir)}/{name}"


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(session(spark), tables_dir, "trip_records")


def landed_records(spark: SparkSession, tables_dir: str, year: str = "2025") -> DataFrame:
    """All columns of the rows of landed monthly files."""
    return trip_records(spark, tables_dir).where(is_landed_file("source_file", year))


def ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_trips(trip_records(spark, tables_dir))


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_trips(ingested(spark, tables_dir))


def weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_weather_responses(read_table(session(spark), tables_dir, "weather_responses"))


def current_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.current_hourly_weather(weather_rows(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.enrich_with_weather(cleaned(spark, tables_dir), current_weather(spark, tables_dir))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_zone_lookup(read_table(session(spark), tables_dir, "zone_lookup"))


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_location(zones(spark, tables_dir))


def trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact. No weather is joined: an hour has one current reading, so
    enrichment neither adds nor drops trips."""
    return star.fact_taxi_trip(star.with_hour_keys(cleaned(spark, tables_dir)))


def weather_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_weather(enriched(spark, tables_dir))


def scoring_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(session(spark), tables_dir, "scoring_requests")


def hour_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather fact as trips see it: the current reading of each hour, keyed
    like the trip fact.

    Joining trips (or per-hour trip aggregates) to this gives the same rows as
    joining them to the stored weather fact, since that fact is exactly the
    current readings of trip hours; it spares a second pass over the trips.
    """
    return current_weather(spark, tables_dir).select(
        F.col("weather_date").alias("pickup_date"), F.col("weather_hour").alias("pickup_hour"),
        F.col("temperature_2m").alias("temperature"), "precipitation", "weathercode")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names. Each fragment is a named common table expression; the
# queries' reference SQL strings chain them. Used by the tests to check the
# Spark jobs against an independent formulation.

LANDED_SQL = r"""
ingested AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
         trip_distance, fare_amount,
         nullif(regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1), '') AS month
  FROM trip_records
  WHERE regexp_matches(source_file, '(^|/)yellow_tripdata_2025-[^/]*\.parquet$')
)"""

COMPLETE_SQL = r"""
complete AS (
  SELECT * FROM ingested
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL
),
timed AS (
  SELECT *, CAST(date_diff('second', date_trunc('second', tpep_pickup_datetime),
                           date_trunc('second', tpep_dropoff_datetime)) AS DOUBLE) / 60.0 AS trip_duration
  FROM complete
),
plausible AS (
  SELECT * FROM timed
  WHERE trip_distance > 0 AND fare_amount > 0 AND trip_duration > 0 AND trip_duration <= 300
    AND PULocationID > 0 AND DOLocationID > 0
)"""

CLEANED_SQL = COMPLETE_SQL + r""",
cleaned AS (
  SELECT *, CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
         CASE WHEN hour(tpep_pickup_datetime) BETWEEN 5 AND 11 THEN 'Pagi'
              WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 17 THEN 'Siang'
              ELSE 'Malam' END AS time_category,
         CASE WHEN trip_distance < 3 THEN 'Pendek' WHEN trip_distance < 10 THEN 'Sedang'
              ELSE 'Jauh' END AS trip_category
  FROM plausible
)"""

WEATHER_ROWS_SQL = r"""
weather_parsed AS (
  SELECT response_id, fetched_at,
         from_json(body, '{"hourly": {"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"],
                           "precipitation": ["DOUBLE"], "weathercode": ["BIGINT"]}}') AS j
  FROM weather_responses
),
weather_unnested AS (
  SELECT response_id, fetched_at, unnest(j.hourly.time) AS t,
         unnest(j.hourly.temperature_2m) AS temperature_2m,
         unnest(j.hourly.precipitation) AS precipitation,
         unnest(j.hourly.weathercode) AS weathercode
  FROM weather_parsed
),
weather_rows AS (
  SELECT response_id, fetched_at, strptime(t, '%Y-%m-%dT%H:%M') AS datetime,
         temperature_2m, precipitation, weathercode,
         strftime(strptime(t, '%Y-%m-%dT%H:%M'), '%Y-%m-%d') AS weather_date,
         CAST(hour(strptime(t, '%Y-%m-%dT%H:%M')) AS BIGINT) AS weather_hour
  FROM weather_unnested
),
current_weather AS (
  SELECT datetime, weather_date, weather_hour, temperature_2m, precipitation, weathercode, response_id
  FROM weather_rows
  QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

ENRICHED_SQL = CLEANED_SQL + "," + WEATHER_ROWS_SQL + r""",
enriched AS (
  SELECT c.*, strftime(c.tpep_pickup_datetime, '%Y-%m-%d') AS taxi_date,
         CAST(hour(c.tpep_pickup_datetime) AS BIGINT) AS taxi_hour,
         w.temperature_2m, w.precipitation, w.weathercode
  FROM cleaned c LEFT JOIN current_weather w
    ON w.weather_date = strftime(c.tpep_pickup_datetime, '%Y-%m-%d')
   AND w.weather_hour = hour(c.tpep_pickup_datetime)
),
fact_taxi_trip AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, taxi_date AS pickup_date,
         taxi_hour AS pickup_hour, PULocationID, DOLocationID, trip_distance, fare_amount,
         trip_duration,
         CASE WHEN trip_distance < 3 THEN 'Pendek' WHEN trip_distance < 10 THEN 'Sedang'
              ELSE 'Jauh' END AS trip_category
  FROM enriched
),
fact_weather AS (
  SELECT DISTINCT taxi_date AS pickup_date, taxi_hour AS pickup_hour,
         temperature_2m AS temperature, precipitation, weathercode
  FROM enriched
)"""

ZONES_SQL = r"""
zones AS (
  SELECT CAST(LocationID AS BIGINT) AS LocationID,
         CASE WHEN Borough IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL',
              'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN',
              '-1.#QNAN') THEN NULL ELSE Borough END AS Borough,
         CASE WHEN Zone IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL',
              'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN',
              '-1.#QNAN') THEN NULL ELSE Zone END AS Zone,
         CASE WHEN service_zone IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA',
              'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '1.#IND', '-1.#IND',
              '1.#QNAN', '-1.#QNAN') THEN NULL ELSE service_zone END AS service_zone
  FROM zone_lookup
),
dim_location AS (
  SELECT LocationID AS location_id, Borough AS borough, Zone AS zone_name, service_zone FROM zones
)"""

STAR_SQL = ENRICHED_SQL + "," + ZONES_SQL + r""",
trips_with_pickup_zone AS (
  SELECT f.*, d.borough, d.zone_name, d.service_zone
  FROM fact_taxi_trip f JOIN dim_location d ON f.PULocationID = d.location_id
)"""

DEMAND_SQL = STAR_SQL + r""",
hourly_demand AS (
  SELECT f.pickup_date, f.pickup_hour, f.PULocationID AS location_id,
         count(*) AS total_demand, avg(w.temperature) AS temperature,
         avg(w.precipitation) AS precipitation, avg(CAST(w.weathercode AS DOUBLE)) AS weathercode,
         CAST(isodow(CAST(f.pickup_date AS DATE)) - 1 AS BIGINT) AS day_of_week
  FROM fact_taxi_trip f
  LEFT JOIN fact_weather w ON f.pickup_date = w.pickup_date AND f.pickup_hour = w.pickup_hour
  WHERE month(f.tpep_pickup_datetime) IN (1, 2, 3)
  GROUP BY f.pickup_date, f.pickup_hour, f.PULocationID
)"""


def with_ctes(ctes: str, select: str) -> str:
    """Reference SQL: the chained CTEs, then the final SELECT."""
    return "WITH " + ctes.strip() + "\n" + select.strip() + "\n"
