"""Star schema jobs, exports and the reports built on the trip fact.

Storage layout under a star root folder:
    fact_taxi_trip/snapshot=N/month=YYYY-MM/   trip fact, partitioned by file month
    trip_hours/snapshot=N/month=YYYY-MM/       distinct trip hours per file month
    dim_time/snapshot=N/, fact_weather/snapshot=N/, dim_location/snapshot=N/
Each table is registered in one catalog database and re-pointed to a new
snapshot only after it is committed. Partitioning the fact by file month lets
newly landed months be refreshed by switching their partitions alone; the
small hour index then rebuilds ``dim_time`` and ``fact_weather`` without
rescanning the fact.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import analytics, approx, reports, star
from tripcast.plans.inputs import (LANDED_SQL, STAR_SQL, current_weather, enriched,
                                   hour_weather, locations, log, out_dir, trip_fact,
                                   weather_fact, with_ctes, zones)
from tripcast.sources import export_csv
from tripcast.sources.sinks import CSV_OPTIONS, point_table, switch_partitions, write_snapshot

STAR_TABLES = ("dim_time", "dim_location", "fact_weather", "fact_taxi_trip")
TRIP_HOURS = "trip_hours"


def star_database(tables_dir: str) -> str:
    """Catalog database holding the star schema built from ``tables_dir``."""
    tag = hashlib.sha1(os.path.normpath(tables_dir).encode()).hexdigest()[:10]
    return f"taxi_star_{tag}"


def star_root(spark: SparkSession, tables_dir: str) -> str:
    return out_dir(spark, tables_dir, "star")


def _ensure_database(spark: SparkSession, database: str, root: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/_catalog'")


def store_table(spark: SparkSession, df: DataFrame, database: str, root: str, name: str,
                partition_by: str | None = None) -> str:
    """Write ``df`` as a new snapshot of table ``name`` and point the catalog at it."""
    _ensure_database(spark, database, root)
    path = write_snapshot(df, f"{root}/{name}", partition_by=partition_by)
    point_table(spark, database, name, path, partition_by)
    return path


def _rebuild_from_hours(spark: SparkSession, database: str, root: str,
                        weather_now: DataFrame, location_dim: DataFrame) -> None:
    hours = spark.table(f"`{database}`.`{TRIP_HOURS}`").select("pickup_date", "pickup_hour").distinct()
    store_table(spark, star.dim_time(hours), database, root, "dim_time")
    store_table(spark, star.fact_weather_from_hours(hours, weather_now), database, root, "fact_weather")
    store_table(spark, location_dim, database, root, "dim_location")


def _store_fact(spark: SparkSession, fact: DataFrame, database: str, root: str) -> None:
    """Store the trip fact and the hour index that belongs to it."""
    path = store_table(spark, fact, database, root, "fact_taxi_trip", partition_by="month")
    hours = spark.read.parquet(path).select("month", "pickup_date", "pickup_hour").distinct()
    store_table(spark, hours, database, root, TRIP_HOURS, partition_by="month")


def build_star(spark: SparkSession, enriched_trips: DataFrame, weather_now: DataFrame,
               location_dim: DataFrame, database: str, root: str) -> DataFrame:
    """Build and store the four star tables; return (table_name, row_count)."""
    _store_fact(spark, star.fact_taxi_trip(enriched_trips, keep=("month",)), database, root)
    _rebuild_from_hours(spark, database, root, weather_now, location_dim)
    return star_table_counts(spark, database)


def refresh_star(spark: SparkSession, enriched_trips: DataFrame, weather_now: DataFrame,
                 location_dim: DataFrame, months, database: str, root: str) -> DataFrame:
    """Replace the fact rows of files of ``months`` and rebuild what depends on them.

    Their rows go to new folders, to which the months' partitions of the fact and
    of the hour index are then switched; a month without rows leaves both tables.
    dim_time is renumbered and fact_weather rebuilt from the hour index, both
    calendar-sized. The result equals a full rebuild over the current input, a
    repeat changes nothing, and readers never lose the files they are reading.
    """
    months = sorted(months)
    fact = star.fact_taxi_trip(enriched_trips.where(F.col("month").isin(*months)), keep=("month",))
    path = write_snapshot(fact, f"{root}/fact_taxi_trip", partition_by="month")
    hours = (spark.read.schema(fact.schema).parquet(path)
             .select("month", "pickup_date", "pickup_hour").distinct())
    hours_path = write_snapshot(hours, f"{root}/{TRIP_HOURS}", partition_by="month")
    switch_partitions(spark, f"`{database}`.`fact_taxi_trip`", "month", path, set(months))
    switch_partitions(spark, f"`{database}`.`{TRIP_HOURS}`", "month", hours_path, set(months))
    _rebuild_from_hours(spark, database, root, weather_now, location_dim)
    return star_table_counts(spark, database)


def star_table_counts(spark: SparkSession, database: str) -> DataFrame:
    rows = [(name, spark.table(f"`{database}`.`{name}`").count()) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def star_tables_exist(spark: SparkSession, database: str) -> bool:
    return all(spark.catalog.tableExists(f"{database}.{t}") for t in STAR_TABLES)


def star_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored star table for ``tables_dir``, building the schema first if needed."""
    database = star_database(tables_dir)
    if not star_tables_exist(spark, database):
        build_star_schema(spark, tables_dir)
    df = spark.table(f"`{database}`.`{name}`")
    return df.drop("month") if name == "fact_taxi_trip" else df


# -------------------------------------------------------------------- jobs

def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole star schema as named tables and list them with row counts."""
    database, root = star_database(tables_dir), star_root(spark, tables_dir)
    counts = build_star(spark, enriched(spark, tables_dir), current_weather(spark, tables_dir),
                        locations(spark, tables_dir), database, root)
    for row in counts.collect():
        log.info("%s.%s: %d rows", database, row["table_name"], row["row_count"])
    return counts


def refresh_star_schema(spark: SparkSession, tables_dir: str, months=("2025-06",)) -> DataFrame:
    """Refresh the stored star schema for newly (re)landed ``months``."""
    database, root = star_database(tables_dir), star_root(spark, tables_dir)
    return refresh_star(spark, enriched(spark, tables_dir), current_weather(spark, tables_dir),
                        locations(spark, tables_dir), months, database, root)


def _store_one(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    database, root = star_database(tables_dir), star_root(spark, tables_dir)
    store_table(spark, df, database, root, name)
    return spark.table(f"`{database}`.`{name}`")


def read_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones(spark, tables_dir)


def build_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_one(spark, tables_dir, "dim_location", locations(spark, tables_dir))


def build_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    hours = star.trip_hours(enriched(spark, tables_dir)).select(
        F.col("taxi_date").alias("pickup_date"), F.col("taxi_hour").alias("pickup_hour"))
    return _store_one(spark, tables_dir, "dim_time", star.dim_time(hours.checkpoint()))


def build_fact_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_one(spark, tables_dir, "fact_weather", weather_fact(spark, tables_dir))


def build_fact_taxi_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the trip fact as the star schema stores it (partitioned by file month)."""
    database, root = star_database(tables_dir), star_root(spark, tables_dir)
    fact = star.fact_taxi_trip(enriched(spark, tables_dir), keep=("month",))
    _store_fact(spark, fact, database, root)
    return spark.table(f"`{database}`.`fact_taxi_trip`").drop("month")


def export_star_schema_csv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Export the four stored tables as ``<table>.csv`` folders with a header."""
    out = out or out_dir(spark, tables_dir, "exports")
    rows = []
    for name in STAR_TABLES:
        table = star_table(spark, tables_dir, name)
        export_csv(table, f"{out}/{name}.csv")
        written = spark.read.options(**CSV_OPTIONS).schema(table.schema).csv(f"{out}/{name}.csv")
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "table_name string, rows_written long")


def trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.trip_hours(enriched(spark, tables_dir))


def trips_with_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.trips_with_pickup_zone(trip_fact(spark, tables_dir), locations(spark, tables_dir))


def trips_with_fact_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.trips_with_fact_weather(trip_fact(spark, tables_dir), hour_weather(spark, tables_dir))


def zone_trip_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Trips per pickup zone, written as ``total_trips_per_zone.csv`` in zone order."""
    out = out or out_dir(spark, tables_dir, "exports")
    summary = reports.zone_trip_summary(trip_fact(spark, tables_dir)).checkpoint()
    export_csv(summary, f"{out}/total_trips_per_zone.csv", order=reports.zone_order())
    return summary


def borough_trip_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Trips per pickup borough, written as ``total_trips_per_borough.csv``, busiest first."""
    out = out or out_dir(spark, tables_dir, "exports")
    summary = reports.borough_trip_summary(trip_fact(spark, tables_dir), locations(spark, tables_dir)).checkpoint()
    export_csv(summary, f"{out}/total_trips_per_borough.csv", order=reports.borough_order())
    return summary


def service_zone_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_zone_trip_summary(trip_fact(spark, tables_dir), locations(spark, tables_dir))


def daily_borough_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_borough_trips(trip_fact(spark, tables_dir), locations(spark, tables_dir))


def top_zones_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_zones_per_borough(trip_fact(spark, tables_dir), locations(spark, tables_dir))


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_flow_matrix(trip_fact(spark, tables_dir), locations(spark, tables_dir))


def od_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.od_pair_counts(trip_fact(spark, tables_dir))


def monthly_zone_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_zone_trend(trip_fact(spark, tables_dir))


def zone_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.zone_hour_profile(trip_fact(spark, tables_dir))


def peak_hour_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.peak_hour_per_zone(trip_fact(spark, tables_dir))


def rolling_24h_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_24h_zone_demand(trip_fact(spark, tables_dir))


def citywide_hourly_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.citywide_hourly_trips(trip_fact(spark, tables_dir), hour_weather(spark, tables_dir))


def demand_by_weather_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.demand_by_weather_condition(citywide_hourly_trips(spark, tables_dir))


def corridor_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.corridor_speed_profile(trip_fact(spark, tables_dir))


def fare_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fare_anomaly_report(trip_fact(spark, tables_dir))


def demand_by_temperature_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.demand_by_temperature_band(citywide_hourly_trips(spark, tables_dir))


def approx_distinct_od_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_od_pairs(trip_fact(spark, tables_dir))


def approx_top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_pickup_zones(trip_fact(spark, tables_dir), 20)


# ------------------------------------------------------------ reference SQL

_STAR = LANDED_SQL + "," + STAR_SQL

ZONE_LOOKUP_SQL = with_ctes(_STAR, "SELECT * FROM zones")

DIM_LOCATION_SQL = with_ctes(_STAR, "SELECT * FROM dim_location")

DIM_TIME_SQL = with_ctes(_STAR, """
SELECT CAST(row_number() OVER (ORDER BY pickup_date, pickup_hour) AS BIGINT) AS time_id,
       pickup_date, pickup_hour,
       CASE WHEN pickup_hour BETWEEN 5 AND 11 THEN 'Pagi'
            WHEN pickup_hour BETWEEN 12 AND 17 THEN 'Siang' ELSE 'Malam' END AS time_category
FROM (SELECT DISTINCT taxi_date AS pickup_date, taxi_hour AS pickup_hour FROM enriched)
""")

FACT_WEATHER_SQL = with_ctes(_STAR, "SELECT * FROM fact_weather")

FACT_TAXI_TRIP_SQL = with_ctes(_STAR, "SELECT * FROM fact_taxi_trip")

STAR_TABLE_COUNTS_SQL = with_ctes(_STAR, """
SELECT 'dim_time' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT taxi_date, taxi_hour FROM enriched)) AS row_count
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location)
UNION ALL SELECT 'fact_weather', (SELECT count(*) FROM fact_weather)
UNION ALL SELECT 'fact_taxi_trip', (SELECT count(*) FROM fact_taxi_trip)
""")

STAR_EXPORT_COUNTS_SQL = STAR_TABLE_COUNTS_SQL.replace("AS row_count", "AS rows_written")

TRIP_HOURS_SQL = with_ctes(_STAR, "SELECT DISTINCT taxi_date, taxi_hour FROM enriched")

TRIPS_WITH_PICKUP_ZONE_SQL = with_ctes(_STAR, "SELECT * FROM trips_with_pickup_zone")

TRIPS_WITH_FACT_WEATHER_SQL = with_ctes(_STAR, """
SELECT f.*, w.temperature, w.precipitation, w.weathercode
FROM fact_taxi_trip f LEFT JOIN fact_weather w
  ON f.pickup_date = w.pickup_date AND f.pickup_hour = w.pickup_hour
""")

ZONE_TRIP_SUMMARY_SQL = with_ctes(_STAR, """
SELECT PULocationID, count(*) AS total_trip FROM fact_taxi_trip GROUP BY 1 ORDER BY 1
""")

BOROUGH_TRIP_SUMMARY_SQL = with_ctes(_STAR, """
SELECT borough, count(*) AS total_trip FROM trips_with_pickup_zone GROUP BY 1 ORDER BY 2 DESC
""")

SERVICE_ZONE_TRIP_SUMMARY_SQL = with_ctes(_STAR, """
SELECT service_zone, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_duration) AS avg_duration
FROM trips_with_pickup_zone GROUP BY 1
""")

DAILY_BOROUGH_TRIPS_SQL = with_ctes(_STAR, """
SELECT pickup_date, borough, count(*) AS trips, sum(fare_amount) AS revenue
FROM trips_with_pickup_zone GROUP BY 1, 2
""")

TOP_ZONES_PER_BOROUGH_SQL = with_ctes(_STAR, """
SELECT borough, rank, location_id, zone_name, trips FROM (
  SELECT borough, PULocationID AS location_id, zone_name, count(*) AS trips,
         CAST(row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, PULocationID)
              AS BIGINT) AS rank
  FROM trips_with_pickup_zone GROUP BY borough, PULocationID, zone_name
) WHERE rank <= 5
""")

BOROUGH_FLOW_MATRIX_SQL = with_ctes(_STAR, """
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips
FROM fact_taxi_trip f
JOIN dim_location p ON f.PULocationID = p.location_id
JOIN dim_location d ON f.DOLocationID = d.location_id
GROUP BY 1, 2
""")

OD_PAIR_COUNTS_SQL = with_ctes(_STAR, """
SELECT PULocationID, DOLocationID, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_duration) AS avg_duration
FROM fact_taxi_trip GROUP BY 1, 2
""")

MONTHLY_ZONE_TREND_SQL = with_ctes(_STAR + """,
monthly AS (
  SELECT PULocationID, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips
  FROM fact_taxi_trip GROUP BY 1, 2
)""", """
SELECT a.PULocationID, a.pickup_month, a.trips, b.trips AS prev_trips,
       100.0 * CAST(a.trips - b.trips AS DOUBLE) / b.trips AS change_pct
FROM monthly a LEFT JOIN monthly b
  ON a.PULocationID = b.PULocationID
 AND b.pickup_month = strftime(CAST(a.pickup_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
""")

ZONE_HOUR_PROFILE_SQL = with_ctes(_STAR + """,
hourly AS (
  SELECT pickup_date, pickup_hour, PULocationID, count(*) AS demand
  FROM fact_taxi_trip GROUP BY 1, 2, 3
)""", """
SELECT PULocationID AS location_id,
       CAST(isodow(CAST(pickup_date AS DATE)) - 1 AS BIGINT) AS day_of_week, pickup_hour,
       count(*) AS hours_seen, avg(demand) AS avg_demand, max(demand) AS max_demand
FROM hourly GROUP BY 1, 2, 3
""")

PEAK_HOUR_PER_ZONE_SQL = with_ctes(_STAR + """,
by_hour AS (
  SELECT PULocationID, pickup_hour, count(*) AS trips FROM fact_taxi_trip GROUP BY 1, 2
)""", """
SELECT PULocationID, pickup_hour AS peak_hour, trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY PULocationID) AS share
FROM by_hour
QUALIFY row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, pickup_hour) = 1
""")

ROLLING_24H_ZONE_DEMAND_SQL = with_ctes(_STAR + """,
hourly AS (
  SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips
  FROM fact_taxi_trip GROUP BY 1, 2
)""", """
SELECT PULocationID, hour_start, trips,
       CAST(sum(trips) OVER (PARTITION BY PULocationID ORDER BY hour_start
            RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_24h
FROM hourly
""")

CITYWIDE_HOURLY_TRIPS_SQL = with_ctes(_STAR, """
SELECT f.pickup_date, f.pickup_hour, count(*) AS trips, avg(f.fare_amount) AS avg_fare,
       max(w.temperature) AS temperature, max(w.precipitation) AS precipitation,
       max(w.weathercode) AS weathercode
FROM fact_taxi_trip f LEFT JOIN fact_weather w
  ON f.pickup_date = w.pickup_date AND f.pickup_hour = w.pickup_hour
GROUP BY 1, 2
""")

DEMAND_BY_WEATHER_CONDITION_SQL = CITYWIDE_HOURLY_TRIPS_SQL.replace("WITH ", "WITH citywide AS (WITH ", 1).rstrip() + """)
SELECT CASE WHEN precipitation > 0 THEN 'wet' WHEN precipitation = 0 THEN 'dry'
            ELSE 'unknown' END AS condition,
       count(*) AS hours, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(trips) AS DOUBLE) / count(*) AS avg_trips_per_hour
FROM citywide GROUP BY 1
"""

CORRIDOR_SPEED_PROFILE_SQL = with_ctes(_STAR, """
SELECT PULocationID, DOLocationID, pickup_hour, count(*) AS trips,
       avg(trip_duration) AS avg_duration,
       sum(trip_distance) FILTER (WHERE lower(CAST(trip_distance AS VARCHAR)) <> 'nan') * 60.0
         / sum(trip_duration) FILTER (WHERE lower(CAST(trip_distance AS VARCHAR)) <> 'nan') AS avg_mph
FROM fact_taxi_trip GROUP BY 1, 2, 3
""")

DEMAND_BY_TEMPERATURE_BAND_SQL = CITYWIDE_HOURLY_TRIPS_SQL.replace("WITH ", "WITH citywide AS (WITH ", 1).rstrip() + """)
SELECT CAST(floor(temperature / 5.0) * 5.0 AS DOUBLE) AS temperature_band, count(*) AS hours,
       CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(trips) AS DOUBLE) / count(*) AS avg_trips_per_hour
FROM citywide GROUP BY 1
"""
