"""Fleet jobs: balance of taxis between zones, occupancy, fleet size, flows, and the effect of rain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import fleet
from tripcast.plans.inputs import CLEANED_SQL, ENRICHED_SQL, LANDED_SQL, cleaned, current_weather, with_ctes


def zone_taxi_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.zone_taxi_balance(cleaned(spark, tables_dir))


def fleet_occupancy_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.fleet_occupancy_by_hour(cleaned(spark, tables_dir))


def rain_effect_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.rain_effect_by_zone(cleaned(spark, tables_dir), current_weather(spark, tables_dir))


def minimum_fleet_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.minimum_fleet_by_day(cleaned(spark, tables_dir))


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.zone_flow_rank(cleaned(spark, tables_dir))


# ------------------------------------------------------------ reference SQL

ZONE_TAXI_BALANCE_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL + """,
ends AS (
  SELECT PULocationID AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS d, 0 AS a FROM cleaned
  UNION ALL
  SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM cleaned
)""", """
SELECT location_id, hour_start, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net,
       CAST(sum(sum(a) - sum(d)) OVER (PARTITION BY location_id, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS day_balance
FROM ends GROUP BY location_id, hour_start
""")

# Trips running in a second change only where one begins, so the peak is found there.
FLEET_OCCUPANCY_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL + """,
trips AS (
  SELECT date_trunc('second', tpep_pickup_datetime) AS a, date_trunc('second', tpep_dropoff_datetime) AS b FROM cleaned
),
parts AS (
  SELECT hour_start, greatest(a, hour_start) AS a, least(b, hour_start + INTERVAL 1 HOUR) AS b
  FROM (SELECT a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour_start FROM trips)
),
changes AS (
  SELECT hour_start, t, sum(c) AS c FROM (SELECT hour_start, a AS t, 1 AS c FROM parts UNION ALL SELECT hour_start, b, -1 FROM parts) GROUP BY ALL
),
running AS (
  SELECT hour_start, sum(c) OVER (PARTITION BY hour_start ORDER BY t) AS n FROM changes
)""", """
SELECT hour_start, (SELECT sum(date_diff('second', p.a, p.b)) / 60.0 FROM parts p WHERE p.hour_start = r.hour_start) AS occupied_minutes,
       CAST(max(n) AS BIGINT) AS peak_trips
FROM running r GROUP BY hour_start
""")

RAIN_EFFECT_SQL = with_ctes(LANDED_SQL + "," + ENRICHED_SQL + """,
hours AS (
  SELECT datetime, precipitation > 0 AS wet, isodow(datetime) AS weekday, hour(datetime) AS h FROM current_weather WHERE precipitation IS NOT NULL
),
zone_hours AS (
  SELECT z.location_id, h.*, (SELECT count(*) FROM cleaned c WHERE c.PULocationID = z.location_id
                              AND date_trunc('hour', c.tpep_pickup_datetime) = h.datetime) AS trips
  FROM (SELECT DISTINCT PULocationID AS location_id FROM cleaned) z CROSS JOIN hours h
),
dry AS (
  SELECT location_id, weekday, h, avg(trips) AS expected FROM zone_hours WHERE NOT wet GROUP BY ALL
),
sums AS (
  SELECT location_id, sum(trips) AS wet_trips, sum(expected) AS expected_trips
  FROM zone_hours JOIN dry USING (location_id, weekday, h) WHERE wet GROUP BY location_id
)""", """
SELECT location_id, CAST(coalesce(wet_trips, 0) AS BIGINT) AS wet_trips, coalesce(expected_trips, 0) AS expected_trips,
       CASE WHEN expected_trips > 0 THEN wet_trips / expected_trips - 1 END AS rain_effect
FROM (SELECT DISTINCT PULocationID AS location_id FROM cleaned) LEFT JOIN sums USING (location_id)
""")

# Taxis needed are counted at each pickup: pickups up to then less drop-offs up to then.
MINIMUM_FLEET_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL + """,
trips AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date, PULocationID AS a, DOLocationID AS b,
         date_trunc('second', tpep_pickup_datetime) AS t, date_trunc('second', tpep_dropoff_datetime) AS u FROM cleaned
),
needed AS (
  SELECT pickup_date, zone, max(taxis) AS taxis FROM (
    SELECT pickup_date, zone, second, sum(sum(leaving)) OVER (PARTITION BY pickup_date, zone ORDER BY second) AS taxis
    FROM (SELECT pickup_date, a AS zone, t AS second, 1 AS leaving FROM trips UNION ALL SELECT pickup_date, b, u, -1 FROM trips)
    GROUP BY pickup_date, zone, second)
  GROUP BY pickup_date, zone
)""", """
SELECT pickup_date, (SELECT count(*) FROM trips t WHERE t.pickup_date = n.pickup_date) AS trips,
       CAST(sum(greatest(taxis, 0)) AS BIGINT) AS taxis
FROM needed n GROUP BY pickup_date
""")
