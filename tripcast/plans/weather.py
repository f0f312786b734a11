"""Weather jobs: flatten responses, keep the current reading per hour, enrich trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import star, weather
from tripcast.plans.inputs import (ENRICHED_SQL, LANDED_SQL, WEATHER_ROWS_SQL, cleaned,
                                   current_weather, enriched, lasting_dir, log, out_dir,
                                   weather_rows, with_ctes)
from tripcast.sources import (latest_snapshot, read_snapshot, replace_parquet,
                              write_snapshot)


def flatten_weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per saved response and hour of its hourly arrays; reports the row count."""
    rows = weather_rows(spark, tables_dir)
    log.info("hourly weather rows: %d", rows.count())
    return rows


def merge_weather_table(spark: SparkSession, flat: DataFrame, root: str) -> DataFrame:
    """Merge flattened readings into the persistent hourly table at ``root``.

    Each merge writes a new snapshot; readers keep seeing the previous one until
    it is committed. Merging the same responses again yields the same rows.
    """
    stored = read_snapshot(spark, root) if latest_snapshot(spark, root) else None
    write_snapshot(weather.merge_hourly_weather(stored, flat), root)
    return read_snapshot(spark, root)


def current_hourly_weather(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge every saved response into the hourly weather table and return its rows."""
    root = root or lasting_dir(spark, tables_dir, "hourly_weather")
    table = merge_weather_table(spark, weather_rows(spark, tables_dir), root)
    return table.select(*weather.CURRENT_WEATHER_COLUMNS)


def weather_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_revisions(weather_rows(spark, tables_dir))


def weather_gap_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of January to June 2025 that no response holds."""
    return weather.weather_gap_hours(weather_rows(spark, tables_dir))


def nearest_weather_for_gaps(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the hourly weather of January to June 2025 without gaps and return it."""
    root = root or lasting_dir(spark, tables_dir, "gap_free_weather")
    write_snapshot(weather.weather_without_gaps(current_weather(spark, tables_dir)), root)
    return read_snapshot(spark, root)


def enrich_trips_with_weather(spark: SparkSession, tables_dir: str,
                              out: str | None = None) -> DataFrame:
    """Write ``taxi_weather`` (replacing earlier output), report it, return it."""
    out = out or out_dir(spark, tables_dir, "taxi_weather")
    replace_parquet(enriched(spark, tables_dir), out)
    result = spark.read.parquet(out)
    log.info("enriched trips: %d", result.count())
    for row in result.select("tpep_pickup_datetime", "PULocationID", "trip_distance",
                             "taxi_date", "taxi_hour", "temperature_2m", "weathercode").take(5):
        log.info("  %s", row.asDict())
    return result


def trips_without_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.trips_without_weather(cleaned(spark, tables_dir), current_weather(spark, tables_dir))


# ------------------------------------------------------------ reference SQL

WEATHER_HOURS_SQL = with_ctes(WEATHER_ROWS_SQL, """
SELECT response_id, fetched_at, datetime, temperature_2m, precipitation, weathercode,
       weather_date, weather_hour
FROM weather_rows
""")

CURRENT_WEATHER_SQL = with_ctes(WEATHER_ROWS_SQL, "SELECT * FROM current_weather")

WEATHER_REVISIONS_SQL = with_ctes(WEATHER_ROWS_SQL + """,
ordered AS (
  SELECT datetime, response_id, temperature_2m, precipitation, weathercode,
         lag(response_id) OVER w AS prev_response_id,
         lag(temperature_2m) OVER w AS prev_temperature_2m,
         lag(precipitation) OVER w AS prev_precipitation,
         lag(weathercode) OVER w AS prev_weathercode,
         row_number() OVER w AS position
  FROM weather_rows
  WINDOW w AS (PARTITION BY datetime ORDER BY fetched_at, response_id)
)""", """
SELECT datetime, response_id, prev_response_id, temperature_2m, prev_temperature_2m,
       precipitation, prev_precipitation, weathercode, prev_weathercode
FROM ordered
WHERE position > 1
  AND (temperature_2m IS DISTINCT FROM prev_temperature_2m
       OR precipitation IS DISTINCT FROM prev_precipitation
       OR weathercode IS DISTINCT FROM prev_weathercode)
""")

WEATHER_GAP_HOURS_SQL = with_ctes(WEATHER_ROWS_SQL + """,
period AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-06-30 23:00:00',
                                INTERVAL 1 HOUR)) AS datetime
)""", """
SELECT p.datetime, strftime(p.datetime, '%Y-%m-%d') AS weather_date,
       CAST(hour(p.datetime) AS BIGINT) AS weather_hour
FROM period p ANTI JOIN weather_rows w ON p.datetime = w.datetime
""")

ENRICHED_TRIPS_SQL = with_ctes(LANDED_SQL + "," + ENRICHED_SQL, "SELECT * FROM enriched")

TRIPS_WITHOUT_WEATHER_SQL = with_ctes(LANDED_SQL + "," + ENRICHED_SQL, """
SELECT strftime(c.tpep_pickup_datetime, '%Y-%m-%d') AS taxi_date,
       CAST(hour(c.tpep_pickup_datetime) AS BIGINT) AS taxi_hour, count(*) AS trips
FROM cleaned c ANTI JOIN current_weather w
  ON w.weather_date = strftime(c.tpep_pickup_datetime, '%Y-%m-%d')
 AND w.weather_hour = hour(c.tpep_pickup_datetime)
GROUP BY 1, 2
""")

GAP_FREE_WEATHER_SQL = with_ctes(WEATHER_ROWS_SQL + """,
period AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-06-30 23:00:00',
                                INTERVAL 1 HOUR)) AS datetime
),
sources AS (
  SELECT p.datetime,
         (SELECT max(c.datetime) FROM current_weather c WHERE c.datetime <= p.datetime AND c.temperature_2m IS NOT NULL) AS t,
         (SELECT max(c.datetime) FROM current_weather c WHERE c.datetime <= p.datetime AND c.precipitation IS NOT NULL) AS r,
         (SELECT max(c.datetime) FROM current_weather c WHERE c.datetime <= p.datetime AND c.weathercode IS NOT NULL) AS w
  FROM period p
)""", """
SELECT s.datetime, t.temperature_2m, r.precipitation, w.weathercode,
       CASE WHEN s.t IS NOT NULL AND s.r IS NOT NULL AND s.w IS NOT NULL
            THEN date_diff('hour', least(s.t, s.r, s.w), s.datetime) END AS hours_back
FROM sources s LEFT JOIN current_weather t ON t.datetime = s.t LEFT JOIN current_weather r ON r.datetime = s.r
LEFT JOIN current_weather w ON w.datetime = s.w
""")
