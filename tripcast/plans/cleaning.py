"""Cleaning jobs and the reports over cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import approx, cleaning, reports
from tripcast.plans.inputs import (CLEANED_SQL, ENRICHED_SQL, LANDED_SQL, cleaned, current_weather,
                                   ingested, log, out_dir, trip_records, with_ctes)
from tripcast.sources import landed_trips, replace_parquet


def clean_trips(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``taxi_cleaned`` (replacing earlier output), report its profile, return it."""
    out = out or out_dir(spark, tables_dir, "taxi_cleaned")
    replace_parquet(cleaned(spark, tables_dir), out)
    result = spark.read.parquet(out)
    report_cleaned(result)
    return result


def report_cleaned(result: DataFrame) -> None:
    """Log the row count, the counts per part of day and the summary statistics."""
    per_category = reports.time_category_counts(result).collect()
    log.info("cleaned trips: %d", sum(row["count"] for row in per_category))
    for row in per_category:
        log.info("  %s: %d", row["time_category"], row["count"])
    for row in reports.describe_trips(result).collect():
        log.info("  %s", row.asDict())


def drop_incomplete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_incomplete_trips(ingested(spark, tables_dir))


def drop_anomalous_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_anomalous_trips(cleaning.drop_incomplete_trips(ingested(spark, tables_dir)))


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str,
                              out: str | None = None) -> DataFrame:
    """Write rejected rows to their own table and clean rows as the cleaning job does."""
    out = out or out_dir(spark, tables_dir, "taxi_quarantine")
    replace_parquet(cleaning.quarantine_rejected_trips(ingested(spark, tables_dir)), out)
    replace_parquet(cleaned(spark, tables_dir), out_dir(spark, tables_dir, "taxi_cleaned"))
    return spark.read.parquet(out)


def trip_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.trip_rejection_report(ingested(spark, tables_dir))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows after ingest, cleaning and weather enrichment, from one scan of the trips."""
    return reports.stage_row_counts(cleaning.with_reject_reason(ingested(spark, tables_dir)),
                                    current_weather(spark, tables_dir))


def time_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.time_category_counts(cleaned(spark, tables_dir))


def describe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.describe_trips(cleaned(spark, tables_dir))


def preview_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview(cleaned(spark, tables_dir), 5)


def trip_category_time_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_category_time_matrix(cleaned(spark, tables_dir))


def fare_stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_stats_by_category(cleaned(spark, tables_dir))


def approx_trip_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_trip_quantiles(cleaned(spark, tables_dir))


def sample_trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% sample of the cleaned trips: the landed rows are drawn, then cleaned."""
    return cleaning.clean_trips(landed_trips(approx.sample_rows(trip_records(spark, tables_dir), 0.01, 42)))


# ------------------------------------------------------------ reference SQL

CLEANED_COLUMNS_SQL = ("tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, "
                       "trip_distance, fare_amount, month, trip_duration, pickup_hour, "
                       "time_category, trip_category")

CLEANED_TRIPS_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL,
                              f"SELECT {CLEANED_COLUMNS_SQL} FROM cleaned")

COMPLETE_TRIPS_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL, "SELECT * FROM complete")

PLAUSIBLE_TRIPS_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL, "SELECT * FROM plausible")

REJECT_REASON_SQL = LANDED_SQL + r""",
with_minutes AS (
  SELECT *, CAST(date_diff('second', date_trunc('second', tpep_pickup_datetime),
                           date_trunc('second', tpep_dropoff_datetime)) AS DOUBLE) / 60.0 AS minutes
  FROM ingested
),
reasons AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
         fare_amount, month,
         CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                   OR PULocationID IS NULL OR DOLocationID IS NULL
                   OR trip_distance IS NULL OR fare_amount IS NULL THEN 'missing_field'
              WHEN NOT (trip_distance > 0) THEN 'bad_distance'
              WHEN NOT (fare_amount > 0) THEN 'bad_fare'
              WHEN NOT (minutes > 0 AND minutes <= 300) THEN 'bad_duration'
              WHEN NOT (PULocationID > 0 AND DOLocationID > 0) THEN 'bad_zone'
         END AS reject_reason
  FROM with_minutes
)"""

QUARANTINED_TRIPS_SQL = with_ctes(REJECT_REASON_SQL,
                                  "SELECT * FROM reasons WHERE reject_reason IS NOT NULL")

REJECTION_REPORT_SQL = with_ctes(REJECT_REASON_SQL, """
SELECT coalesce(reject_reason, 'kept') AS outcome, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM reasons GROUP BY 1
""")

STAGE_ROW_COUNTS_SQL = with_ctes(LANDED_SQL + "," + ENRICHED_SQL, """
SELECT 'ingested' AS stage, (SELECT count(*) FROM ingested) AS total_rows
UNION ALL SELECT 'cleaned', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'enriched', (SELECT count(*) FROM enriched)
""")

TIME_CATEGORY_COUNTS_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL, """
SELECT time_category, count(*) AS count FROM cleaned GROUP BY 1
""")

DESCRIBE_TRIPS_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL + r""",
v AS (
  SELECT CASE WHEN lower(CAST(trip_distance AS VARCHAR)) = 'nan' THEN NULL ELSE trip_distance END AS d,
         CASE WHEN lower(CAST(fare_amount AS VARCHAR)) = 'nan' THEN NULL ELSE fare_amount END AS f,
         CASE WHEN lower(CAST(trip_duration AS VARCHAR)) = 'nan' THEN NULL ELSE trip_duration END AS t,
         CAST(pickup_hour AS DOUBLE) AS h
  FROM cleaned
)""", """
SELECT 'count' AS statistic, CAST(count(d) AS DOUBLE) AS trip_distance,
       CAST(count(f) AS DOUBLE) AS fare_amount, CAST(count(t) AS DOUBLE) AS trip_duration,
       CAST(count(h) AS DOUBLE) AS pickup_hour FROM v
UNION ALL SELECT 'mean', avg(d), avg(f), avg(t), avg(h) FROM v
UNION ALL SELECT 'std', stddev_samp(d), stddev_samp(f), stddev_samp(t), stddev_samp(h) FROM v
UNION ALL SELECT 'min', min(d), min(f), min(t), min(h) FROM v
UNION ALL SELECT '25%', quantile_cont(d, 0.25), quantile_cont(f, 0.25), quantile_cont(t, 0.25),
                 quantile_cont(h, 0.25) FROM v
UNION ALL SELECT '50%', quantile_cont(d, 0.5), quantile_cont(f, 0.5), quantile_cont(t, 0.5),
                 quantile_cont(h, 0.5) FROM v
UNION ALL SELECT '75%', quantile_cont(d, 0.75), quantile_cont(f, 0.75), quantile_cont(t, 0.75),
                 quantile_cont(h, 0.75) FROM v
UNION ALL SELECT 'max', max(d), max(f), max(t), max(h) FROM v
""")

TRIP_CATEGORY_TIME_MATRIX_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL, """
SELECT time_category, trip_category, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_duration) AS avg_duration
FROM cleaned GROUP BY 1, 2
""")

FARE_STATS_BY_CATEGORY_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL, """
SELECT trip_category, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_duration) AS avg_duration,
       sum(fare_amount) FILTER (WHERE lower(CAST(trip_distance AS VARCHAR)) <> 'nan')
         / sum(trip_distance) FILTER (WHERE lower(CAST(trip_distance AS VARCHAR)) <> 'nan') AS fare_per_mile
FROM cleaned GROUP BY 1
""")
