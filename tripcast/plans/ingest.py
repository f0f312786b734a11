"""Ingest: landed monthly files into one dataset partitioned by file month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import reports
from tripcast.plans.inputs import (LANDED_SQL, ingested, landed_records, log, out_dir,
                                   session, with_ctes)
from pyspark.sql import types as T

from tripcast.schemas import CORE_TRIP_COLUMNS, TRIP_RECORDS
from tripcast.sources import path_exists, write_month_partitions
from tripcast.sources.sinks import NULL_PARTITION, empty_partitions, list_children

INGESTED_COLUMNS = (*CORE_TRIP_COLUMNS, "month")


INGESTED_SCHEMA = T.StructType(
    [f for f in TRIP_RECORDS.fields if f.name in CORE_TRIP_COLUMNS]
    + [T.StructField("month", T.StringType())])


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The month-partitioned dataset; ``month`` comes back from folder names as text."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(root).select(*INGESTED_COLUMNS)


def ingest_months(trips: DataFrame, root: str, months: set[str] | None = None) -> int:
    """Write ingested trips to ``root`` partitioned by month and return the rows written.

    With ``months`` only those months' rows are written, and only their
    partitions are replaced; the null-month partition is then never touched.
    A month without rows in ``trips`` ends up empty. A rerun over the same input
    leaves the dataset unchanged.
    """
    spark = trips.sparkSession
    if months is not None:
        trips = trips.where(F.col("month").isin(*sorted(months)))
    write_month_partitions(trips, root)
    folder = lambda month: f"month={NULL_PARTITION if month is None else month}"
    filled = {folder(r["month"]) for r in trips.select("month").distinct().collect()}
    held = {name for name in list_children(spark, root) if name.startswith("month=")}
    replaced = held if months is None else held & {folder(m) for m in months}
    empty_partitions(spark, root, replaced - filled, T.StructType(INGESTED_SCHEMA.fields[:-1]))
    stored = read_ingested(spark, root)
    return (stored if months is None else stored.where(F.col("month").isin(*sorted(months)))).count()


def ingest_monthly_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Combine the landed files into ``taxi_processed`` and return it as read back."""
    root = root or out_dir(spark, tables_dir, "taxi_processed")
    rows = ingest_months(ingested(spark, tables_dir), root)
    log.info("ingested %d trip rows into %s", rows, root)
    return read_ingested(spark, root)


def ingest_new_months(spark: SparkSession, tables_dir: str, months=("2025-06",),
                      root: str | None = None) -> DataFrame:
    """Reload the landed files of ``months`` into an existing ingested dataset."""
    root = root or out_dir(spark, tables_dir, "taxi_processed")
    if not path_exists(spark, root):
        ingest_months(ingested(spark, tables_dir), root)
    rows = ingest_months(ingested(spark, tables_dir), root, set(months))
    log.info("reloaded %d rows of months %s into %s", rows, sorted(months), root)
    return read_ingested(spark, root)


def scan_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.scan_landed_files(landed_records(spark, tables_dir))


def late_file_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_file_trips(ingested(spark, tables_dir))


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_trip_rows(landed_records(spark, tables_dir))


__all__ = [
    "ingest_monthly_trips", "ingest_new_months", "ingest_months", "read_ingested",
    "scan_landed_files", "late_file_trips", "duplicate_trip_rows", "session",
]


# ------------------------------------------------------------ reference SQL

INGESTED_TRIPS_SQL = with_ctes(LANDED_SQL, "SELECT * FROM ingested")

LANDED_FILE_INVENTORY_SQL = r"""
SELECT source_file,
       nullif(regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1), '') AS month,
       count(*) AS rows, min(tpep_pickup_datetime) AS min_pickup,
       max(tpep_pickup_datetime) AS max_pickup,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickups
FROM trip_records
WHERE regexp_matches(source_file, '(^|/)yellow_tripdata_2025-[^/]*\.parquet$')
GROUP BY source_file
"""

LATE_FILE_TRIPS_SQL = with_ctes(LANDED_SQL, """
SELECT month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips
FROM ingested
WHERE month IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
  AND strftime(tpep_pickup_datetime, '%Y-%m') <> month
GROUP BY 1, 2
""")

DUPLICATE_TRIP_ROWS_SQL = r"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
       count(*) AS copies, count(DISTINCT source_file) AS files
FROM trip_records
WHERE regexp_matches(source_file, '(^|/)yellow_tripdata_2025-[^/]*\.parquet$')
GROUP BY ALL
HAVING count(*) >= 2
"""
