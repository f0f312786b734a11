"""Keeps one row per trip record while files arrive, however often a record is landed.

Copies can be months apart, so no watermark could bound the state of a streaming
deduplication. The state is the table itself, divided by pickup date: a batch
merges with the dates that it holds trips of and writes these anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import date_key, file_month, is_landed_file
from tripcast.operators import cleaning
from tripcast.plans.inputs import CLEANED_SQL, LANDED_SQL, lasting_dir, with_ctes
from tripcast.schemas import LANDED_FILE
from tripcast.sources.sinks import list_children, path_exists
from tripcast.streaming.sources import run_until_caught_up
from tripcast.streaming.trips import trip_stream

RECORD = LANDED_FILE.names
_BATCH, _DATE = "batch=", "pickup_date="


def current_dates(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """Folder of each pickup date's newest version, found by names alone."""
    batches = sorted(int(name[len(_BATCH):]) for name in list_children(spark, root)
                     if name.startswith(_BATCH) and path_exists(spark, f"{root}/{name}/_SUCCESS"))
    return {date: f"{root}/{_BATCH}{batch}/{date}" for batch in batches if before is None or batch < before
            for date in list_children(spark, f"{root}/{_BATCH}{batch}") if date.startswith(_DATE)}


def read_dates(spark: SparkSession, folders: list[str]) -> DataFrame:
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in LANDED_FILE.fields)}, month string"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def unique_trips(raw_stream: DataFrame, root: str):
    """Start a query that keeps the clean, distinct records of landed files at ``root``.

    Records are equal if all their values are, nulls and NaN included. ``month`` is the
    earliest among a record's files. Batches write to folders of their own and merge
    only with earlier ones, so a replayed batch gives the same rows again.
    """
    landed = raw_stream.where(is_landed_file("source_file")).withColumn("month", file_month("source_file"))
    clean = cleaning.drop_anomalous_trips(cleaning.drop_incomplete_trips(landed)).select(*RECORD, "month")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = date_key("tpep_pickup_datetime").alias("pickup_date")
        touched = {f"{_DATE}{row[0]}" for row in batch.select(day).distinct().collect()}
        known = read_dates(spark, [folder for date, folder in current_dates(spark, root, batch_id).items() if date in touched])
        merged = batch.unionByName(known).groupBy(*RECORD).agg(F.min("month").alias("month"))
        (merged.select("*", day).write.mode("overwrite").option("partitionOverwriteMode", "static")
               .partitionBy("pickup_date").parquet(f"{root}/{_BATCH}{batch_id}"))

    return (clean.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True).start())


def stream_unique_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Clean trip records of the stream, each once."""
    root = root or lasting_dir(spark, tables_dir, "stream_unique")
    run_until_caught_up(unique_trips(trip_stream(spark, tables_dir), root))
    return read_dates(spark, list(current_dates(spark, root).values()))


UNIQUE_TRIPS_SQL = with_ctes(LANDED_SQL.replace("SELECT ", "SELECT VendorID, passenger_count, payment_type, tip_amount, total_amount, ", 1)
                             + "," + CLEANED_SQL, """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID, DOLocationID,
       payment_type, fare_amount, tip_amount, total_amount, min(month) AS month
FROM cleaned GROUP BY ALL
""")
