"""Streaming trip jobs: clean landed files as they arrive, keep hourly zone counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import before_named_month_end, epoch_seconds, hour_start
from tripcast.operators import cleaning
from tripcast.plans.cleaning import CLEANED_TRIPS_SQL
from tripcast.plans.inputs import CLEANED_SQL, LANDED_SQL, lasting_dir, with_ctes
from tripcast.schemas import TRIP_RECORDS
from tripcast.sources import landed_trips
from tripcast.streaming.sources import run_until_caught_up, table_stream

CLEAN_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
                 "trip_distance", "fare_amount", "month", "trip_duration", "pickup_hour",
                 "time_category", "trip_category")

# RocksDB keeps large aggregation state off the JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def clean_batches(raw_stream: DataFrame, clean_root: str, quarantine_root: str,
                  checkpoint: str):
    """Start a query that cleans each micro-batch into the clean and quarantine tables.

    Each batch is written to its own ``batch=<id>`` folder with overwrite, so a
    batch replayed after a failure replaces its earlier attempt instead of
    adding rows twice; the checkpoint makes sure no batch is skipped.
    """
    ingested = landed_trips(raw_stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = cleaning.with_reject_reason(batch).persist()
        kept = cleaning.add_trip_labels(
            tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
            .withColumn("trip_duration", cleaning.trip_duration_column()))
        kept.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(_batch_folder(clean_root, batch_id))
        (tagged.where(F.col("reject_reason").isNotNull()).write.mode("overwrite")
               .parquet(_batch_folder(quarantine_root, batch_id)))
        tagged.unpersist()

    return (ingested.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_batches(spark: SparkSession, root: str, columns) -> DataFrame:
    return spark.read.parquet(root).select(*columns)


def trip_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "trip_records", TRIP_RECORDS)


def stream_clean_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Clean the landed trip stream into a persistent table and return its rows."""
    root = root or lasting_dir(spark, tables_dir, "stream_clean")
    query = clean_batches(trip_stream(spark, tables_dir), f"{root}/clean", f"{root}/quarantine",
                          f"{root}/_checkpoint")
    run_until_caught_up(query)
    return read_batches(spark, f"{root}/clean", CLEAN_COLUMNS)


def hourly_zone_counts(raw_stream: DataFrame, result_root: str, checkpoint: str):
    """Start a stateful count of clean trips per pickup zone and clock hour.

    Update mode emits the new running count of every key a batch touched; each
    batch's updates land in their own folder (replays overwrite it), and a
    reader takes each key's count from its latest batch.
    """
    spark = raw_stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    clean = cleaning.clean_trips(landed_trips(raw_stream))
    counts = (clean.groupBy("PULocationID", hour_start("tpep_pickup_datetime").alias("hour_start"))
                   .agg(F.count(F.lit(1)).alias("trips")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(result_root, batch_id))

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def latest_counts(spark: SparkSession, result_root: str) -> DataFrame:
    updates = spark.read.parquet(result_root)
    latest = F.max(F.struct("batch", "trips")).alias("latest")
    return (updates.groupBy("PULocationID", "hour_start").agg(latest)
                   .select("PULocationID", "hour_start", F.col("latest.trips").alias("trips")))


def stream_hourly_zone_demand(spark: SparkSession, tables_dir: str,
                              root: str | None = None) -> DataFrame:
    root = root or lasting_dir(spark, tables_dir, "stream_hourly_zone")
    query = hourly_zone_counts(trip_stream(spark, tables_dir), f"{root}/counts", f"{root}/_checkpoint")
    run_until_caught_up(query)
    return latest_counts(spark, f"{root}/counts")


# The feed holds pickups up to two days before their file's month.
LATENESS = "3 days"
FUTURE_ALLOWANCE_HOURS = 24


def misdated_trips(raw_stream: DataFrame, sink: str, checkpoint: str,
                   future_allowance_hours: int = FUTURE_ALLOWANCE_HOURS):
    """Start a query appending the landed trips that the hourly counts leave out
    because of their date, with the reason."""
    sound = before_named_month_end("tpep_pickup_datetime", "source_file", future_allowance_hours)
    misdated = landed_trips(raw_stream.where(~sound)).withColumn("reject_reason", F.lit("pickup_after_file_month"))
    return (misdated.writeStream.outputMode("append").format("parquet")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def finalised_hourly_counts(raw_stream: DataFrame, sink: str, checkpoint: str,
                            lateness: str = LATENESS, future_allowance_hours: int = FUTURE_ALLOWANCE_HOURS):
    """Start a query emitting each zone-hour's count once the watermark passes the hour.

    The watermark trails the latest pickup seen by ``lateness``; trips older
    than it are dropped, and an hour's row is appended once and never changed.
    Pickups dated after the end of their file's named month (plus
    ``future_allowance_hours``) are meter clock errors: left in, one of them would
    move the watermark years ahead and turn every later on-time trip into a late
    one. :func:`misdated_trips` records them. The file sink's commit log makes
    the output exactly-once across restarts.
    """
    raw_stream = raw_stream.where(before_named_month_end(
        "tpep_pickup_datetime", "source_file", future_allowance_hours))
    clean = cleaning.clean_trips(landed_trips(raw_stream))
    # The naive pickup read as an instant on a zone-free time line; the hour it
    # falls in is taken from the naive value itself.
    event = F.timestamp_seconds(epoch_seconds("tpep_pickup_datetime"))
    counts = (clean.withColumn("event_time", event)
                   .withColumn("hour_start", hour_start("tpep_pickup_datetime"))
                   .withWatermark("event_time", lateness)
                   .groupBy("PULocationID", F.window("event_time", "1 hour"), "hour_start")
                   .agg(F.count(F.lit(1)).alias("trips"))
                   .select("PULocationID", "hour_start", "trips"))
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_late_trips_with_watermark(spark: SparkSession, tables_dir: str,
                                     root: str | None = None) -> DataFrame:
    root = root or lasting_dir(spark, tables_dir, "stream_watermarked")
    query = finalised_hourly_counts(trip_stream(spark, tables_dir), f"{root}/counts",
                                    f"{root}/_checkpoint")
    run_until_caught_up(query)
    run_until_caught_up(misdated_trips(trip_stream(spark, tables_dir), f"{root}/misdated",
                                       f"{root}/_misdated_checkpoint"))
    return spark.read.parquet(f"{root}/counts")


# ------------------------------------------------------------ reference SQL

# After the whole stream the cleaned table holds exactly the batch-cleaned rows.
STREAMED_CLEAN_TRIPS_SQL = CLEANED_TRIPS_SQL

STREAMED_HOURLY_ZONE_COUNTS_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL, """
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips
FROM cleaned GROUP BY 1, 2
""")
