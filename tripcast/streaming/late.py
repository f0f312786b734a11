"""Counts trips per zone and hour while files arrive, and sets late trips aside.

Spark's own watermark drops late rows without a trace. Here the job keeps the
latest pickup of each arrived month itself, so that every trip is either in a
timely count or in the table of late trips, and both together equal a full count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import epoch_micros, hour_start, month_key
from tripcast.operators import cleaning
from tripcast.plans.inputs import CLEANED_SQL, LANDED_SQL, lasting_dir, with_ctes
from tripcast.schemas import CORE_TRIP_COLUMNS
from tripcast.sources import landed_trips
from tripcast.streaming.sources import run_until_caught_up
from tripcast.streaming.trips import trip_stream

ALLOWANCE_HOURS = 24
LATE_COLUMNS = (*CORE_TRIP_COLUMNS, "month", "hour_start", "delay_minutes")


def latest_before(marks: list) -> Column:
    """Latest pickup of the months that arrived before the row's own; rows without a month arrive last."""
    if not marks:
        return F.lit(None).cast("timestamp_ntz")
    arrived = F.array(*[F.struct(F.lit(m["month"]).alias("month"), F.lit(m["latest"]).cast("timestamp_ntz").alias("latest")) for m in marks])
    earlier = F.filter(arrived, lambda m: F.col("month").isNull() | (m["month"] < F.col("month")))
    return F.array_max(F.transform(earlier, lambda m: m["latest"]))


def late_trips(raw_stream: DataFrame, root: str, allowance_hours: int = ALLOWANCE_HOURS):
    """Start a query that counts timely trips and appends late ones below ``root``.

    A trip is late if its clock hour had ended ``allowance_hours`` before the latest
    pickup of the earlier months. Files must arrive in the order of their months. A
    month may take several batches, since only earlier months decide. Pickups outside
    their file's month never move that mark. Every batch writes to folders of its own
    and reads only marks up to itself, so a replayed batch replaces its first attempt.
    """
    clean = cleaning.clean_trips(landed_trips(raw_stream))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"batch={batch_id}"
        batch = batch.persist()
        own = batch.where(month_key("tpep_pickup_datetime") == F.col("month")).groupBy("month").agg(F.max("tpep_pickup_datetime").alias("latest"))
        own.write.mode("overwrite").parquet(f"{root}/marks/{folder}")
        marks = spark.read.parquet(f"{root}/marks").where(F.col("batch") <= batch_id).groupBy("month").agg(
            F.max("latest").cast("string").alias("latest")).collect()
        hour = hour_start("tpep_pickup_datetime")
        tagged = batch.withColumn("hour_start", hour).withColumn("seen", latest_before(marks))
        late = F.coalesce(F.timestamp_add("HOUR", F.lit(1 + allowance_hours), F.col("hour_start")) <= F.col("seen"), F.lit(False))
        delay = (epoch_micros("seen") - epoch_micros("tpep_pickup_datetime")) / 60e6
        tagged.where(late).withColumn("delay_minutes", delay).select(*LATE_COLUMNS).write.mode("overwrite").parquet(f"{root}/late/{folder}")
        tagged.where(~late).groupBy("PULocationID", "hour_start").agg(F.count(F.lit(1)).alias("trips")).write.mode("overwrite").parquet(
            f"{root}/timely/{folder}")
        batch.unpersist()

    return (clean.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True).start())


def timely_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone and clock hour, without the late ones."""
    return spark.read.parquet(f"{root}/timely").groupBy("PULocationID", "hour_start").agg(F.sum("trips").alias("trips"))


def late_stream_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Trips that arrived too late for their hour's count, with their delay."""
    root = root or lasting_dir(spark, tables_dir, "stream_late")
    run_until_caught_up(late_trips(trip_stream(spark, tables_dir), root))
    return spark.read.parquet(f"{root}/late").select(*LATE_COLUMNS)


LATE_TRIPS_SQL = with_ctes(LANDED_SQL + "," + CLEANED_SQL + """,
marks AS (
  SELECT month, max(tpep_pickup_datetime) AS latest FROM cleaned WHERE strftime(tpep_pickup_datetime, '%Y-%m') = month GROUP BY month
),
arrivals AS (
  SELECT a.month, (SELECT max(latest) FROM marks m WHERE a.month IS NULL OR m.month < a.month) AS seen
  FROM (SELECT DISTINCT month FROM cleaned) a
)""", """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, c.month,
       date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       date_diff('microsecond', tpep_pickup_datetime, seen) / 60e6 AS delay_minutes
FROM cleaned c JOIN arrivals a ON c.month IS NOT DISTINCT FROM a.month
WHERE date_trunc('hour', tpep_pickup_datetime) + INTERVAL 25 HOUR <= seen
""")
