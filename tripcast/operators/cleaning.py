"""Trip cleaning: completeness, plausibility, derived columns and rejects.

All rules are row-local filters and projections, so cleaning never shuffles
and runs at the speed of the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import hour_of_day, time_category, trip_category, trip_duration_minutes
from tripcast.schemas import CORE_TRIP_COLUMNS

MAX_TRIP_MINUTES = 300.0

# Reasons in the order the checks run; a rejected row carries the first it breaks.
REJECT_REASONS = ("missing_field", "bad_distance", "bad_fare", "bad_duration", "bad_zone")
KEPT = "kept"


def is_complete() -> Column:
    cond = F.lit(True)
    for c in CORE_TRIP_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete_trips(trips: DataFrame) -> DataFrame:
    """Keep rows whose six core fields are present. NaN is a value, not null."""
    return trips.where(is_complete())


def trip_duration_column() -> Column:
    return trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")


def _reason(duration: Column, max_minutes: float) -> Column:
    missing, distance, fare, dur, zone = REJECT_REASONS
    return (F.when(~is_complete(), F.lit(missing))
            .when(~(F.col("trip_distance") > 0), F.lit(distance))
            .when(~(F.col("fare_amount") > 0), F.lit(fare))
            .when(~((duration > 0) & (duration <= max_minutes)), F.lit(dur))
            .when(~((F.col("PULocationID") > 0) & (F.col("DOLocationID") > 0)), F.lit(zone)))


def is_plausible(duration: Column, max_minutes: float = MAX_TRIP_MINUTES) -> Column:
    """Positive distance and fare, 0 < minutes <= max, positive zone ids.

    NaN compares above every number, so a NaN distance passes.
    """
    return ((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)
            & (duration > 0) & (duration <= max_minutes)
            & (F.col("PULocationID") > 0) & (F.col("DOLocationID") > 0))


def drop_anomalous_trips(complete: DataFrame, max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """Add ``trip_duration`` in minutes and keep plausible trips."""
    with_duration = complete.withColumn("trip_duration", trip_duration_column())
    return with_duration.where(is_plausible(F.col("trip_duration"), max_minutes))


def add_trip_labels(trips: DataFrame) -> DataFrame:
    return (trips.withColumn("pickup_hour", hour_of_day("tpep_pickup_datetime"))
                 .withColumn("time_category", time_category("pickup_hour"))
                 .withColumn("trip_category", trip_category("trip_distance")))


def clean_trips(ingested: DataFrame, max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """The cleaning stage: complete, plausible trips with duration, hour and labels.

    Repeats are kept; there is no date range or upper bound on fare or distance.
    """
    return add_trip_labels(drop_anomalous_trips(drop_incomplete_trips(ingested), max_minutes))


def with_reject_reason(ingested: DataFrame, max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """Add ``reject_reason``: the first failed check, or null for a kept row."""
    return ingested.withColumn("reject_reason", _reason(trip_duration_column(), max_minutes))


def quarantine_rejected_trips(ingested: DataFrame,
                              max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """The rows cleaning drops, each with the first rule it breaks."""
    return with_reject_reason(ingested, max_minutes).where(F.col("reject_reason").isNotNull())


def trip_rejection_report(ingested: DataFrame,
                          max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """Trips per cleaning outcome ('kept' or a reject reason) and their share.

    The grouping is partial-aggregated per task, so at most six rows per task
    cross the shuffle; the share's total is a window over those few rows.
    """
    counts = (with_reject_reason(ingested, max_minutes)
              .groupBy(F.coalesce("reject_reason", F.lit(KEPT)).alias("outcome"))
              .agg(F.count(F.lit(1)).alias("trips")))
    total = F.sum("trips").over(Window.partitionBy(F.lit(0)))
    return counts.select("outcome", "trips", (F.col("trips") / total).alias("share"))
