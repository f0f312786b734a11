"""Where taxis are and how busy they are, from cleaned trips on the naive clock.

Trips are first summed per zone or second and hour. The windows run over those
sums, so each of them holds at most a day's hours or an hour's seconds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import date_key, day_of_week, epoch_seconds, hour_start
from tripcast.operators.joins import bounded_broadcast


def zone_taxi_balance(cleaned: DataFrame) -> DataFrame:
    """Departures, arrivals and the day's running balance per zone and clock hour."""
    end = lambda zone, time, out: F.struct(F.col(zone).alias("location_id"), hour_start(time).alias("hour_start"), F.lit(out).alias("out"))
    ends = cleaned.select(F.explode(F.array(
        end("PULocationID", "tpep_pickup_datetime", True), end("DOLocationID", "tpep_dropoff_datetime", False))).alias("e")).select("e.*")
    hourly = ends.groupBy("location_id", "hour_start").agg(
        F.count_if("out").alias("departures"), F.count_if(~F.col("out")).alias("arrivals")).withColumn(
        "net", F.col("arrivals") - F.col("departures"))
    day = (Window.partitionBy("location_id", F.to_date("hour_start")).orderBy("hour_start")
           .rowsBetween(Window.unboundedPreceding, 0))
    return hourly.withColumn("day_balance", F.sum("net").over(day))


def fleet_occupancy_by_hour(cleaned: DataFrame) -> DataFrame:
    """Occupied minutes and the greatest number of trips at once, per clock hour.

    A trip counts from its pickup's second up to, not including, its drop-off's.
    """
    trips = cleaned.select(epoch_seconds("tpep_pickup_datetime").alias("a"), epoch_seconds("tpep_dropoff_datetime").alias("b"))
    hour = lambda c: F.floor(c / 3600).cast("long")
    parts = trips.select("a", "b", F.explode(F.sequence(hour(F.col("a")), hour(F.col("b") - 1))).alias("hour")).select(
        "hour", F.greatest(F.col("a") - F.col("hour") * 3600, F.lit(0)).alias("a"),
        F.least(F.col("b") - F.col("hour") * 3600, F.lit(3600)).alias("b"))
    edge = lambda at, change: F.struct(F.col(at).alias("second"), F.lit(change).alias("change"), (F.col(at) * -change).alias("seconds"))
    seconds = (parts.select("hour", F.explode(F.array(edge("a", 1), edge("b", -1))).alias("e")).select("hour", "e.*")
               .groupBy("hour", "second").agg(F.sum("change").alias("change"), F.sum("seconds").alias("seconds")))
    running = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    return (seconds.withColumn("now", F.sum("change").over(running)).groupBy("hour")
            .agg((F.sum("seconds") / 60.0).alias("occupied_minutes"), F.max("now").alias("peak_trips"))
            .select(F.timestamp_add("HOUR", F.col("hour").cast("int"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("hour_start"),
                    "occupied_minutes", "peak_trips"))


def rain_effect_by_zone(cleaned: DataFrame, current: DataFrame) -> DataFrame:
    """Trips in wet hours against what dry hours of the same weekday and hour suggest.

    With ``d`` dry and ``w`` wet hours of one kind, each trip of a dry hour adds
    w / d expected trips. Hours without trips need no rows of their own that way.
    """
    hours = current.where("precipitation IS NOT NULL").select(
        F.col("datetime").alias("hour_start"), (F.col("precipitation") > 0).alias("wet"),
        day_of_week(F.to_date("datetime")).alias("weekday"), F.hour("datetime").alias("hour"))
    kinds = hours.groupBy("weekday", "hour").agg(F.count_if("wet").alias("w"), F.count_if(~F.col("wet")).alias("d"))
    kind_of = hours.join(bounded_broadcast(kinds), ["weekday", "hour"]).where("d > 0").select("hour_start", "wet", "w", "d")
    trips = cleaned.groupBy(F.col("PULocationID").alias("location_id"), hour_start("tpep_pickup_datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"))
    sums = trips.join(bounded_broadcast(kind_of), "hour_start", "left").groupBy("location_id").agg(
        F.coalesce(F.sum(F.when(F.col("wet"), F.col("trips"))), F.lit(0)).alias("wet_trips"),
        F.coalesce(F.sum(F.when(~F.col("wet"), F.col("trips") * F.col("w") / F.col("d"))), F.lit(0.0)).alias("expected_trips"))
    return sums.withColumn("rain_effect", F.when(F.col("expected_trips") > 0, F.col("wet_trips") / F.col("expected_trips") - 1))


def minimum_fleet_by_day(cleaned: DataFrame) -> DataFrame:
    """Fewest taxis that can serve each day's trips without driving empty to another zone.

    A taxi waits where its last trip ended, so every zone is on its own: it needs
    as many taxis at the start of the day as departures ever run ahead of arrivals.
    A trip belongs to the day of its pickup, even if it ends after midnight.
    """
    end = lambda zone, time, out: F.struct(F.col(zone).alias("location_id"), epoch_seconds(time).alias("second"), F.lit(out).alias("out"))
    ends = cleaned.select(date_key("tpep_pickup_datetime").alias("pickup_date"), F.explode(F.array(
        end("PULocationID", "tpep_pickup_datetime", 1), end("DOLocationID", "tpep_dropoff_datetime", -1))).alias("e")).select("pickup_date", "e.*")
    # A taxi that arrives in a second can leave in the same one, so only a second's sum counts.
    seconds = ends.groupBy("pickup_date", "location_id", "second").agg(F.sum("out").alias("out"), F.count_if(F.col("out") > 0).alias("trips"))
    so_far = Window.partitionBy("pickup_date", "location_id").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    zones = seconds.withColumn("missing", F.sum("out").over(so_far)).groupBy("pickup_date", "location_id").agg(
        F.sum("trips").alias("trips"), F.greatest(F.max("missing"), F.lit(0)).alias("taxis"))
    return zones.groupBy("pickup_date").agg(F.sum("trips").alias("trips"), F.sum("taxis").alias("taxis"))


def zone_flow_rank(cleaned: DataFrame, follow: float = 0.85) -> DataFrame:
    """Zones by the share of moves that end there when taxis follow their passengers.

    A taxi takes one of its zone's trips with probability ``follow`` and otherwise,
    or where no trip begins, goes to any zone. Spark counts the trips per pair of
    zones; what one task then iterates over is that table, which grows with the
    zone list and not with the trips.
    """
    pairs = cleaned.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        zones, at = np.unique(np.concatenate([rows["PULocationID"], rows["DOLocationID"]]), return_inverse=True)
        start, end = np.split(at, 2)
        trips = rows["trips"].to_numpy(float)
        chance = follow * trips / np.bincount(start, trips, len(zones))[start]
        share = np.full(len(zones), 1 / len(zones))
        # Each step shrinks the distance to the final shares by ``follow``.
        for _ in range(math.ceil(math.log(1e-17, follow))):
            share = np.bincount(end, share[start] * chance, len(zones))
            share += (1 - share.sum()) / len(zones)
        rank = np.empty(len(zones), np.int64)
        rank[np.lexsort((zones, -share))] = np.arange(1, len(zones) + 1)
        return pd.DataFrame({"location_id": zones, "share": share, "flow_rank": rank})

    return pairs.withColumn("network", F.lit(0)).groupBy("network").applyInPandas(settle, "location_id bigint, share double, flow_rank bigint")
