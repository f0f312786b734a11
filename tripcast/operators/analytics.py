"""Demand analytics over the trip fact: flows, trends, profiles and rolling windows.

Windows here always run over pre-aggregated rows (one per zone and hour or
month), so a window partition is bounded by the calendar, not by trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import day_of_week, epoch_seconds, hour_start, month_key
from tripcast.operators.joins import bounded_broadcast


def od_pair_counts(fact: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration per ordered (pickup, drop-off) zone pair."""
    return (fact.groupBy("PULocationID", "DOLocationID")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_duration").alias("avg_duration")))


def monthly_zone_trend(fact: DataFrame) -> DataFrame:
    """Trips per zone and pickup month, with the previous calendar month's trips."""
    monthly = (fact.withColumn("pickup_month", month_key("tpep_pickup_datetime"))
                   .groupBy("PULocationID", "pickup_month").agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("PULocationID").orderBy("pickup_month")
    month_start = F.to_date(F.concat(F.col("pickup_month"), F.lit("-01")))
    expected_prev = F.substring(F.add_months(month_start, -1).cast("string"), 1, 7)
    prev = F.when(F.lag("pickup_month").over(w) == expected_prev, F.lag("trips").over(w))
    return (monthly.withColumn("prev_trips", prev)
                   .withColumn("change_pct",
                               F.lit(100.0) * (F.col("trips") - F.col("prev_trips")) / F.col("prev_trips"))
                   .select("PULocationID", "pickup_month", "trips", "prev_trips", "change_pct"))


def hourly_zone_counts(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("pickup_date", "pickup_hour", "PULocationID")
                .agg(F.count(F.lit(1)).alias("demand")))


def zone_hour_profile(fact: DataFrame) -> DataFrame:
    """Per zone, weekday and hour: dates seen, mean and max trips over hours with trips."""
    counts = hourly_zone_counts(fact).withColumn("day_of_week", day_of_week(F.to_date("pickup_date")))
    return (counts.groupBy(F.col("PULocationID").alias("location_id"), "day_of_week", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("hours_seen"),
                 F.avg("demand").alias("avg_demand"),
                 F.max("demand").alias("max_demand")))


def peak_hour_per_zone(fact: DataFrame) -> DataFrame:
    """Busiest hour of day per zone (ties to the earlier hour) and its share of the zone."""
    by_hour = fact.groupBy("PULocationID", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))
    best = F.max(F.struct(F.col("trips"), (-F.col("pickup_hour")).alias("neg_hour"))).alias("best")
    per_zone = by_hour.groupBy("PULocationID").agg(best, F.sum("trips").alias("total"))
    return per_zone.select("PULocationID",
                           (-F.col("best.neg_hour")).cast("long").alias("peak_hour"),
                           F.col("best.trips").alias("trips"),
                           (F.col("best.trips") / F.col("total")).alias("share"))


def rolling_24h_zone_demand(fact: DataFrame) -> DataFrame:
    """Trips per zone and clock hour, and in the 24 clock hours ending with it.

    The range frame is in seconds of naive time, so hours without trips count
    as zero instead of being skipped.
    """
    hourly = (fact.withColumn("hour_start", hour_start("tpep_pickup_datetime"))
                  .groupBy("PULocationID", "hour_start").agg(F.count(F.lit(1)).alias("trips")))
    w = (Window.partitionBy("PULocationID").orderBy(epoch_seconds("hour_start"))
               .rangeBetween(-23 * 3600, 0))
    return hourly.withColumn("trips_24h", F.sum("trips").over(w))


def citywide_hourly_trips(fact: DataFrame, weather_fact: DataFrame) -> DataFrame:
    """Trips and mean fare per date and hour, beside that hour's weather.

    Trips are aggregated to one row per hour before the join, which is then a
    join of two calendar-sized tables.
    """
    hourly = (fact.groupBy("pickup_date", "pickup_hour")
                  .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")))
    return hourly.join(bounded_broadcast(weather_fact), ["pickup_date", "pickup_hour"], "left").select(
        "pickup_date", "pickup_hour", "trips", "avg_fare", "temperature", "precipitation", "weathercode")


def demand_by_weather_condition(citywide: DataFrame) -> DataFrame:
    """Hours, trips and trips per hour in wet, dry and unknown weather."""
    condition = (F.when(F.col("precipitation") > 0, F.lit("wet"))
                  .when(F.col("precipitation") == 0, F.lit("dry"))
                  .when(F.col("precipitation").isNull(), F.lit("unknown")))
    return (citywide.groupBy(condition.alias("condition"))
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("trips").alias("trips"))
            .withColumn("avg_trips_per_hour", F.col("trips") / F.col("hours")))


def corridor_speed_profile(fact: DataFrame) -> DataFrame:
    """Per (pickup zone, drop-off zone, pickup hour): trips, mean minutes and mean speed.

    ``avg_mph`` is total miles over total hours of the corridor's trips whose
    distance is a number (NaN distances are left out of both sums), so long
    trips weigh in proportion to their time. Slow corridors show up as low mph
    at busy hours.
    """
    finite = ~F.isnan("trip_distance")
    return (fact.groupBy("PULocationID", "DOLocationID", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_duration").alias("avg_duration"),
                 F.sum(F.when(finite, F.col("trip_distance"))).alias("_miles"),
                 F.sum(F.when(finite, F.col("trip_duration"))).alias("_minutes"))
            .select("PULocationID", "DOLocationID", "pickup_hour", "trips", "avg_duration",
                    F.try_divide(F.col("_miles") * F.lit(60.0), F.col("_minutes")).alias("avg_mph")))


TEMPERATURE_BAND_WIDTH = 5.0


def demand_by_temperature_band(citywide: DataFrame, width: float = TEMPERATURE_BAND_WIDTH) -> DataFrame:
    """Citywide trips per hour by temperature band (lower edge in degrees C; null
    for hours without a reading)."""
    band = F.floor(F.col("temperature") / F.lit(width)) * F.lit(width)
    return (citywide.groupBy(band.cast("double").alias("temperature_band"))
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("trips").alias("trips"))
            .withColumn("avg_trips_per_hour", F.col("trips") / F.col("hours")))


def fare_anomaly_report(fact: DataFrame, fence: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """Trips whose dollars per mile lie outside their corridor's usual range.

    Per (pickup, drop-off) corridor, over its trips of positive, finite distance, the first and third quartiles of fare per mile
    (approximate, rank error 1 / accuracy) set fences ``fence`` interquartile
    ranges beyond them; trips outside the fences are returned with the
    corridor's quartiles and its number of trips, by which readers can weigh a
    finding. Corridors number at most zones squared, so their statistics are
    computed once and broadcast to the trips after a size check.
    """
    rate = F.col("fare_amount") / F.col("trip_distance")
    priced = fact.where(~F.isnan("trip_distance") & (F.col("trip_distance") > 0)).withColumn(
        "fare_per_mile", rate)
    corridors = (priced.groupBy("PULocationID", "DOLocationID")
                 .agg(F.count(F.lit(1)).alias("corridor_trips"),
                      F.percentile_approx("fare_per_mile", [0.25, 0.75], accuracy).alias("q"))
                 .select("PULocationID", "DOLocationID", "corridor_trips",
                         F.col("q").getItem(0).alias("q1"), F.col("q").getItem(1).alias("q3"))
                 .checkpoint())
    iqr = F.col("q3") - F.col("q1")
    joined = priced.join(bounded_broadcast(corridors), ["PULocationID", "DOLocationID"], "inner")
    outside = ((F.col("fare_per_mile") < F.col("q1") - F.lit(fence) * iqr)
               | (F.col("fare_per_mile") > F.col("q3") + F.lit(fence) * iqr))
    return joined.where(outside).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_date", "pickup_hour",
        "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "trip_duration",
        "fare_per_mile", "corridor_trips", "q1", "q3")
