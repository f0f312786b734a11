"""Makes hourly forecasts of zones, boroughs and the city add up.

Among all numbers that add up, the closest to the forecasts (least squares, every
series alike) lie a common step from each zone's forecast within a borough. With
``n`` zones in a borough, that step is the gap between the borough's forecast and
its zones' sum, less the city's excess ``e``, divided by ``n + 1``. Inserting the
steps into the city's sum gives ``e``, so sums per borough and hour are all it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of the city among the series of a higher level; boroughs count from 1.
CITY = 0


def number_boroughs(locations: DataFrame) -> DataFrame:
    """``borough, series``: every distinct borough, a null one included, numbered by name."""
    names = F.array_sort(F.collect_set(F.struct("borough")))
    return locations.agg(names.alias("names")).select(F.posexplode("names").alias("at", "b")).select(
        "b.borough", (F.col("at") + 1).cast("long").alias("series"))


def higher_levels(zone_rows: DataFrame, zones: DataFrame, keys: list[str], total: str) -> DataFrame:
    """``total`` of zone rows summed per borough and for the city; the series number stands in ``location_id``.

    ``zones`` gives each zone's ``series``; rows of other zones are left out.
    """
    known = zone_rows.join(F.broadcast(zones.select("location_id", "series")), "location_id")
    boroughs = known.groupBy(*keys, F.col("series").alias("location_id")).agg(F.sum(total).alias(total))
    return boroughs.unionByName(boroughs.groupBy(*keys).agg(F.sum(total).alias(total)).withColumn("location_id", F.lit(CITY).cast("long")))


def reconcile(zones: DataFrame, higher: DataFrame) -> DataFrame:
    """``pickup_hour, series, location_id, base_demand, demand`` for zones, boroughs and the city.

    ``zones`` holds ``pickup_hour, location_id, series, base_demand``, ``higher`` the
    same without ``location_id``. Every hour must have all series.
    """
    sums = zones.groupBy("pickup_hour", "series").agg(F.count(F.lit(1)).alias("n"), F.sum("base_demand").alias("zone_sum"))
    boroughs = sums.join(higher.where(F.col("series") != CITY), ["pickup_hour", "series"]).withColumn("gap", F.col("base_demand") - F.col("zone_sum"))
    share = F.col("n") / (F.col("n") + 1)
    city = boroughs.groupBy("pickup_hour").agg(F.sum(F.col("zone_sum") + share * F.col("gap")).alias("raised"), F.sum(share).alias("shares")).join(
        higher.where(F.col("series") == CITY), "pickup_hour").withColumn("excess", (F.col("raised") - F.col("base_demand")) / (1 + F.col("shares")))
    boroughs = boroughs.join(city.select("pickup_hour", "excess"), "pickup_hour").withColumn("step", (F.col("gap") - F.col("excess")) / (F.col("n") + 1))
    none = F.lit(None).cast("long").alias("location_id")
    return zones.join(boroughs.select("pickup_hour", "series", "step"), ["pickup_hour", "series"]).select(
        "pickup_hour", "series", "location_id", "base_demand", (F.col("base_demand") + F.col("step")).alias("demand")).unionByName(
        boroughs.select("pickup_hour", "series", none, "base_demand", (F.col("zone_sum") + F.col("n") * F.col("step")).alias("demand"))).unionByName(
        city.select("pickup_hour", "series", none, "base_demand", (F.col("base_demand") + F.col("excess")).alias("demand")))
