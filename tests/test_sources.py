"""Readers of landed files and of the zone CSV, and the dimension key choice."""

import datetime as dt
import os

from tripcast.operators import reports
from tripcast.schemas import LANDED_FILE
from tripcast.sources import landed_trips, read_landed_files


def test_landed_files_are_read_by_glob_and_tagged_with_their_month(spark, scratch):
    landing = os.path.join(scratch, "landing")
    # A made-up trip, landed under three file names.
    row = (2, dt.datetime(2024, 12, 31, 23, 0), dt.datetime(2024, 12, 31, 23, 10), 1.0, 2.0,
           10, 20, 1, 9.0, 1.0, 11.0)
    for name in ("yellow_tripdata_2025-01.parquet", "yellow_tripdata_2025-02 (1).parquet",
                 "yellow_tripdata_2024-12.parquet"):
        spark.createDataFrame([row], LANDED_FILE).coalesce(1).write.parquet(os.path.join(scratch, "tmp", name))
        part = [f for f in os.listdir(os.path.join(scratch, "tmp", name)) if f.endswith(".parquet")][0]
        os.makedirs(landing, exist_ok=True)
        os.rename(os.path.join(scratch, "tmp", name, part), os.path.join(landing, name))
    trips = landed_trips(read_landed_files(spark, os.path.join(landing, "*.parquet")))
    assert sorted((r["month"] or "") for r in trips.collect()) == ["", "2025-01"]


def test_dimension_keyed_by_trip_column_gives_the_same_summary(spark):
    fact = spark.createDataFrame([(1,), (1,), (2,), (9,)], "PULocationID long")
    dim = spark.createDataFrame([(1, "A", "a", "x"), (2, "B", "b", "y")],
                                "location_id long, borough string, zone_name string, service_zone string")
    by_trip_key = dim.withColumnRenamed("location_id", "PULocationID")
    expected = [tuple(r) for r in reports.borough_trip_summary(fact, dim).collect()]
    assert [tuple(r) for r in reports.borough_trip_summary(fact, by_trip_key).collect()] == expected


def test_distinct_pairs_estimate_is_close_to_exact(spark, tables_mid):
    from pyspark.sql import functions as F

    from tripcast.plans import star
    from tripcast.plans.inputs import trip_fact
    got = {r["PULocationID"]: r for r in star.approx_distinct_od_pairs(spark, tables_mid).collect()}
    fact = trip_fact(spark, tables_mid)
    exact = {r[0]: r[1] for r in fact.groupBy("PULocationID")
             .agg(F.countDistinct("DOLocationID")).collect()}
    pairs = fact.select("PULocationID", "DOLocationID").distinct().count()
    assert got[None]["trips"] == fact.count()
    assert abs(got[None]["destinations"] - pairs) <= 0.05 * pairs
    assert all(abs(got[z]["destinations"] - n) <= 0.05 * n for z, n in exact.items())
