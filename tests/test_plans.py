"""Physical plan shapes the jobs rely on at scale, and results under a hot key."""

import datetime as dt

from pyspark.sql import functions as F

from tripcast.operators import reports
from tripcast.plans import cleaning, demand
from tripcast.plans.inputs import ingested, locations, trip_fact
from tripcast.schemas import TRIP_RECORDS


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_weather_and_never_sorts_trips(spark, tables_small):
    from tripcast.plans.inputs import enriched
    plan = plan_of(enriched(spark, tables_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_zone_joins_are_broadcast_after_partial_aggregation(spark, tables_small):
    plan = plan_of(reports.borough_trip_summary(trip_fact(spark, tables_small), locations(spark, tables_small)))
    assert "SortMergeJoin" not in plan and "weather_responses" not in plan
    assert "partial_count" in plan


def test_demand_aggregates_trips_before_joining_weather(spark, tables_small):
    plan = plan_of(demand.hourly_demand(spark, tables_small))
    assert "partial_count" in plan and "SortMergeJoin" not in plan


def test_trip_scan_reads_only_needed_columns(spark, tables_small):
    plan = plan_of(cleaning.drop_incomplete_trips(spark, tables_small))
    scan = [line for line in plan.splitlines() if "trip_records" in line or "ReadSchema" in line]
    text = " ".join(scan)
    for unused in ("VendorID", "passenger_count", "payment_type", "tip_amount", "total_amount"):
        assert unused not in text


def test_ingest_output_needs_no_shuffle(spark, tables_small):
    assert "Exchange" not in plan_of(ingested(spark, tables_small))


def test_a_record_holding_a_third_of_the_rows(spark):
    # Made-up trips: one record repeated in two files makes up a third of all rows.
    t = dt.datetime(2025, 1, 5, 9, 0)
    hot = ("yellow_tripdata_2025-01.parquet", 2, t, t + dt.timedelta(minutes=9), 1.0, 1.2,
           138, 236, 1, 8.0, 2.0, 11.0)
    rows = [hot] * 3000 + [("yellow_tripdata_2025-02 (1).parquet",) + hot[1:]] * 1000
    rows += [("yellow_tripdata_2025-01.parquet", 2, t + dt.timedelta(seconds=i),
              t + dt.timedelta(seconds=i, minutes=5), 1.0, 0.5 + i / 1000, 1 + i % 200, 7, 1,
              5.0, 0.0, 5.0) for i in range(8000)]
    df = spark.createDataFrame(rows, TRIP_RECORDS).repartition(8)
    dups = reports.duplicate_trip_rows(df).collect()
    assert len(dups) == 1 and dups[0]["copies"] == 4000 and dups[0]["files"] == 2
    per_zone = {r["PULocationID"]: r["total_trip"] for r in
                reports.zone_trip_summary(df.withColumn("x", F.lit(1))).collect()}
    assert per_zone[138] == 4000 + sum(1 for i in range(8000) if 1 + i % 200 == 138)
