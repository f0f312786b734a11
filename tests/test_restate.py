"""Corrections of stored trips and weather by later readings."""

import os

from pyspark.sql import functions as F

from tripcast.plans import restate
from tripcast.plans.inputs import cleaned
from tripcast.sources import read_table


def rows_of(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)


def test_restated_tables_equal_a_fresh_build(spark, tables_small, scratch):
    responses = read_table(spark, tables_small, "weather_responses")
    before, after = restate.current(restate.without_newest(responses)), restate.current(responses)
    # Made-up revisions: an hour that vanishes and one that turns unknown.
    after = after.where(F.col("datetime") != F.lit("2025-02-03 18:00:00").cast("timestamp_ntz")).withColumn(
        "precipitation", F.when(F.col("datetime") != F.lit("2025-03-04 19:00:00").cast("timestamp_ntz"), F.col("precipitation")))
    trips, root = cleaned(spark, tables_small), os.path.join(scratch, "stored")
    restate.store_trip_weather(spark, trips, before, "restated_test", root)
    restate.store_trip_weather(spark, trips, after, "restated_test_fresh", root + "-fresh")
    runs = [rows_of(restate.restate(spark, before, after, "restated_test", root)) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == restate.changed_hours(before, after).count() > 0
    for name in (restate.ENRICHED, restate.WEATHER):
        fresh = spark.table(f"restated_test_fresh.{name}")
        assert rows_of(spark.table(f"restated_test.{name}").select(*fresh.columns)) == rows_of(fresh), name
