"""Streams and summaries that live in stored tables, fed in several steps."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tripcast.operators import cleaning
from tripcast.plans.inputs import cleaned, trip_records
from tripcast.plans.pair_summaries import DEFAULT_RANGES, stored_pair_sketches, update_pair_summaries
from tripcast.operators.approx import pairs_in_ranges
from tripcast.schemas import TRIP_RECORDS
from tripcast.sources import landed_trips
from tripcast.streaming.late import late_stream_trips, late_trips, timely_counts
from tripcast.streaming.sources import file_stream, run_until_caught_up
from tripcast.streaming.unique import current_dates, read_dates, stream_unique_trips, unique_trips
from tests.compare import normalise


def land(records, folder, name):
    """Put rows into a file of their own in a folder that a stream watches."""
    staged = f"{folder}-staged-{name}"
    records.coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    os.rename(glob.glob(f"{staged}/*.parquet")[0], f"{folder}/{name}.parquet")


def rows_of(df):
    return normalise(tuple(r) for r in df.collect())


def test_late_trips_whatever_the_batches(spark, tables_small, scratch):
    records = trip_records(spark, tables_small)
    whole = late_stream_trips(spark, tables_small, f"{scratch}/whole")
    landing, root = f"{scratch}/landing", f"{scratch}/parts"
    months = [f"2025-0{m}" for m in range(1, 7)]
    named = F.regexp_extract("source_file", r"(\d{4}-\d{2})\.parquet$", 1)
    # February arrives in two files, and the query stops after each file.
    parts = [(m, records.where(named == m)) for m in months]
    parts[1:2] = [("2025-02a", parts[1][1].where("PULocationID % 2 = 0")), ("2025-02b", parts[1][1].where("coalesce(PULocationID % 2, 1) <> 0"))]
    for name, part in [*parts, ("rest", records.where(~named.isin(months)))]:
        land(part, landing, name)
        run_until_caught_up(late_trips(file_stream(spark, landing, TRIP_RECORDS), root))
    late = spark.read.parquet(f"{root}/late").select(*whole.columns)
    assert rows_of(late) == rows_of(whole) and late.count() > 0
    counted = timely_counts(spark, root).unionByName(late.groupBy("PULocationID", "hour_start").agg(F.count("*").alias("trips")))
    full = cleaning.clean_trips(landed_trips(records)).groupBy("PULocationID", F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("hour_start")).count()
    assert rows_of(counted.groupBy("PULocationID", "hour_start").agg(F.sum("trips"))) == rows_of(full)


def test_landing_a_file_again_adds_no_trip(spark, tables_small, scratch):
    records = trip_records(spark, tables_small)
    whole = rows_of(stream_unique_trips(spark, tables_small, f"{scratch}/whole"))
    landing, root = f"{scratch}/landing", f"{scratch}/parts"
    again = records.where("source_file LIKE '%2025-03.parquet'").withColumn("source_file", F.lit("landing/yellow_tripdata_2025-03 (2).parquet"))
    # The copies come first, so the month is only learned from the later files.
    for name, part in (("0", again), ("1", records.where("PULocationID > 100")), ("2", records.where("coalesce(PULocationID, 0) <= 100")), ("3", again)):
        land(part, landing, name)
        run_until_caught_up(unique_trips(file_stream(spark, landing, TRIP_RECORDS), root))
    assert rows_of(read_dates(spark, list(current_dates(spark, root).values()))) == whole


def test_pair_summaries_grow_with_the_landed_files(spark, tables_mid, scratch):
    records = trip_records(spark, tables_mid)
    early = update_pair_summaries(records.where("source_file < 'landing/yellow/yellow_tripdata_2025-04'"), scratch)
    first = {r.pickup_date: (r.trips, bytes(r.pairs)) for r in early.collect()}
    result = {(r.first_date, r.last_date): r for r in stored_pair_sketches(spark, tables_mid, root=scratch).collect()}
    assert set(result) == set(DEFAULT_RANGES)
    trips = cleaned(spark, tables_mid).withColumn("day", F.to_date("tpep_pickup_datetime").cast("string"))
    for (a, b), row in result.items():
        exact = trips.where(F.col("day").between(a, b)).agg(F.count("*"), F.count_distinct("PULocationID", "DOLocationID")).first()
        assert row.trips == exact[0] and abs(row.pairs - exact[1]) <= 0.05 * exact[1]
    # Dates without trips in the new files keep their summaries, byte for byte.
    days = update_pair_summaries(records, scratch)
    assert first["2025-01-15"] == next((r.trips, bytes(r.pairs)) for r in days.where("pickup_date = '2025-01-15'").collect())
    assert [tuple(r) for r in pairs_in_ranges(days, [("1990-01-01", "1990-01-02")] * 2).collect()] == [("1990-01-01", "1990-01-02", 0, 0)]
    with pytest.raises(ValueError):
        pairs_in_ranges(days, [("2025-02-01", "2025-01-01")])
