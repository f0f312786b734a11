"""Streaming jobs over files that arrive in several batches, with restarts."""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripcast.operators import cleaning, weather
from tripcast.plans.inputs import ingested
from tripcast.schemas import TRIP_RECORDS, WEATHER_RESPONSES
from tripcast.sources import flatten_weather_responses, read_table
from tripcast.streaming.sources import file_stream, run_until_caught_up
from tripcast.streaming.trips import (CLEAN_COLUMNS, clean_batches, hourly_zone_counts, stream_clean_trips,
                                      latest_counts, read_batches)
from tripcast.streaming.weather import upsert_weather
from tripcast.sources.sinks import read_snapshot


def land_files(tables_dir, table, key, folder, reverse=False):
    """Split a table into one Parquet file per value of ``key``, written one after another."""
    data = pq.read_table(os.path.join(tables_dir, f"{table}.parquet"))
    values = sorted(set(data.column(key).to_pylist()), key=str, reverse=reverse)
    os.makedirs(folder, exist_ok=True)
    names = []
    for i, value in enumerate(values):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.filter(pc.equal(data.column(key), value)), name)
        names.append(name)
        time.sleep(0.02)
    return names


def rows_of(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r)
                   for r in df.collect()), key=str)


def test_clean_stream_survives_restart_and_late_files(spark, tables_small, scratch):
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    names = land_files(tables_small, "trip_records", "source_file", staged)
    os.makedirs(landing)
    for name in names[:4]:
        os.rename(name, os.path.join(landing, os.path.basename(name)))
    out, quarantine, ck = (os.path.join(scratch, d) for d in ("clean", "quarantine", "ck"))
    run_until_caught_up(clean_batches(file_stream(spark, landing, TRIP_RECORDS, "*.parquet", 2),
                                      out, quarantine, ck))
    for name in names[4:]:
        os.rename(name, os.path.join(landing, os.path.basename(name)))
    for _ in range(2):
        run_until_caught_up(clean_batches(file_stream(spark, landing, TRIP_RECORDS, "*.parquet", 2),
                                          out, quarantine, ck))
    expected = cleaning.clean_trips(ingested(spark, tables_small)).select(*CLEAN_COLUMNS)
    assert rows_of(read_batches(spark, out, CLEAN_COLUMNS)) == rows_of(expected)
    total = ingested(spark, tables_small).count()
    assert spark.read.parquet(quarantine).count() + expected.count() == total


def test_hourly_counts_stream_matches_batch_counts(spark, tables_small, scratch):
    landing = os.path.join(scratch, "landing")
    land_files(tables_small, "trip_records", "source_file", landing)
    result, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    run_until_caught_up(hourly_zone_counts(file_stream(spark, landing, TRIP_RECORDS, "*.parquet", 3),
                                           result, ck))
    got = latest_counts(spark, result)
    from tripcast.functions import hour_start
    expected = (cleaning.clean_trips(ingested(spark, tables_small))
                .groupBy("PULocationID", hour_start("tpep_pickup_datetime").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("trips")))
    assert rows_of(got) == rows_of(expected)


def test_weather_upsert_in_reverse_fetch_order(spark, tables_small, scratch):
    landing = os.path.join(scratch, "landing")
    land_files(tables_small, "weather_responses", "fetched_at", landing, reverse=True)
    table, ck = os.path.join(scratch, "hourly"), os.path.join(scratch, "ck")
    run_until_caught_up(upsert_weather(file_stream(spark, landing, WEATHER_RESPONSES, "*.parquet", 2),
                                       table, ck))
    got = read_snapshot(spark, table).select(*weather.CURRENT_WEATHER_COLUMNS)
    flat = flatten_weather_responses(read_table(spark, tables_small, "weather_responses"))
    assert rows_of(got) == rows_of(weather.current_hourly_weather(flat))


def test_clock_error_does_not_make_later_trips_late(spark, scratch):
    import datetime as dt

    from tripcast.streaming.trips import finalised_hourly_counts, misdated_trips
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    name = "landing/yellow/yellow_tripdata_2025-01.parquet"

    def trips(*pickups):
        return [(name, 2, p, p + dt.timedelta(minutes=10), 1.0, 2.0, 10, 20, 1, 9.0, 1.0, 11.0)
                for p in pickups]

    # Made-up trips; the 2027 pickup stands for a meter clock error.
    batches = [trips(dt.datetime(2025, 1, 10, 8, 5), dt.datetime(2027, 1, 5, 8, 0)),
               trips(dt.datetime(2025, 1, 10, 9, 30), dt.datetime(2025, 1, 15, 7, 0))]
    for i, rows in enumerate(batches):
        out = os.path.join(scratch, f"b{i}")
        spark.createDataFrame(rows, TRIP_RECORDS).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, part), os.path.join(landing, f"batch-{i}.parquet"))
        time.sleep(0.05)
    sink, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    run_until_caught_up(finalised_hourly_counts(
        file_stream(spark, landing, TRIP_RECORDS, "*.parquet", 1), sink, ck))
    got = {(r["hour_start"], r["trips"]) for r in spark.read.parquet(sink).collect()}
    assert got == {(dt.datetime(2025, 1, 10, 8), 1), (dt.datetime(2025, 1, 10, 9), 1)}
    misdated = os.path.join(scratch, "misdated")
    run_until_caught_up(misdated_trips(file_stream(spark, landing, TRIP_RECORDS), misdated, os.path.join(scratch, "ck-misdated")))
    assert [r["tpep_pickup_datetime"].year for r in spark.read.parquet(misdated).collect()] == [2027]


def test_landed_file_stream_tags_rows_with_their_file(spark, scratch):
    import datetime as dt

    from tripcast.schemas import LANDED_FILE
    from tripcast.streaming.sources import landed_file_stream
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # A made-up trip, landed as a month file, a re-landed copy and an unfinished upload.
    row = (2, dt.datetime(2025, 2, 3, 8, 0), dt.datetime(2025, 2, 3, 8, 20), 1.0, 2.5,
           10, 20, 1, 12.0, 1.0, 14.0)
    for name in ("yellow_tripdata_2025-02.parquet", "yellow_tripdata_2025-02 (1).parquet",
                 "yellow_tripdata_2025-03.parquet.tmp"):
        out = os.path.join(scratch, "w", name)
        spark.createDataFrame([row], LANDED_FILE).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, part), os.path.join(landing, name))
    out, quarantine, ck = (os.path.join(scratch, d) for d in ("clean", "q", "ck"))
    run_until_caught_up(clean_batches(landed_file_stream(spark, landing), out, quarantine, ck))
    months = sorted((r["month"] or "") for r in read_batches(spark, out, CLEAN_COLUMNS).collect())
    assert months == ["", "2025-02"]


def test_replaying_weather_batches_leaves_the_table_unchanged(spark, tables_small, scratch):
    landing = os.path.join(scratch, "landing")
    land_files(tables_small, "weather_responses", "fetched_at", landing)
    table = os.path.join(scratch, "hourly")
    run_until_caught_up(upsert_weather(file_stream(spark, landing, WEATHER_RESPONSES, "*.parquet", 3),
                                       table, os.path.join(scratch, "ck1")))
    first = rows_of(read_snapshot(spark, table))
    # A new checkpoint replays every batch onto the same table, as after a lost checkpoint.
    run_until_caught_up(upsert_weather(file_stream(spark, landing, WEATHER_RESPONSES, "*.parquet", 3),
                                       table, os.path.join(scratch, "ck2")))
    assert rows_of(read_snapshot(spark, table)) == first


def test_streams_read_tables_stored_as_folders_and_continue(spark, tables_small, scratch):
    table = os.path.join(scratch, "tables", "trip_records.parquet")
    spark.read.parquet(os.path.join(tables_small, "trip_records.parquet")).repartition(5).write.parquet(table)
    root = os.path.join(scratch, "stream")
    parts = stream_clean_trips(spark, os.path.dirname(table), root)
    assert rows_of(parts) == rows_of(stream_clean_trips(spark, tables_small, os.path.join(scratch, "one")))
    before = parts.count()
    spark.read.parquet(table).limit(0).write.mode("append").parquet(table)
    assert stream_clean_trips(spark, os.path.dirname(table), root).count() == before
