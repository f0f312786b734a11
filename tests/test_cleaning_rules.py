"""Edge rows of the cleaning rules, categories and keys, on rows built here."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tripcast.functions import day_of_week, file_month, is_landed_file, time_category, trip_category
from tripcast.operators import cleaning
from tripcast.operators.analytics import fare_anomaly_report
from tripcast.operators.approx import sample_rows
from tripcast.operators.quantiles import exact_quantiles
from tripcast.schemas import CORE_TRIP_COLUMNS

# Trips below are made up for the test, one rule boundary at a time.
T0 = dt.datetime(2025, 1, 10, 8, 0, 0)
SCHEMA = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "PULocationID long, DOLocationID long, trip_distance double, fare_amount double, "
          "month string")


def trip(pickup=T0, seconds=600.0, pu=1, do=2, distance=1.5, fare=10.0, month="2025-01"):
    dropoff = None if pickup is None or seconds is None else pickup + dt.timedelta(seconds=seconds)
    return (pickup, dropoff, pu, do, distance, fare, month)


def clean(spark, rows):
    return cleaning.clean_trips(spark.createDataFrame(rows, SCHEMA))


def test_durations_at_the_bounds(spark):
    rows = [trip(seconds=s) for s in (-60, 0, 1, 18000, 18001)]
    kept = clean(spark, rows).select("trip_duration").collect()
    assert sorted(r[0] for r in kept) == [1 / 60, 300.0]


def test_sub_second_times_are_truncated(spark):
    pickup = dt.datetime(2025, 1, 10, 0, 0, 0, 900000)
    dropoff = dt.datetime(2025, 1, 10, 0, 0, 1, 100000)
    rows = [(pickup, dropoff, 1, 2, 1.0, 5.0, "2025-01")]
    assert [r[0] for r in clean(spark, rows).select("trip_duration").collect()] == [1 / 60]


def test_clock_change_is_measured_as_written_in_any_session_zone(spark):
    rows = [(dt.datetime(2025, 3, 9, 1, 50), dt.datetime(2025, 3, 9, 3, 10), 1, 2, 1.0, 5.0, "2025-03")]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = clean(spark, rows).select("trip_duration", "pickup_hour").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [tuple(r) for r in got] == [(80.0, 1)]


def test_each_missing_core_field_drops_the_row_but_nan_stays(spark):
    rows = []
    for i in range(len(CORE_TRIP_COLUMNS)):
        row = list(trip())
        row[i] = None
        rows.append(tuple(row))
    rows.append(trip(distance=float("nan")))
    rows.append(trip(month=None))
    out = clean(spark, rows)
    assert out.count() == 2
    assert out.where(F.isnan("trip_distance")).select("trip_category").first()[0] == "Jauh"


def test_non_positive_values_are_anomalous(spark):
    rows = [trip(distance=0.0), trip(distance=-1.0), trip(fare=0.0), trip(fare=-5.0),
            trip(pu=0), trip(do=0), trip(), trip()]
    assert clean(spark, rows).count() == 2


def test_reject_reasons_follow_rule_order_and_partition_the_input(spark):
    rows = [trip(pickup=None), trip(distance=0.0, fare=0.0), trip(fare=-1.0, seconds=0),
            trip(seconds=18001, pu=0), trip(pu=0), trip(), trip(distance=float("nan"))]
    df = spark.createDataFrame(rows, SCHEMA)
    reasons = sorted((r[0] or "") for r in
                     cleaning.quarantine_rejected_trips(df).select("reject_reason").collect())
    assert reasons == ["bad_distance", "bad_duration", "bad_fare", "bad_zone", "missing_field"]
    report = {r["outcome"]: r["trips"] for r in cleaning.trip_rejection_report(df).collect()}
    assert report["kept"] == 2 and sum(report.values()) == len(rows)


def test_categories(spark):
    df = spark.createDataFrame([(h, d) for h, d in zip([4, 5, 11, 12, 17, 18],
                                                       [2.99, 3.0, 9.99, 10.0, float("nan"), 0.5])],
                               "h long, d double")
    got = df.select(time_category("h"), trip_category("d")).collect()
    assert [r[0] for r in got] == ["Malam", "Pagi", "Pagi", "Siang", "Siang", "Malam"]
    assert [r[1] for r in got] == ["Pendek", "Sedang", "Sedang", "Jauh", "Jauh", "Pendek"]


def test_landed_file_names_and_months(spark):
    names = ["landing/yellow/yellow_tripdata_2025-03.parquet",
             "landing/yellow/yellow_tripdata_2025-02 (1).parquet",
             "landing/yellow/yellow_tripdata_2025-04.parquet.tmp",
             "landing/yellow/yellow_tripdata_2024-12.parquet",
             "landing/yellow/Yellow_tripdata_2025-05.parquet"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    got = df.select(is_landed_file("p"), file_month("p")).collect()
    assert [r[0] for r in got] == [True, True, False, False, False]
    assert got[0][1] == "2025-03" and got[1][1] is None


def test_weekday_starts_monday_at_zero(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 6),), (dt.date(2025, 1, 12),)], "d date")
    assert [r[0] for r in df.select(day_of_week("d")).collect()] == [0, 6]


def test_identical_trips_are_both_kept(spark):
    assert clean(spark, [trip(), trip()]).count() == 2


def test_exact_quantiles_match_interpolated_order_statistics(spark, monkeypatch):
    import random

    from tripcast.operators import quantiles
    from tripcast.operators.quantiles import exact_quantiles

    def no_fallback(*args, **kwargs):
        raise AssertionError("bracket search fell back to the one-task percentile")

    monkeypatch.setattr(quantiles.F, "percentile", no_fallback)
    rng = random.Random(3)
    values = [float(rng.randint(0, 400)) / 4 for _ in range(30000)] + [3.0] * 5000 + [10.0] * 3000
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    probs = [0.25, 0.5, 0.75, 0.01, 0.99]
    got = exact_quantiles(df, ["x"], probs)[0]["x"]
    ordered = sorted(values)

    def interpolated(p):
        pos = p * (len(ordered) - 1)
        lo, hi = int(pos // 1), -int(-pos // 1)
        return ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])

    assert got == [interpolated(p) for p in probs]


def test_exact_quantiles_small_inputs(spark):
    from tripcast.operators.quantiles import exact_quantiles
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])[0]["x"] == [1.75, 2.5, 4.75]
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, ["x"], [0.5])[0]["x"] == [None]


def test_rolling_hours_across_the_clock_change_in_any_session_zone(spark):
    from tripcast.operators.analytics import rolling_24h_zone_demand
    # Made-up pickups around the skipped 02:00 hour of 2025-03-09, plus one a day later.
    pickups = [dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 2, 30),
               dt.datetime(2025, 3, 9, 3, 30), dt.datetime(2025, 3, 10, 2, 0)]
    fact = spark.createDataFrame([(p, 7) for p in pickups],
                                 "tpep_pickup_datetime timestamp_ntz, PULocationID long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = sorted(tuple(r) for r in rolling_24h_zone_demand(fact).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows == [(7, dt.datetime(2025, 3, 9, 1), 1, 1), (7, dt.datetime(2025, 3, 9, 2), 1, 2),
                    (7, dt.datetime(2025, 3, 9, 3), 1, 3), (7, dt.datetime(2025, 3, 10, 2), 1, 2)]


def test_quartiles_take_two_passes_over_the_rows(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 50_000, 1, 6).selectExpr("cast(id % 9973 as double) AS x", "cast(id % 24 as double) AS y")
    exact_quantiles(rows.mapInArrow(counted, rows.schema), ["x", "y"], [0.25, 0.5, 0.75])
    assert seen.value == 100_000


def test_quantiles_of_few_and_repeated_values(spark):
    rng = random.Random(3)
    for values in ([5.0], [1.0, 2.0], [1.0] * 50 + [9.0], [rng.random() for _ in range(1000)], [float(rng.randint(0, 3)) for _ in range(999)]):
        found, _ = exact_quantiles(spark.createDataFrame([(v,) for v in values], "x double"), ["x"], [0.25, 0.5, 0.75], accuracy=20)
        ranked, expected = sorted(values), []
        for p in (0.25, 0.5, 0.75):
            at = p * (len(values) - 1)
            low, high = ranked[int(at)], ranked[min(int(at) + 1, len(values) - 1)]
            expected.append(low + (at - int(at)) * (high - low))
        assert found["x"] == expected


def test_a_corridor_with_few_trips_can_hold_an_anomaly(spark):
    # Made-up trips: five of about two dollars a mile and one of ninety.
    trips = [(None, None, "2025-01-01", 1, 7, 8, 1.0, fare, 5.0) for fare in (2.0, 2.1, 2.2, 2.0, 2.1, 90.0)]
    fact = spark.createDataFrame(trips, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pickup_date string, "
                                 "pickup_hour bigint, PULocationID bigint, DOLocationID bigint, trip_distance double, fare_amount double, trip_duration double")
    assert [r["fare_amount"] for r in fare_anomaly_report(fact).collect()] == [90.0]


def test_sample_does_not_depend_on_file_splits(spark, tables_small):
    table = spark.read.parquet(os.path.join(tables_small, "trip_records.parquet"))
    drawn = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        drawn.append(sorted(map(str, sample_rows(table, 0.1).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert drawn[0] == drawn[1] and drawn[0]
