"""Weather parsing and merging, the star schema's joins, numbering and sinks."""

import datetime as dt
import glob
import json
import os

import pytest

from tripcast.operators import star, weather
from tripcast.sources import export_csv, export_locale_csv, flatten_weather_responses

RESPONSES = "response_id long, fetched_at timestamp_ntz, start_date string, end_date string, body string"


# Weather bodies and readings below are made up for the test.
def body(times, temps, precs, codes):
    return json.dumps({"latitude": 40.7, "hourly": {"time": times, "temperature_2m": temps,
                                                    "precipitation": precs, "weathercode": codes}})


def responses(spark, rows):
    return spark.createDataFrame(
        [(rid, fetched, "2025-01-01", "2025-01-31", b) for rid, fetched, b in rows], RESPONSES)


def test_json_nulls_and_keys(spark):
    df = responses(spark, [(1, dt.datetime(2025, 2, 1), body(["2025-01-01T05:00", "2025-01-01T06:00"],
                                                             [1.5, None], [0.0, 0.2], [3, 61]))])
    rows = flatten_weather_responses(df).orderBy("datetime").collect()
    assert rows[0]["weather_date"] == "2025-01-01" and rows[0]["weather_hour"] == 5
    assert rows[1]["temperature_2m"] is None and rows[1]["weathercode"] == 61


def test_unequal_arrays_fail(spark):
    df = responses(spark, [(1, dt.datetime(2025, 2, 1), body(["2025-01-01T05:00", "2025-01-01T06:00"],
                                                             [1.5], [0.0, 0.2], [3, 61]))])
    with pytest.raises(Exception, match="unequal length"):
        flatten_weather_responses(df).collect()


def test_later_fetch_wins_even_when_null_and_merge_is_idempotent(spark):
    t = ["2025-01-01T05:00"]
    df = responses(spark, [(1, dt.datetime(2025, 2, 1), body(t, [1.0], [0.0], [1])),
                           (2, dt.datetime(2025, 3, 1), body(t, [None], [0.5], [2])),
                           (3, dt.datetime(2025, 1, 15), body(t, [9.0], [0.0], [3]))])
    flat = flatten_weather_responses(df)
    current = weather.current_hourly_weather(flat).collect()
    assert len(current) == 1 and current[0]["response_id"] == 2
    assert current[0]["temperature_2m"] is None
    once = weather.merge_hourly_weather(None, flat)
    twice = weather.merge_hourly_weather(once, flat)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    revisions = weather.weather_revisions(flat).collect()
    assert [(r["response_id"], r["prev_response_id"]) for r in revisions] == [(1, 3), (2, 1)]


def test_two_readings_for_one_hour_double_the_trip(spark):
    trips = spark.createDataFrame([(dt.datetime(2025, 1, 1, 5, 30), 1.0)],
                                  "tpep_pickup_datetime timestamp_ntz, trip_distance double")
    current = spark.createDataFrame([("2025-01-01", 5, 1.0, 0.0, 1), ("2025-01-01", 5, 2.0, 0.0, 1)],
                                    "weather_date string, weather_hour long, temperature_2m double, "
                                    "precipitation double, weathercode long")
    assert star.enrich_with_weather(trips, current).count() == 2


def test_time_ids_are_chronological_across_dates(spark):
    hours = spark.createDataFrame([("2025-01-02", 0), ("2009-03-01", 23), ("2025-01-01", 5),
                                   ("2025-01-01", 4), ("2025-01-02", 7)],
                                  "pickup_date string, pickup_hour long")
    rows = star.dim_time(hours).orderBy("time_id").collect()
    assert [r["time_id"] for r in rows] == [1, 2, 3, 4, 5]
    assert [(r["pickup_date"], r["pickup_hour"]) for r in rows] == [
        ("2009-03-01", 23), ("2025-01-01", 4), ("2025-01-01", 5), ("2025-01-02", 0), ("2025-01-02", 7)]
    assert rows[1]["time_category"] == "Malam" and rows[2]["time_category"] == "Pagi"


def test_csv_dialect_round_trip(spark, scratch):
    # Zone-like text made up for the test: commas, quotes, blanks and non-ASCII letters.
    rows = [(1, ' Jamaica Bay, "east" ', dt.datetime(2025, 1, 1, 5, 0, 1)),
            (2, None, dt.datetime(2025, 1, 1, 5, 0, 1, 250000)),
            (3, "Café", None)]
    df = spark.createDataFrame(rows, "id long, name string, ts timestamp_ntz")
    path = os.path.join(scratch, "t.csv")
    export_csv(df, path)
    export_csv(df, path)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    assert '" Jamaica Bay, ""east"" "' in text and "2025-01-01 05:00:01" in text
    back = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema("id long, name string, ts timestamp_ntz")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))
    assert sorted(map(tuple, back.collect())) == sorted(rows, key=lambda r: r[0])


def test_locale_csv_uses_semicolons_and_decimal_commas(spark, scratch):
    df = spark.createDataFrame([("2025-01-01", 5, 12.5)], "d string, h long, p double")
    path = os.path.join(scratch, "p.csv")
    export_locale_csv(df, path)
    lines = [line for p in glob.glob(f"{path}/part-*") for line in open(p).read().splitlines()]
    assert set(lines) == {"d;h;p", "2025-01-01;5;12,5"}


def test_borough_summary_is_busiest_first(spark):
    fact = spark.createDataFrame([(z,) for z in [1, 1, 1, 2, 2, 3, 300]], "PULocationID long")
    dim = spark.createDataFrame([(1, "A", "a", "Yellow Zone"), (2, None, "b", None),
                                 (3, "Unknown", "c", "N/A")],
                                "location_id long, borough string, zone_name string, service_zone string")
    from tripcast.operators import reports
    rows = [tuple(r) for r in reports.borough_trip_summary(fact, dim).collect()]
    assert rows == [("A", 3), (None, 2), ("Unknown", 1)]


def test_period_hours_keep_the_skipped_clock_hour_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = [r[0] for r in weather.hours_between(spark, "2025-03-09", "2025-03-09").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert len(hours) == 24 and dt.datetime(2025, 3, 9, 2) in hours
