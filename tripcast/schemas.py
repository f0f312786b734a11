"""Declared schemas of the raw tables and of the derived relations."""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_RECORDS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

# A landed monthly file holds the trip columns only; its path tags each row.
LANDED_FILE = T.StructType([f for f in TRIP_RECORDS.fields if f.name != "source_file"])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("body", T.StringType()),
])

# The part of a weather response body the jobs use: four parallel hourly arrays.
WEATHER_BODY = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation", T.ArrayType(T.DoubleType())),
        T.StructField("weathercode", T.ArrayType(T.LongType())),
    ])),
])

ZONE_LOOKUP = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("pickup_date", T.StringType()),
    T.StructField("pickup_hour", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("weathercode", T.DoubleType()),
    T.StructField("day_of_week", T.LongType()),
])

RAW_TABLES = {
    "trip_records": TRIP_RECORDS,
    "weather_responses": WEATHER_RESPONSES,
    "weather_forecasts": WEATHER_RESPONSES,
    "zone_lookup": ZONE_LOOKUP,
    "scoring_requests": SCORING_REQUESTS,
}

# The six trip columns every later stage relies on.
CORE_TRIP_COLUMNS = [
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
    "trip_distance", "fare_amount",
]

# Model features, in the order the regressor sees them.
DEMAND_FEATURES = [
    "pickup_hour", "location_id", "temperature", "precipitation", "weathercode", "day_of_week",
]

FEATURE_TYPES = {
    "pickup_hour": T.LongType(),
    "location_id": T.LongType(),
    "temperature": T.DoubleType(),
    "precipitation": T.DoubleType(),
    "weathercode": T.DoubleType(),
    "day_of_week": T.LongType(),
}
