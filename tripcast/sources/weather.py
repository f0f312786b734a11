"""Saved hourly weather responses: parse the JSON body into one row per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import date_key, hour_of_day
from tripcast.schemas import WEATHER_BODY

WEATHER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def flatten_weather_responses(responses: DataFrame) -> DataFrame:
    """One row per response and array position of its ``hourly`` arrays.

    The body is parsed with a declared schema (other JSON fields are skipped).
    A response whose four arrays differ in length fails the job instead of being
    padded with nulls. Times are naive local wall-clock hours.
    """
    hourly = F.from_json("body", WEATHER_BODY).getField("hourly")
    parsed = responses.select(
        "response_id", "fetched_at",
        hourly.getField("time").alias("time"),
        hourly.getField("temperature_2m").alias("temperature_2m"),
        hourly.getField("precipitation").alias("precipitation"),
        hourly.getField("weathercode").alias("weathercode"),
    )
    n = F.size("time")
    same_length = ((F.size("temperature_2m") == n) & (F.size("precipitation") == n)
                   & (F.size("weathercode") == n))
    checked = parsed.where(
        F.when(same_length, F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit("weather response "), F.col("response_id").cast("string"),
            F.lit(" has hourly arrays of unequal length")))))
    rows = checked.select(
        "response_id", "fetched_at",
        F.inline(F.arrays_zip("time", "temperature_2m", "precipitation", "weathercode")))
    dt = F.to_timestamp_ntz("time", F.lit(WEATHER_TIME_FORMAT))
    return rows.select(
        "response_id", "fetched_at",
        dt.alias("datetime"),
        "temperature_2m", "precipitation", "weathercode",
        date_key(dt).alias("weather_date"),
        hour_of_day(dt).alias("weather_hour"),
    )
