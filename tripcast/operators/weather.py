"""Hourly weather: the current reading per hour, revisions between fetches, gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions import date_key, epoch_seconds, hour_of_day

READINGS = ("temperature_2m", "precipitation", "weathercode")

CURRENT_WEATHER_COLUMNS = ("datetime", "weather_date", "weather_hour", *READINGS, "response_id")

# The persistent hourly table also keeps the fetch time that decides later merges.
STORED_WEATHER_COLUMNS = (*CURRENT_WEATHER_COLUMNS, "fetched_at")


def _latest_per_hour(rows: DataFrame) -> DataFrame:
    """Per ``datetime``, the row with the greatest (fetched_at, response_id).

    A max over a struct led by the ordering keys: one partial-aggregated pass,
    no sort, no window. A later fetch wins even when its reading is null.
    """
    latest = F.max(F.struct(
        F.col("fetched_at"), F.col("response_id"),
        *[F.col(c) for c in ("weather_date", "weather_hour", *READINGS)])).alias("w")
    return (rows.groupBy("datetime").agg(latest)
                .select("datetime", *[F.col("w").getField(c).alias(c) for c in
                                      ("weather_date", "weather_hour", *READINGS,
                                       "response_id", "fetched_at")]))


def current_hourly_weather(flat: DataFrame) -> DataFrame:
    """One current reading per hour present in any response."""
    return _latest_per_hour(flat).select(*CURRENT_WEATHER_COLUMNS)


def merge_hourly_weather(stored: DataFrame | None, flat: DataFrame) -> DataFrame:
    """New state of the stored hourly table after ``flat`` arrives.

    An hour's row is replaced only by a reading with a greater
    (fetched_at, response_id); merging the same responses again changes nothing.
    """
    incoming = flat.select(*STORED_WEATHER_COLUMNS)
    rows = incoming if stored is None else stored.select(*STORED_WEATHER_COLUMNS).unionByName(incoming)
    return _latest_per_hour(rows).select(*STORED_WEATHER_COLUMNS)


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def weather_revisions(flat: DataFrame) -> DataFrame:
    """Consecutive fetches of the same hour whose readings differ (null is a value).

    The window is partitioned by hour, so each partition holds one row per fetch
    of that hour.
    """
    w = Window.partitionBy("datetime").orderBy("fetched_at", "response_id")
    prev = {c: F.lag(c).over(w) for c in ("response_id", *READINGS)}
    paired = flat.select("datetime", "response_id", *READINGS,
                         *[prev[c].alias(f"prev_{c}") for c in prev],
                         F.lag(F.lit(1)).over(w).alias("has_prev"))
    changed = F.lit(False)
    for c in READINGS:
        changed = changed | _differs(F.col(c), F.col(f"prev_{c}"))
    return (paired.where(F.col("has_prev").isNotNull() & changed)
                  .select("datetime", "response_id", "prev_response_id",
                          "temperature_2m", "prev_temperature_2m",
                          "precipitation", "prev_precipitation",
                          "weathercode", "prev_weathercode"))


def whole_day_hours(first_date: Column, last_date: Column) -> Column:
    """Array of every naive hour from ``first_date`` 00:00 to ``last_date`` 23:00.

    Built from dates and hour numbers, so no session time zone can skip or
    repeat an hour around a clock change.
    """
    days = F.sequence(F.lit(0), F.datediff(last_date, first_date))
    return F.flatten(F.transform(days, lambda d: F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.make_timestamp_ntz(
            F.year(F.date_add(first_date, d)), F.month(F.date_add(first_date, d)),
            F.dayofmonth(F.date_add(first_date, d)), h, F.lit(0), F.lit(0)))))


def hours_between(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """Every whole naive hour of the days ``first_day`` to ``last_day`` (``YYYY-MM-DD``)."""
    return spark.range(1).select(F.explode(whole_day_hours(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("datetime"))


def weather_gap_hours(flat: DataFrame, first: str = "2025-01-01",
                      last: str = "2025-06-30") -> DataFrame:
    """Hours of the period that no response covers (an hour with null readings is no gap)."""
    covered = flat.select("datetime").distinct()
    period = hours_between(flat.sparkSession, first, last)
    missing = period.join(covered, "datetime", "left_anti")
    return missing.select("datetime", date_key("datetime").alias("weather_date"),
                          hour_of_day("datetime").alias("weather_hour"))


def weather_without_gaps(current: DataFrame, first: str = "2025-01-01", last: str = "2025-06-30") -> DataFrame:
    """Every hour of the period with its readings, each missing one taken from the last earlier hour that has it.

    ``hours_back`` tells how far the oldest of them was carried; it is null while
    one is still missing. An exact join on the hour then finds weather for every trip.
    The window runs over one row per hour of the calendar, in one task.
    """
    period = hours_between(current.sparkSession, first, last).withColumn("asked", F.lit(True))
    hours = period.join(current.select("datetime", *READINGS), "datetime", "full")
    so_far = Window.partitionBy(F.lit(0)).orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    latest = [F.last(F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), epoch_seconds("datetime").alias("at"))),
                     ignorenulls=True).over(so_far).alias(c) for c in READINGS]
    oldest = F.array_min(F.array(*[F.col(c)["at"] for c in READINGS]))
    complete = F.lit(True)
    for c in READINGS:
        complete = complete & F.col(c).isNotNull()
    return hours.select("datetime", "asked", *latest).where("asked").select(
        "datetime", *[F.col(c)["value"].alias(c) for c in READINGS],
        F.when(complete, F.floor((epoch_seconds("datetime") - oldest) / 3600).cast("long")).alias("hours_back"))
