"""Correct stored trips and weather when newly fetched readings revise past hours.

The enriched trips are stored by pickup date. Only dates with a changed hour are
written again, to new folders to which the table's partitions are then switched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import date_key, hour_of_day
from tripcast.operators import star, weather
from tripcast.operators.joins import bounded_broadcast
from tripcast.operators.weather import READINGS
from tripcast.plans.inputs import out_dir, session
from tripcast.plans.star import star_database, store_table
from tripcast.sources import flatten_weather_responses, read_table
from tripcast.sources.sinks import switch_partitions, write_snapshot

ENRICHED, WEATHER = "taxi_weather", "fact_weather"


def without_newest(responses: DataFrame) -> DataFrame:
    """All responses but the one fetched last."""
    newest = responses.agg(F.max(F.struct("fetched_at", "response_id")).alias("r")).first()["r"]
    return responses.where(F.col("response_id") != newest["response_id"]) if newest else responses


def current(responses: DataFrame) -> DataFrame:
    return weather.current_hourly_weather(flatten_weather_responses(responses))


def store_trip_weather(spark: SparkSession, trips: DataFrame, readings: DataFrame, database: str, root: str) -> None:
    """Store cleaned trips with their weather, and the weather of their hours."""
    enriched = star.enrich_with_weather(trips, readings)
    store_table(spark, enriched, database, root, ENRICHED, partition_by="taxi_date")
    store_table(spark, star.fact_weather(spark.table(f"`{database}`.`{ENRICHED}`")), database, root, WEATHER)


def changed_hours(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hours whose readings differ; an hour without a reading counts as three nulls."""
    old = before.select("datetime", *[F.col(c).alias(f"prev_{c}") for c in READINGS])
    both = after.select("datetime", *READINGS).join(old, "datetime", "full")
    same = F.lit(True)
    for c in READINGS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return both.where(~same).select("datetime", *[n for c in READINGS for n in (c, f"prev_{c}")])


def restate(spark: SparkSession, before: DataFrame, after: DataFrame, database: str, root: str) -> DataFrame:
    """Bring the stored tables from the readings ``before`` to those ``after``.

    Returns the changed hours with both readings and their number of trips.
    Running it again leaves the tables as they are.
    """
    changed = changed_hours(before, after).checkpoint()
    dates = {r["d"] for r in changed.select(date_key("datetime").alias("d")).distinct().collect()}
    new = changed.select(date_key("datetime").alias("taxi_date"), hour_of_day("datetime").alias("taxi_hour"),
                         F.lit(True).alias("changed"), *[F.col(c).alias(f"new_{c}") for c in READINGS])
    reading = lambda c, now: F.when(F.col("changed"), F.col(f"new_{c}")).otherwise(F.col(now)).alias(now)

    table = f"`{database}`.`{ENRICHED}`"
    stored = spark.table(table).where(F.col("taxi_date").isin(*sorted(dates)))
    kept = [c for c in stored.columns if c not in READINGS]
    corrected = stored.join(bounded_broadcast(new), ["taxi_date", "taxi_hour"], "left").select(*kept, *[reading(c, c) for c in READINGS])
    switch_partitions(spark, table, "taxi_date", write_snapshot(corrected, f"{root}/{ENRICHED}", partition_by="taxi_date"), set())

    fact = spark.table(f"`{database}`.`{WEATHER}`")
    keyed = new.withColumnsRenamed({"taxi_date": "pickup_date", "taxi_hour": "pickup_hour"})
    names = {"temperature_2m": "temperature"}
    store_table(spark, fact.join(bounded_broadcast(keyed), ["pickup_date", "pickup_hour"], "left").select(
        "pickup_date", "pickup_hour", *[reading(c, names.get(c, c)) for c in READINGS]), database, root, WEATHER)

    trips = spark.table(table).where(F.col("taxi_date").isin(*sorted(dates))).groupBy("taxi_date", "taxi_hour").agg(
        F.count(F.lit(1)).alias("trips"))
    return changed.withColumns({"taxi_date": date_key("datetime"), "taxi_hour": hour_of_day("datetime")}).join(
        trips, ["taxi_date", "taxi_hour"], "left").select(*changed.columns, F.coalesce("trips", F.lit(0)).alias("trips"))


def restatement_database(tables_dir: str) -> str:
    return f"{star_database(tables_dir)}_weather"


def restate_trip_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work the newest weather response into the stored trips and weather, which must exist."""
    responses = read_table(session(spark), tables_dir, "weather_responses")
    return restate(spark, current(without_newest(responses)), current(responses), restatement_database(tables_dir),
                   out_dir(spark, tables_dir, "trip_weather"))
