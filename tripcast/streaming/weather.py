"""Streaming weather upserts into the persistent hourly weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import weather
from tripcast.plans.inputs import lasting_dir
from tripcast.schemas import WEATHER_RESPONSES
from tripcast.sources import flatten_weather_responses
from tripcast.sources.sinks import latest_snapshot, read_snapshot, write_snapshot
from tripcast.streaming.sources import run_until_caught_up, table_stream


def upsert_weather(responses_stream: DataFrame, table_root: str, checkpoint: str):
    """Start a query merging each batch of responses into the hourly table.

    Every batch merges into the newest snapshot and writes the next one. An hour
    changes only for a greater (fetched_at, response_id), so a replayed batch, or
    a new checkpoint over an existing table, leaves the same rows.
    """
    flat = flatten_weather_responses(responses_stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_snapshot(spark, table_root) if latest_snapshot(spark, table_root) else None
        write_snapshot(weather.merge_hourly_weather(stored, batch), table_root)

    return (flat.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_weather_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or lasting_dir(spark, tables_dir, "stream_weather")
    stream = table_stream(spark, tables_dir, "weather_responses", WEATHER_RESPONSES)
    run_until_caught_up(upsert_weather(stream, f"{root}/hourly_weather", f"{root}/_checkpoint"))
    return read_snapshot(spark, f"{root}/hourly_weather").select(*weather.CURRENT_WEATHER_COLUMNS)
