"""Streaming scoring of demand requests with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import model
from tripcast.plans.demand import model_path
from tripcast.plans.inputs import lasting_dir
from tripcast.schemas import SCORING_REQUESTS
from tripcast.streaming.sources import run_until_caught_up, table_stream


def score_stream(requests_stream: DataFrame, model_path: str, sink: str, checkpoint: str):
    """Start a query appending each request with its prediction to a Parquet table.

    The model is loaded once, on the driver; scoring is a per-row projection,
    so the query keeps no state, and the file sink's commit log makes the
    appended rows exactly-once across restarts.
    """
    fitted = model.load_model(requests_stream.sparkSession, model_path)
    scored = model.predict(fitted, model.prepare_scoring_input(requests_stream))
    return (scored.writeStream.outputMode("append").format("parquet")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_score_requests(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Score the request stream with the saved demand model, which must exist."""
    root = root or lasting_dir(spark, tables_dir, "stream_scoring")
    path = model_path(spark, tables_dir)
    stream = table_stream(spark, tables_dir, "scoring_requests", SCORING_REQUESTS)
    run_until_caught_up(score_stream(stream, path, f"{root}/predictions", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/predictions")
