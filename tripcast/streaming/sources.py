"""Streaming readers of raw tables stored as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.schemas import LANDED_FILE
from tripcast.settings import prepare_session
from tripcast.sources.sinks import is_folder


FILES_PER_TRIGGER = 1000


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``glob``, in arrival order.

    Each micro-batch takes at most ``files_per_trigger`` new files; the source
    records in its checkpoint which files were consumed, so a restart neither
    loses nor repeats a file.
    """
    return (prepare_session(spark).readStream.schema(schema)
            .option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream table ``name`` of ``tables_dir``, stored as one file or as a folder of parts."""
    path = f"{tables_dir}/{name}.parquet"
    if is_folder(spark, path):
        return file_stream(spark, path, schema, files_per_trigger=files_per_trigger)
    return file_stream(spark, tables_dir, schema, f"{name}.parquet", files_per_trigger)


def landed_file_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream monthly trip files dropped into ``folder``, each row tagged with its file path.

    Gives the shape of the ``trip_records`` table, so every trip stream job can
    consume it; unfinished uploads (``*.parquet.tmp``) are never picked up.
    """
    return (file_stream(spark, folder, LANDED_FILE, "*.parquet", files_per_trigger)
            .withColumn("source_file", F.col("_metadata.file_path")))


def run_until_caught_up(query) -> None:
    """Block until a query started with an available-now trigger has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
