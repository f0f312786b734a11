"""Readers of the raw input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import file_month, is_landed_file
from tripcast.schemas import CORE_TRIP_COLUMNS, LANDED_FILE, RAW_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables stored as ``<tables_dir>/<name>.parquet``.

    The declared schema makes files written with 32-bit and 64-bit integers read
    alike and spares a footer-inference pass over every file.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_landed_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read landed monthly Parquet files, tagging each row with its file path.

    Gives the same shape as the ``trip_records`` table, so either can feed the ingest.
    """
    return (spark.read.schema(LANDED_FILE).parquet(path_glob)
            .withColumn("source_file", F.col("_metadata.file_path")))


def landed_trips(raw: DataFrame, year: str = "2025") -> DataFrame:
    """Rows of the landed files of ``year`` with the six trip columns and the file month.

    ``month`` is the month in the file's name, not the pickup's; a re-landed copy
    whose name carries no clean month gets null.
    """
    return (raw.where(is_landed_file("source_file", year))
            .select(*CORE_TRIP_COLUMNS, file_month("source_file").alias("month")))
