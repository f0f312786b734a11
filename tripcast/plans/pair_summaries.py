"""Distinct zone pairs of any range of dates, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import is_landed_file
from tripcast.operators import approx, cleaning
from tripcast.plans.inputs import lasting_dir, trip_records
from tripcast.sources import landed_trips, write_snapshot
from tripcast.sources.sinks import snapshot_path, snapshot_versions

MONTHS = [("2025-01-01", "2025-01-31"), ("2025-02-01", "2025-02-28"), ("2025-03-01", "2025-03-31"),
          ("2025-04-01", "2025-04-30"), ("2025-05-01", "2025-05-31"), ("2025-06-01", "2025-06-30")]
DEFAULT_RANGES = [*MONTHS, ("2025-01-01", "2025-06-30")]


def update_pair_summaries(records: DataFrame, root: str) -> DataFrame:
    """Bring the summaries stored at ``root`` up to date with newly landed files and return them.

    Only files not summarised before are read, and only the dates they hold trips of
    change. The list of summarised files is written before the summaries of the same
    version, which make both valid, so a run that stops in between counts nothing twice.
    A landed file must not change afterwards.
    """
    spark = records.sparkSession
    versions = snapshot_versions(spark, f"{root}/days")
    version = versions[-1] if versions else 0
    days = spark.read.parquet(snapshot_path(f"{root}/days", version)) if version else None
    files = records.where(is_landed_file("source_file")).select("source_file").distinct()
    done = spark.read.parquet(snapshot_path(f"{root}/files", version)) if version else None
    new = (files.join(done, "source_file", "left_anti") if version else files).checkpoint()
    if version and new.isEmpty():
        return days
    write_snapshot(done.unionByName(new) if version else new, f"{root}/files", version + 1)
    trips = cleaning.clean_trips(landed_trips(records.join(F.broadcast(new), "source_file", "left_semi")))
    fresh = approx.daily_pair_summaries(trips)
    if version:
        fresh = fresh.checkpoint()
        before = days.join(fresh.select("pickup_date"), "pickup_date", "left_semi")
        merged = before.unionByName(fresh).groupBy("pickup_date").agg(F.sum("trips").alias("trips"), F.hll_union_agg("pairs").alias("pairs"))
        fresh = days.join(fresh.select("pickup_date"), "pickup_date", "left_anti").unionByName(merged)
    return spark.read.parquet(write_snapshot(fresh, f"{root}/days", version + 1))


def stored_pair_sketches(spark: SparkSession, tables_dir: str, ranges: list[tuple[str, str]] = DEFAULT_RANGES,
                         root: str | None = None) -> DataFrame:
    """Trips and estimated distinct zone pairs per range, answered from the stored summaries."""
    root = root or lasting_dir(spark, tables_dir, "pair_summaries")
    return approx.pairs_in_ranges(update_pair_summaries(trip_records(spark, tables_dir), root), ranges)
