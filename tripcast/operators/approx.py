"""Approximate statistics and sampling with bounded memory per task.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``) and
distinct counts use HyperLogLog++ (``approx_count_distinct``): both are partial
aggregates, so no value list ever gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import date_key, nan_to_null

QUANTILE_MEASURES = ("trip_distance", "fare_amount", "trip_duration")
QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# percentile_approx's relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Fractions are met to this precision.
SAMPLE_STEPS = 1_000_000
# HyperLogLog++ relative standard deviation; 0.01 keeps 2.6 sigma under 3%.
DISTINCT_RSD = 0.01
# 2**14 registers keep a merged sketch within 2.1% in 99 of 100 cases, at 16 KB a day or less.
PAIR_SKETCH_LOG2 = 14


def approx_trip_quantiles(cleaned: DataFrame, measures=QUANTILE_MEASURES,
                          levels=QUANTILE_LEVELS, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles per measure (NaN left out) with the exact count."""
    aggs = []
    for m in measures:
        v = nan_to_null(F.col(m).cast("double"))
        aggs += [F.percentile_approx(v, list(levels), accuracy).alias(f"{m}__q"),
                 F.count(v).alias(f"{m}__n")]
    one = cleaned.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(float(p)).alias("p"),
                              F.col(f"{m}__q").getItem(i).alias("value"),
                              F.col(f"{m}__n").alias("n"))
                     for m in measures for i, p in enumerate(levels)])
    return one.select(F.inline(rows))


def approx_distinct_od_pairs(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct destinations per pickup zone, plus a null-zone total row.

    Pairs from different pickup zones never coincide, so the number of distinct
    (pickup, drop-off) pairs is the sum of the zones' distinct destinations: the
    total comes from the per-zone rows (one scan of the trips, reused), not
    from a second sketch over all pairs.
    """
    per_zone = fact.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("DOLocationID", rsd).alias("destinations"))
    total = per_zone.agg(F.sum("trips").alias("trips"),
                         F.sum("destinations").alias("destinations"))
    return per_zone.unionByName(
        total.select(F.lit(None).cast("long").alias("PULocationID"),
                     F.col("trips").cast("long").alias("trips"),
                     F.col("destinations").cast("long").alias("destinations")))


def approx_zone_demand_percentiles(demand: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of hourly demand per zone."""
    return (demand.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.percentile_approx("total_demand", [0.5, 0.9], accuracy).alias("q"))
            .select("location_id", "hours",
                    F.col("q").getItem(0).cast("long").alias("p50"),
                    F.col("q").getItem(1).cast("long").alias("p90")))


def top_pickup_zones(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` heaviest pickup zones by trip count, ranked from 1.

    Pickup zones are a domain of a few hundred ids, so the per-task partial
    counts are already as small as any sketch and the estimate is exact. The
    top-k is taken per partition before the final merge.
    """
    counts = fact.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    top = counts.orderBy(F.desc("est_trips"), F.asc("PULocationID")).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("est_trips"), F.asc("PULocationID"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "PULocationID", "est_trips")


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of a Parquet table's rows, each kept with probability ``fraction``.

    Decided by a hash of the seed, the row's values and its position in its file,
    so reruns keep the same rows however the files are split, and every stratum
    is sampled at the same rate.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"), *df.columns),
                  F.lit(SAMPLE_STEPS))
    return df.where(draw < int(fraction * SAMPLE_STEPS))


def daily_pair_summaries(cleaned: DataFrame, log2_registers: int = PAIR_SKETCH_LOG2) -> DataFrame:
    """Trips and a mergeable sketch of the distinct (pickup, drop-off) zone pairs per pickup date."""
    pair = F.concat_ws(">", "PULocationID", "DOLocationID")
    return cleaned.groupBy(date_key("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg(pair, log2_registers).alias("pairs"))


def pairs_in_ranges(days: DataFrame, ranges: list[tuple[str, str]]) -> DataFrame:
    """Trips and estimated distinct zone pairs in each range of dates, both ends included.

    Reads only the daily summaries. A range without trips has zeros, one given twice
    counts once, and one that ends before it begins is an error.
    """
    asked = sorted(set(ranges))
    for first, last in asked:
        if last < first:
            raise ValueError(f"the range {first} to {last} ends before it begins")
    wanted = days.sparkSession.createDataFrame(asked, "first_date string, last_date string")
    within = F.filter(F.array(*[F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in asked]),
                      lambda r: F.col("pickup_date").between(r["first_date"], r["last_date"]))
    merged = days.select("trips", "pairs", F.inline(within)).groupBy("first_date", "last_date").agg(
        F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("pairs"))
    return wanted.join(merged, ["first_date", "last_date"], "left").fillna(0, ["trips", "pairs"])
