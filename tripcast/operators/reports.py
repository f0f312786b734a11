"""Summaries of ingested, cleaned and modelled trips.

Every report aggregates the trip side first (partial aggregation per task,
which also absorbs a zone holding a large share of all trips) and only then
joins the small result to a dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import date_key, file_month, hour_of_day, month_key, nan_to_null
from tripcast.operators.joins import bounded_broadcast
from tripcast.operators.quantiles import exact_quantiles
from tripcast.operators.star import keyed_by_location_id

DESCRIBED_MEASURES = ("trip_distance", "fare_amount", "trip_duration", "pickup_hour")
STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def stage_row_counts(tagged: DataFrame, current: DataFrame) -> DataFrame:
    """Rows that were ingested, survive cleaning and leave weather enrichment.

    ``tagged`` holds ingested trips with their reject reason. They are counted per
    pickup hour, and an hour's kept trips appear once per current reading of it.
    """
    hourly = tagged.groupBy(date_key("tpep_pickup_datetime").alias("weather_date"),
                            hour_of_day("tpep_pickup_datetime").alias("weather_hour")).agg(
        F.count(F.lit(1)).alias("ingested"), F.count_if(F.col("reject_reason").isNull()).alias("cleaned"))
    readings = current.groupBy("weather_date", "weather_hour").agg(F.count(F.lit(1)).alias("readings"))
    total = hourly.join(readings, ["weather_date", "weather_hour"], "left").agg(
        F.sum("ingested").alias("ingested"), F.sum("cleaned").alias("cleaned"),
        F.sum(F.col("cleaned") * F.coalesce("readings", F.lit(1))).alias("enriched"))
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.coalesce(s, F.lit(0)).cast("long").alias("total_rows"))
                       for s in ("ingested", "cleaned", "enriched")])
    return total.select(F.inline(stages))


def time_category_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("time_category").agg(F.count(F.lit(1)).alias("count"))


def describe_trips(cleaned: DataFrame, measures=DESCRIBED_MEASURES) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per measure.

    NaN counts as missing. Moments and extremes come from one partial-aggregated
    pass; the quartiles are exact order statistics found through bounded
    brackets (:mod:`tripcast.operators.quantiles`), so no task ever holds a
    whole column's distinct values. The result is eight rows of 4 numbers.
    """
    values = cleaned.select(*[nan_to_null(F.col(m).cast("double")).alias(m) for m in measures])
    aggs = []
    for m in measures:
        aggs += [F.count(m).cast("double").alias(f"{m}__count"), F.avg(m).alias(f"{m}__mean"),
                 F.stddev_samp(m).alias(f"{m}__std"), F.min(m).alias(f"{m}__min"),
                 F.max(m).alias(f"{m}__max")]
    quartiles, moments = exact_quantiles(values, list(measures), [0.25, 0.5, 0.75], extra=aggs)
    rows = []
    for s in STATISTICS:
        if s in ("25%", "50%", "75%"):
            i = ("25%", "50%", "75%").index(s)
            rows.append((s, *[quartiles[m][i] for m in measures]))
        else:
            rows.append((s, *[moments[f"{m}__{s}"] for m in measures]))
    schema = "statistic string, " + ", ".join(f"{m} double" for m in measures)
    return cleaned.sparkSession.createDataFrame(
        [tuple(None if v is None else (v if isinstance(v, str) else float(v)) for v in r) for r in rows],
        schema)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows for a quick look (the limit is pushed into the scan)."""
    return df.limit(n)


def scan_landed_files(raw_landed: DataFrame) -> DataFrame:
    """Per landed file: its month, rows, pickup range and null pickups."""
    pickup = F.col("tpep_pickup_datetime")
    return (raw_landed.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min(pickup).alias("min_pickup"),
                 F.max(pickup).alias("max_pickup"),
                 F.count_if(pickup.isNull()).alias("null_pickups"))
            .select("source_file", file_month("source_file").alias("month"),
                    "rows", "min_pickup", "max_pickup", "null_pickups"))


def late_file_trips(ingested: DataFrame) -> DataFrame:
    """Trips whose pickup month differs from the month of their file."""
    rows = ingested.where(F.col("month").isNotNull() & F.col("tpep_pickup_datetime").isNotNull())
    rows = rows.withColumn("pickup_month", month_key("tpep_pickup_datetime"))
    return (rows.where(F.col("pickup_month") != F.col("month"))
                .groupBy("month", "pickup_month").agg(F.count(F.lit(1)).alias("trips")))


def _record_hash(df: DataFrame, columns) -> Column:
    """64-bit hash of a record; -0.0 is folded into 0.0 so that values grouping
    treats as equal also hash alike (all NaNs already hash alike)."""
    types = dict(df.dtypes)
    return F.xxhash64(*[(F.col(c) + F.lit(0.0)) if types[c] in ("double", "float") else F.col(c)
                        for c in columns])


def duplicate_trip_rows(raw_landed: DataFrame) -> DataFrame:
    """Records seen more than once (all columns but the file equal), with copies and files.

    Two passes keep the shuffle small: first only a 64-bit hash per row is
    counted (partial aggregation, about 16 bytes per row cross the network),
    then just the rows whose hash occurs twice or more are grouped exactly, so
    a hash collision can add a candidate but never a wrong result. The
    candidate hashes are checkpointed to the shared folder, size-checked and
    broadcast. Grouping treats null as equal to null and NaN as equal to NaN.
    """
    record = [c for c in raw_landed.columns if c != "source_file"]
    hashed = raw_landed.withColumn("_record_hash", _record_hash(raw_landed, record))
    candidates = (hashed.groupBy("_record_hash").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= 2).select("_record_hash").checkpoint())
    repeated = hashed.join(bounded_broadcast(candidates), "_record_hash", "left_semi")
    per_file = repeated.groupBy(*record, "source_file").agg(F.count(F.lit(1)).alias("n"))
    per_record = per_file.groupBy(*record).agg(F.sum("n").alias("copies"),
                                               F.count(F.lit(1)).alias("files"))
    return per_record.where(F.col("copies") >= 2)


def trip_category_time_matrix(cleaned: DataFrame) -> DataFrame:
    return (cleaned.groupBy("time_category", "trip_category")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_duration").alias("avg_duration")))


def fare_stats_by_category(cleaned: DataFrame) -> DataFrame:
    """Trips, mean fare and duration, and dollars per mile over non-NaN distances."""
    finite = ~F.isnan("trip_distance")
    return (cleaned.groupBy("trip_category")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_duration").alias("avg_duration"),
                 F.sum(F.when(finite, F.col("fare_amount"))).alias("_fare"),
                 F.sum(F.when(finite, F.col("trip_distance"))).alias("_miles"))
            .select("trip_category", "trips", "avg_fare", "avg_duration",
                    F.try_divide("_fare", "_miles").alias("fare_per_mile")))


def zone_order() -> tuple[Column, ...]:
    """Order of the zone summary: by zone id."""
    return (F.asc_nulls_last("PULocationID"),)


def borough_order() -> tuple[Column, ...]:
    """Order of the borough summary: busiest first, ties by name."""
    return F.desc("total_trip"), F.asc_nulls_last("borough")


def zone_trip_summary(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone, zones missing from the lookup included, by zone id."""
    return (fact.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("total_trip"))
                .orderBy(*zone_order()))


def _pickup_zone_counts(fact: DataFrame, *keys: str, revenue: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("trips")]
    if revenue:
        aggs.append(F.sum("fare_amount").alias("revenue"))
    return fact.groupBy("PULocationID", *keys).agg(*aggs)


def _with_zone(counts: DataFrame, locations: DataFrame, key: str = "PULocationID") -> DataFrame:
    dim = bounded_broadcast(keyed_by_location_id(locations).select("location_id", "borough", "zone_name", "service_zone"))
    return counts.join(dim, F.col(key) == F.col("location_id"), "inner")


def borough_trip_summary(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips per pickup borough (null its own group), busiest first, ties by name."""
    joined = _with_zone(_pickup_zone_counts(fact), locations)
    return (joined.groupBy("borough").agg(F.sum("trips").alias("total_trip"))
                  .orderBy(*borough_order()))


def service_zone_trip_summary(fact: DataFrame, locations: DataFrame) -> DataFrame:
    counts = fact.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("_fare"), F.count("fare_amount").alias("_nfare"),
        F.sum("trip_duration").alias("_dur"), F.count("trip_duration").alias("_ndur"))
    joined = _with_zone(counts, locations)
    return (joined.groupBy("service_zone")
            .agg(F.sum("trips").alias("trips"),
                 (F.sum("_fare") / F.sum("_nfare")).alias("avg_fare"),
                 (F.sum("_dur") / F.sum("_ndur")).alias("avg_duration")))


def daily_borough_trips(fact: DataFrame, locations: DataFrame) -> DataFrame:
    joined = _with_zone(_pickup_zone_counts(fact, "pickup_date", revenue=True), locations)
    return (joined.groupBy("pickup_date", "borough")
                  .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")))


def top_zones_per_borough(fact: DataFrame, locations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones of each borough, ties to the smaller zone id."""
    joined = _with_zone(_pickup_zone_counts(fact), locations)
    w = Window.partitionBy("borough").orderBy(F.desc("trips"), F.asc("location_id"))
    ranked = joined.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= k).select("borough", "rank", "location_id",
                                                   "zone_name", "trips")


def borough_flow_matrix(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips between pickup and drop-off borough; unknown zones on either end drop out."""
    pairs = fact.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    dim = bounded_broadcast(locations.select("location_id", "borough"))
    pu = dim.select(F.col("location_id").alias("PULocationID"), F.col("borough").alias("pickup_borough"))
    do = dim.select(F.col("location_id").alias("DOLocationID"), F.col("borough").alias("dropoff_borough"))
    return (pairs.join(pu, "PULocationID").join(do, "DOLocationID")
                 .groupBy("pickup_borough", "dropoff_borough").agg(F.sum("trips").alias("trips")))
