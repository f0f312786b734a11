"""Jobs whose result is not one fixed table, checked against brute-force versions."""

import math
import os

from pyspark.sql import functions as F

from tripcast.plans import cleaning, demand, star
from tripcast.plans.inputs import cleaned, scoring_requests, trip_fact
from tripcast.streaming import scoring, trips


def as_rows(df):
    return [tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()]


def test_preview_rows_are_distinct_positions_of_clean_trips(spark, tables_small):
    shown = as_rows(cleaning.preview_trips(spark, tables_small))
    everything = as_rows(cleaned(spark, tables_small))
    assert len(shown) == 5
    for row in set(shown):
        assert shown.count(row) <= everything.count(row)


def test_sample_is_reproducible_and_within_bounds_per_month(spark, tables_mid):
    first = as_rows(cleaning.sample_trips_by_month(spark, tables_mid))
    assert sorted(first, key=str) == sorted(as_rows(cleaning.sample_trips_by_month(spark, tables_mid)), key=str)
    everything = cleaned(spark, tables_mid)
    per_month = {r[0]: r[1] for r in everything.groupBy("month").count().collect()}
    kept = {}
    for row in first:
        kept[row[6]] = kept.get(row[6], 0) + 1
    for month, m in per_month.items():
        assert abs(kept.get(month, 0) - 0.01 * m) <= 4 * math.sqrt(0.0099 * m) + 1, month
    universe = set(as_rows(everything))
    assert all(r in universe for r in first)


def test_approx_trip_quantiles_rank_bound(spark, tables_mid):
    got = cleaning.approx_trip_quantiles(spark, tables_mid).collect()
    data = cleaned(spark, tables_mid).select("trip_distance", "fare_amount", "trip_duration").collect()
    for row in got:
        values = sorted(r[row["measure"]] for r in data
                        if r[row["measure"]] is not None and not math.isnan(r[row["measure"]]))
        n = len(values)
        assert row["n"] == n
        below = sum(v < row["value"] for v in values)
        upto = sum(v <= row["value"] for v in values)
        target = row["p"] * n
        assert below - 0.001 * n <= target <= upto + 0.001 * n, (row["measure"], row["p"])


def test_zone_demand_percentiles_rank_bound(spark, tables_mid):
    got = {r["location_id"]: r for r in demand.approx_zone_demand_percentiles(spark, tables_mid).collect()}
    per_zone = {}
    for r in demand.hourly_demand(spark, tables_mid).select("location_id", "total_demand").collect():
        per_zone.setdefault(r[0], []).append(r[1])
    for zone, values in per_zone.items():
        values.sort()
        n = len(values)
        assert got[zone]["hours"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[zone][col]
            below, upto = sum(x < v for x in values), sum(x <= v for x in values)
            slack = max(1.0, 0.01 * n)
            assert below - slack <= p * n <= upto + slack, (zone, col)


def test_top_pickup_zones_against_exact_counts(spark, tables_mid):
    got = star.approx_top_pickup_zones(spark, tables_mid).collect()
    fact = trip_fact(spark, tables_mid)
    total = fact.count()
    exact = {r[0]: r[1] for r in fact.groupBy("PULocationID").count().collect()}
    kth = sorted(exact.values(), reverse=True)[19]
    listed = {r["PULocationID"] for r in got}
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert all(abs(r["est_trips"] - exact[r["PULocationID"]]) <= 0.001 * total for r in got)
    assert all(z in listed for z, c in exact.items() if c > kth + 0.002 * total)


def test_watermarked_counts_never_exceed_batch_counts(spark, tables_small, scratch):
    got = trips.stream_late_trips_with_watermark(spark, tables_small, os.path.join(scratch, "wm"))
    exact = trips.stream_hourly_zone_demand(spark, tables_small, os.path.join(scratch, "all"))
    joined = got.join(exact.withColumnRenamed("trips", "all_trips"), ["PULocationID", "hour_start"], "left")
    assert joined.where(F.col("all_trips").isNull() | (F.col("trips") > F.col("all_trips"))).count() == 0
    assert got.count() > 0.9 * exact.count()


def test_streamed_scores_equal_batch_scores(spark, tables_mid, scratch):
    demand.saved_model_path(spark, tables_mid)
    streamed = scoring.stream_score_requests(spark, tables_mid, os.path.join(scratch, "scores"))
    batch = demand.score_demand_requests(spark, tables_mid)
    assert sorted(as_rows(streamed), key=str) == sorted(as_rows(batch), key=str)
    assert streamed.count() == scoring_requests(spark, tables_mid).count()


def test_prediction_error_exact_parts(spark, tables_mid):
    got = {r["location_id"]: r for r in demand.zone_prediction_error(spark, tables_mid).collect()}
    exact = demand.hourly_demand(spark, tables_mid).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("total_demand").alias("actual_mean")).collect()
    for r in exact:
        assert got[r["location_id"]]["hours"] == r["hours"]
        assert abs(got[r["location_id"]]["actual_mean"] - r["actual_mean"]) < 1e-9


def test_fare_anomalies_against_brute_force_fences(spark, tables_mid):
    got = star.fare_anomaly_report(spark, tables_mid).collect()
    rows = [r for r in trip_fact(spark, tables_mid).select(
        "PULocationID", "DOLocationID", "fare_amount", "trip_distance").collect()
        if r[3] == r[3] and r[3] > 0]
    by_pair = {}
    for r in rows:
        by_pair.setdefault((r[0], r[1]), []).append(r[2] / r[3])
    flagged_pairs = {(r["PULocationID"], r["DOLocationID"]) for r in got}
    for r in got:
        values = sorted(by_pair[(r["PULocationID"], r["DOLocationID"])])
        n = len(values)
        assert r["corridor_trips"] == n
        for q, col in ((0.25, "q1"), (0.75, "q3")):
            below, upto = sum(v < r[col] for v in values), sum(v <= r[col] for v in values)
            assert below - 0.001 * n - 1 <= q * n <= upto + 0.001 * n + 1
        iqr = r["q3"] - r["q1"]
        assert r["fare_per_mile"] < r["q1"] - 3 * iqr or r["fare_per_mile"] > r["q3"] + 3 * iqr
    assert any(len(by_pair[p]) < 20 for p in flagged_pairs)


def test_rerunning_the_scoring_stream_adds_nothing(spark, tables_small, scratch):
    root = os.path.join(scratch, "scores")
    demand.saved_model_path(spark, tables_small)
    first = scoring.stream_score_requests(spark, tables_small, root).count()
    second = scoring.stream_score_requests(spark, tables_small, root).count()
    assert first == second == scoring_requests(spark, tables_small).count()
