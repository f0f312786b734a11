"""Ingest reruns, month reloads, restarts after a stop, and the incremental star refresh."""

import os

from pyspark.sql import functions as F

from tripcast.plans import star as star_plan
from tripcast.plans.ingest import ingest_months, read_ingested
from tripcast.plans.inputs import current_weather, enriched, ingested, locations
from tripcast.sources import write_month_partitions


def rows_of(df):
    return sorted(map(lambda r: tuple("nan" if isinstance(v, float) and v != v else v for v in r),
                      df.collect()), key=str)


def test_rerun_and_month_reload_are_idempotent(spark, tables_small, scratch):
    trips = ingested(spark, tables_small)
    root = os.path.join(scratch, "processed")
    ingest_months(trips, root)
    first = rows_of(read_ingested(spark, root))
    ingest_months(trips, root)
    ingest_months(trips, root, {"2025-06"})
    ingest_months(trips, root, {"2025-06"})
    assert rows_of(read_ingested(spark, root)) == first
    assert len(first) == trips.count()
    assert read_ingested(spark, root).where(F.col("month").isNull()).count() == \
        trips.where(F.col("month").isNull()).count()


def test_reload_leaves_other_months_untouched(spark, tables_small, scratch):
    trips = ingested(spark, tables_small)
    root = os.path.join(scratch, "processed")
    ingest_months(trips, root)
    before = os.listdir(os.path.join(root, "month=2025-01"))
    ingest_months(trips, root, {"2025-06"})
    assert os.listdir(os.path.join(root, "month=2025-01")) == before


def test_restart_after_a_stop_equals_one_run(spark, tables_small, scratch):
    trips = ingested(spark, tables_small)
    root = os.path.join(scratch, "processed")
    write_month_partitions(trips.where(F.col("month") == "2025-01"), root)
    trips.where(F.col("month") == "2025-02").sample(fraction=0.5, seed=1).drop("month") \
        .write.mode("append").parquet(os.path.join(root, "month=2025-02"))
    trips.where(F.col("month") == "2025-03").drop("month") \
        .write.parquet(os.path.join(root, "_temporary", "0", "month=2025-03"))
    ingest_months(trips, root)
    assert rows_of(read_ingested(spark, root)) == rows_of(trips)


def test_incremental_refresh_equals_full_rebuild(spark, tables_small, scratch):
    trips = enriched(spark, tables_small)
    weather_now, locs = current_weather(spark, tables_small), locations(spark, tables_small)
    full_db, inc_db = "star_full_test", "star_incremental_test"
    star_plan.build_star(spark, trips, weather_now, locs, full_db, os.path.join(scratch, "full"))
    before = trips.where(~F.col("month").isin("2025-06") | F.col("month").isNull())
    star_plan.build_star(spark, before, weather_now, locs, inc_db, os.path.join(scratch, "inc"))
    for _ in range(2):
        star_plan.refresh_star(spark, trips, weather_now, locs, ["2025-06"], inc_db,
                               os.path.join(scratch, "inc"))
    for name in star_plan.STAR_TABLES:
        full = spark.table(f"{full_db}.{name}")
        inc = spark.table(f"{inc_db}.{name}").select(*full.columns)
        assert rows_of(full) == rows_of(inc), name


def test_reloading_a_month_takes_its_new_rows_and_keeps_the_rest(spark, tables_small, scratch):
    trips = ingested(spark, tables_small)
    root = os.path.join(scratch, "processed")
    ingest_months(trips, root)
    # The input changes afterwards: January and June each lose about half their rows.
    changed = trips.where(~F.col("month").isin("2025-01", "2025-06")).unionByName(
        trips.where(F.col("month").isin("2025-01", "2025-06")).sample(fraction=0.5, seed=5))
    ingest_months(changed, root, {"2025-06"})
    got = read_ingested(spark, root)
    expected = (trips.where((F.col("month") != "2025-06") | F.col("month").isNull())
                .unionByName(changed.where(F.col("month") == "2025-06")))
    assert rows_of(got) == rows_of(expected)


def test_quarantine_and_clean_rows_add_up_to_the_input(spark, tables_mid):
    from tripcast.plans import cleaning
    total = ingested(spark, tables_mid).count()
    kept = cleaning.drop_anomalous_trips(spark, tables_mid).count()
    rejected = cleaning.quarantine_rejected_trips(spark, tables_mid).count()
    assert kept + rejected == total


def test_stored_tables_follow_a_withdrawn_month(spark, tables_small, scratch):
    trips = enriched(spark, tables_small)
    weather_now, locs = current_weather(spark, tables_small), locations(spark, tables_small)
    left = trips.where(~F.col("month").isin("2025-06", "2025-02") | F.col("month").isNull())
    for name, again in (("rebuilt", star_plan.build_star), ("refreshed", star_plan.refresh_star)):
        database, root = f"star_{name}_test", os.path.join(scratch, name)
        star_plan.build_star(spark, trips, weather_now, locs, database, root)
        months = [["2025-06", "2025-02"]] if name == "refreshed" else []
        again(spark, left, weather_now, locs, *months, database, root)
        star_plan.build_star(spark, left, weather_now, locs, f"{database}_fresh", f"{root}_fresh")
        for table in (*star_plan.STAR_TABLES, star_plan.TRIP_HOURS):
            fresh = spark.table(f"{database}_fresh.{table}")
            assert rows_of(spark.table(f"{database}.{table}").select(*fresh.columns)) == rows_of(fresh), (name, table)


def test_reloading_months_without_files_empties_them(spark, tables_small, scratch):
    trips = ingested(spark, tables_small)
    left = trips.where((F.col("month") != "2025-06") | F.col("month").isNull())
    for months in ({"2025-06"}, None):
        root = os.path.join(scratch, str(months is None))
        ingest_months(trips, root)
        assert ingest_months(left, root, months) == (0 if months else left.count())
        assert rows_of(read_ingested(spark, root)) == rows_of(left)
