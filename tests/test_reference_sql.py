"""Every deterministic job against its reference SQL, over the test tables and
the small table copy that carries nulls, repeated rows and repeated keys."""

import os

import pytest

from tripcast.plans import cleaning, demand, fleet, ingest, star, weather
from tripcast.streaming import late, unique
from tripcast.streaming import trips as stream_trips
from tripcast.streaming import weather as stream_weather
from tests.compare import assert_matches
from tests.conftest import data_root

CASES = [
    (ingest.ingest_monthly_trips, ingest.INGESTED_TRIPS_SQL),
    (ingest.ingest_new_months, ingest.INGESTED_TRIPS_SQL),
    (ingest.scan_landed_files, ingest.LANDED_FILE_INVENTORY_SQL),
    (ingest.late_file_trips, ingest.LATE_FILE_TRIPS_SQL),
    (ingest.duplicate_trip_rows, ingest.DUPLICATE_TRIP_ROWS_SQL),
    (cleaning.clean_trips, cleaning.CLEANED_TRIPS_SQL),
    (cleaning.drop_incomplete_trips, cleaning.COMPLETE_TRIPS_SQL),
    (cleaning.drop_anomalous_trips, cleaning.PLAUSIBLE_TRIPS_SQL),
    (cleaning.quarantine_rejected_trips, cleaning.QUARANTINED_TRIPS_SQL),
    (cleaning.trip_rejection_report, cleaning.REJECTION_REPORT_SQL),
    (cleaning.stage_row_counts, cleaning.STAGE_ROW_COUNTS_SQL),
    (cleaning.time_category_counts, cleaning.TIME_CATEGORY_COUNTS_SQL),
    (cleaning.describe_trips, cleaning.DESCRIBE_TRIPS_SQL),
    (cleaning.trip_category_time_matrix, cleaning.TRIP_CATEGORY_TIME_MATRIX_SQL),
    (cleaning.fare_stats_by_category, cleaning.FARE_STATS_BY_CATEGORY_SQL),
    (weather.flatten_weather_responses, weather.WEATHER_HOURS_SQL),
    (weather.current_hourly_weather, weather.CURRENT_WEATHER_SQL),
    (weather.weather_revisions, weather.WEATHER_REVISIONS_SQL),
    (weather.weather_gap_hours, weather.WEATHER_GAP_HOURS_SQL),
    (weather.enrich_trips_with_weather, weather.ENRICHED_TRIPS_SQL),
    (weather.trips_without_weather, weather.TRIPS_WITHOUT_WEATHER_SQL),
    (star.read_zone_lookup, star.ZONE_LOOKUP_SQL),
    (star.build_dim_location, star.DIM_LOCATION_SQL),
    (star.build_dim_time, star.DIM_TIME_SQL),
    (star.build_fact_weather, star.FACT_WEATHER_SQL),
    (star.build_fact_taxi_trip, star.FACT_TAXI_TRIP_SQL),
    (star.build_star_schema, star.STAR_TABLE_COUNTS_SQL),
    (star.export_star_schema_csv, star.STAR_EXPORT_COUNTS_SQL),
    (star.trip_hours, star.TRIP_HOURS_SQL),
    (star.trips_with_pickup_zone, star.TRIPS_WITH_PICKUP_ZONE_SQL),
    (star.trips_with_fact_weather, star.TRIPS_WITH_FACT_WEATHER_SQL),
    (star.zone_trip_summary, star.ZONE_TRIP_SUMMARY_SQL),
    (star.borough_trip_summary, star.BOROUGH_TRIP_SUMMARY_SQL),
    (star.service_zone_trip_summary, star.SERVICE_ZONE_TRIP_SUMMARY_SQL),
    (star.daily_borough_trips, star.DAILY_BOROUGH_TRIPS_SQL),
    (star.top_zones_per_borough, star.TOP_ZONES_PER_BOROUGH_SQL),
    (star.borough_flow_matrix, star.BOROUGH_FLOW_MATRIX_SQL),
    (star.od_pair_counts, star.OD_PAIR_COUNTS_SQL),
    (star.monthly_zone_trend, star.MONTHLY_ZONE_TREND_SQL),
    (star.zone_hour_profile, star.ZONE_HOUR_PROFILE_SQL),
    (star.peak_hour_per_zone, star.PEAK_HOUR_PER_ZONE_SQL),
    (star.rolling_24h_zone_demand, star.ROLLING_24H_ZONE_DEMAND_SQL),
    (star.citywide_hourly_trips, star.CITYWIDE_HOURLY_TRIPS_SQL),
    (star.demand_by_weather_condition, star.DEMAND_BY_WEATHER_CONDITION_SQL),
    (star.corridor_speed_profile, star.CORRIDOR_SPEED_PROFILE_SQL),
    (star.demand_by_temperature_band, star.DEMAND_BY_TEMPERATURE_BAND_SQL),
    (fleet.zone_taxi_balance, fleet.ZONE_TAXI_BALANCE_SQL),
    (fleet.fleet_occupancy_by_hour, fleet.FLEET_OCCUPANCY_SQL),
    (fleet.rain_effect_by_zone, fleet.RAIN_EFFECT_SQL),
    (fleet.minimum_fleet_by_day, fleet.MINIMUM_FLEET_SQL),
    (weather.nearest_weather_for_gaps, weather.GAP_FREE_WEATHER_SQL),
    (demand.report_demand_rows, demand.HOURLY_DEMAND_SQL),
    (demand.first_quarter_trips, demand.FIRST_QUARTER_TRIPS_SQL),
    (demand.demand_feature_rows, demand.DEMAND_FEATURE_ROWS_SQL),
    (demand.split_demand_rows, demand.DEMAND_SPLIT_SQL),
    (demand.prepare_scoring_input, demand.SCORING_INPUT_SQL),
    (stream_trips.stream_clean_trips, stream_trips.STREAMED_CLEAN_TRIPS_SQL),
    (stream_trips.stream_hourly_zone_demand, stream_trips.STREAMED_HOURLY_ZONE_COUNTS_SQL),
    (late.late_stream_trips, late.LATE_TRIPS_SQL),
    (unique.stream_unique_trips, unique.UNIQUE_TRIPS_SQL),
    (stream_weather.stream_weather_upsert, weather.CURRENT_WEATHER_SQL),
]

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), d))]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}"
                                                for j, _ in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    tables_dir = os.path.join(data_root(), dataset)
    assert_matches(job(spark, tables_dir), tables_dir, sql)
