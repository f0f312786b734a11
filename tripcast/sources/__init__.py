"""Readers of the raw tables and writers of every output."""

from tripcast.sources.sinks import (
    export_csv,
    export_locale_csv,
    latest_snapshot,
    path_exists,
    read_snapshot,
    replace_parquet,
    replace_table,
    write_month_partitions,
    write_snapshot,
)
from tripcast.sources.tables import landed_trips, read_landed_files, read_table
from tripcast.sources.weather import flatten_weather_responses

__all__ = [
    "export_csv",
    "export_locale_csv",
    "flatten_weather_responses",
    "landed_trips",
    "latest_snapshot",
    "path_exists",
    "read_landed_files",
    "read_snapshot",
    "read_table",
    "replace_parquet",
    "replace_table",
    "write_month_partitions",
    "write_snapshot",
]
