"""Column expressions: file months, durations, day parts, distance classes, keys."""

from tripcast.functions.columns import (
    FILE_MONTH_PATTERN,
    TIME_CATEGORY_LABELS,
    TRIP_CATEGORY_LABELS,
    before_named_month_end,
    date_key,
    day_of_week,
    epoch_micros,
    epoch_seconds,
    file_month,
    hour_of_day,
    hour_start,
    is_landed_file,
    landed_file_pattern,
    month_key,
    nan_to_null,
    parse_date_key,
    seeded_fraction,
    time_category,
    trip_category,
    trip_duration_minutes,
)

__all__ = [
    "FILE_MONTH_PATTERN",
    "TIME_CATEGORY_LABELS",
    "TRIP_CATEGORY_LABELS",
    "before_named_month_end",
    "date_key",
    "day_of_week",
    "epoch_micros",
    "epoch_seconds",
    "file_month",
    "hour_of_day",
    "hour_start",
    "is_landed_file",
    "landed_file_pattern",
    "month_key",
    "nan_to_null",
    "parse_date_key",
    "seeded_fraction",
    "time_category",
    "trip_category",
    "trip_duration_minutes",
]
